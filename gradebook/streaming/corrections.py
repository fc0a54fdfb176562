"""Grade corrections applied as the correction feed arrives.

The grades table is kept merge-on-read: the starting grades stay as they
are, and each micro-batch appends the changes it applied to a winners log and
the grades as it left them to ``changed``.
The current grades are the starting grades with, per grade, the logged change
of highest ``change_seq`` applied (:meth:`CorrectionStream.current_grades`),
which :meth:`CorrectionStream.compact` writes out as a full table.

A change is applied only when its ``change_seq`` is higher than the one
already applied to that grade, so exact repeats and late, lower changes never
apply or log twice, and history and audit rows are written for exactly the
grades a batch changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.plans import corrections as C
from gradebook.sources.tables import Tables
from gradebook.streaming.feeds import has_batches, keys_in_batch, read_all, read_before, read_feed_stream, write_batch


class CorrectionStream:
    """``foreachBatch`` handler writing ``winners``, ``changed``, ``history``, ``audit`` and
    ``rejected`` under ``out``."""

    def __init__(self, ds: Tables, out: str):
        self.ds, self.spark = ds, ds.spark
        self.paths = {k: os.path.join(out, k) for k in ("winners", "changed", "history", "audit", "rejected")}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.persist()
        try:
            rows = changes.count()
            if rows == 0:
                return
            grades = self.ds.grades.select(*C.GRADE_COLS)
            best = C.winning_changes(changes, keys_in_batch(grades, changes, ["grade_id"], rows))
            logged = read_before(self.spark, self.paths["winners"], batch_id)
            if logged is not None:
                prior = C.winning_changes(keys_in_batch(logged, best, ["grade_id"], rows), grades)
                applied = prior.select("grade_id", F.col("change_seq").alias("_applied"))
                fresh = (best.join(applied, "grade_id", "left")
                         .where(F.col("_applied").isNull() | (F.col("change_seq") > F.col("_applied")))
                         .drop("_applied"))
                before = C.corrected_grades(keys_in_batch(grades, fresh, ["grade_id"], rows), prior).drop("changed")
            else:
                fresh = best
                before = keys_in_batch(grades, fresh, ["grade_id"], rows)
            write_batch(fresh, self.paths["winners"], batch_id)
            fresh = self.spark.read.parquet(self.paths["winners"]).where(F.col("batch_id") == batch_id).drop(
                "batch_id")
            write_batch(C.history_entries(before, fresh), self.paths["history"], batch_id)
            write_batch(C.audit_entries(before, fresh), self.paths["audit"], batch_id)
            write_batch(C.corrected_grades(before, fresh).where("changed").drop("changed"), self.paths["changed"], batch_id)
            rejected = C.rejected_changes(changes)
            told = read_before(self.spark, self.paths["rejected"], batch_id)
            if told is not None:
                rejected = rejected.join(keys_in_batch(told, rejected, ["change_seq"], rows).select("change_seq"),
                                         "change_seq", "left_anti").select(*rejected.columns)
            write_batch(rejected, self.paths["rejected"], batch_id)
        finally:
            changes.unpersist()

    def current_grades(self) -> DataFrame:
        """Starting grades with every logged correction applied; may be read between batches."""
        grades = self.ds.grades.select(*C.GRADE_COLS)
        if not has_batches(self.spark, self.paths["winners"]):
            return C.corrected_grades(grades, C.winning_changes(self.ds.grade_changes.limit(0), grades))
        logged = read_all(self.spark, self.paths["winners"])
        return C.corrected_grades(grades, C.winning_changes(logged, grades))

    def compact(self, path: str) -> DataFrame:
        """Write the current grades as one table at ``path`` and read it back."""
        self.current_grades().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def run_correction_stream(ds: Tables, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Apply every correction file available under ``source`` (``availableNow``),
    continuing from ``checkpoint``; returns the compacted current grades."""
    handler = CorrectionStream(ds, out)
    stream = read_feed_stream(ds.spark, source, "grade_changes", files_per_batch)
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler.compact(os.path.join(out, "grades"))
