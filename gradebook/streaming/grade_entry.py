"""Grade entry kept running while the submission feed arrives.

The state store remembers, per ``seq`` and per student and course, when it was
first seen, so a batch is judged without reading the output of earlier ones:
copies of a ``seq`` from an earlier batch are dropped, and a pair that had a
submission in range before is either graded or not enrolled. Each batch is
otherwise judged with the batch rules against the starting grades, and numbered
after the highest grade id issued so far.

The state grows with the feed, as a copy may arrive at any time. On a cluster,
keep it on the executors' disks with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Static lookups (enrolled pairs, starting grade pairs, coursework key sets) are
written once when the job starts, so batches never recompute them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.scoring import marks_in_range
from gradebook.operators.keys import PAIR, enrolled_pairs, graded_pairs
from gradebook.plans import entry
from gradebook.schema import SCHEMAS
from gradebook.session import materialize
from gradebook.sources.tables import Tables
from gradebook.streaming.feeds import keys_in_batch, read_all, read_before, read_feed_stream, write_batch


def sightings(feed: DataFrame, pairs: bool = True, now: Column | None = None) -> DataFrame:
    """When each ``seq``, and with ``pairs`` each pair with marks in range, was first and last seen.

    ``id`` is a ``seq``, beside its submission, or the student of a pair whose course is ``paired_with``. On a stream,
    every micro-batch gets the rows that it touches, and ``now`` is the time of the batch, which a retry keeps: equal
    times mean that no earlier batch had the row. Rows are combined before the shuffle, so a pair submitted very often
    is no burden.
    """
    values = entry.SUBMISSION_COLS[1:]
    none = [F.lit(None).cast(SCHEMAS["grade_submissions"][c].dataType).alias(c) for c in values]
    seen = [F.struct(F.lit(False).alias("is_pair"), F.col("seq").alias("id"), F.lit(None).cast("long").alias("paired_with"), *values)]
    if pairs:
        seen.append(F.when(marks_in_range(), F.struct(F.lit(True).alias("is_pair"), F.col("student_id").alias("id"),
                                                      F.col("course_id").alias("paired_with"), *none)))
    return (feed.withColumn("_now", F.current_timestamp() if now is None else now).select("_now", F.inline(F.array(*seen)))
            .where("is_pair is not null").groupBy("is_pair", "id", "paired_with")
            .agg(F.min("_now").alias("first_seen"), F.max("_now").alias("last_seen"), *(F.min(c).alias(c) for c in values)))


class GradeEntryStream:
    """``foreachBatch`` handler for exam-rule (``policy="exam"``) or
    coursework-rule (``policy="coursework"``) entry of :func:`sightings`.

    Output folders under ``out``: ``outcomes`` (one row per judged ``seq``),
    ``grades`` (accepted rows in the grades layout) and ``rejected``.
    """

    def __init__(self, ds: Tables, out: str, policy: str = "exam"):
        if policy not in ("exam", "coursework"):
            raise ValueError(policy)
        self.ds, self.out, self.policy = ds, out, policy
        self.spark = ds.spark
        self.paths = {k: os.path.join(out, k) for k in ("outcomes", "grades", "rejected", "lookups")}
        self.start_max = ds.grades.select(F.coalesce(F.max("grade_id"), F.lit(0))).first()[0]
        # Highest grade id issued once batch ``n`` is written, so the next batch
        # need not rescan everything appended so far. A retried batch reads the
        # value of the batch before it and numbers exactly as its first attempt.
        self._issued: dict[int, int] = {}
        self._lookups = self._write_lookups()

    def _write_lookups(self) -> dict[str, DataFrame]:
        base = self.paths["lookups"]
        if self.policy == "exam":
            frames = {"enrolled": enrolled_pairs(self.ds.enrollments), "graded": graded_pairs(self.ds.grades)}
        else:
            frames = entry.coursework_lookups(self.ds)
        out = {}
        for name, df in frames.items():
            path = os.path.join(base, name)
            df.write.mode("overwrite").parquet(path)
            out[name] = self.spark.read.parquet(path)
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # What the state hands over is stored once: joins below read it several times, and each would go through the state
        # again. Storing it also brings the state of every partition up to date, whatever is read afterwards.
        batch = materialize(batch.withColumn("new", F.col("first_seen") == F.col("last_seen")).where("new <> is_pair"))
        subs = batch.where("new").withColumnRenamed("id", "seq").select(*entry.SUBMISSION_COLS)
        rows = subs.count()
        start = self._issued_before(batch_id)
        self._issued[batch_id] = start
        if rows == 0:
            return
        decided = batch.where("is_pair").selectExpr("id student_id", "paired_with course_id")
        outcomes = self._judge(subs, decided, rows, start)
        write_batch(outcomes, self.paths["outcomes"], batch_id)
        written = self.spark.read.schema(outcomes.schema).parquet(f"{self.paths['outcomes']}/batch_id={batch_id}")
        write_batch(entry.as_grade_rows(written), self.paths["grades"], batch_id)
        write_batch(entry.rejected_rows(written), self.paths["rejected"], batch_id)
        self._issued[batch_id] = max(start, written.agg(F.max("grade_id")).first()[0] or 0)

    def _issued_before(self, batch_id: int) -> int:
        """The highest grade id issued by batches before ``batch_id`` (or stored
        at the start); scans the appended grades only after a restart."""
        if batch_id - 1 in self._issued:
            return self._issued[batch_id - 1]
        appended = read_before(self.spark, self.paths["grades"], batch_id)
        issued = None if appended is None else appended.agg(F.max("grade_id")).first()[0]
        return max(self.start_max, issued or 0)

    def _judge(self, subs: DataFrame, decided: DataFrame, rows: int, start: int) -> DataFrame:
        """Outcomes of new submissions; ``decided`` are pairs that had one in range in an earlier batch."""
        if self.policy == "coursework":
            judged = entry.judge_coursework(self.ds, subs, lookups=self._lookups, dedup=False)
        else:
            enrolled = keys_in_batch(self._lookups["enrolled"], subs, PAIR, rows)
            graded = keys_in_batch(self._lookups["graded"], subs, PAIR, rows).union(decided).distinct()
            judged = entry.judge_exam(self.ds, subs, enrolled=enrolled, graded=graded)
        return entry.number_outcomes(judged, start)

    def run(self, source: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Enter every feed file available under ``source`` and stop, continuing from ``checkpoint``."""
        feed = read_feed_stream(self.spark, source, "grade_submissions", files_per_batch)
        (sightings(feed, self.policy == "exam").writeStream.outputMode("update").foreachBatch(self).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def outcomes(self) -> DataFrame:
        return read_all(self.spark, self.paths["outcomes"])


def run_grade_entry_stream(ds: Tables, source: str, out: str, checkpoint: str, policy: str = "exam",
                           files_per_batch: int | None = None) -> DataFrame:
    """Run entry over every feed file available under ``source`` and stop
    (``availableNow``); rerunning with the same ``checkpoint`` continues where
    the last run ended. Returns all outcomes written so far."""
    handler = GradeEntryStream(ds, out, policy)
    handler.run(source, checkpoint, files_per_batch)
    return handler.outcomes()
