"""The spread of each course's scores kept current while grade entries arrive.

Entries are judged like any streamed exam-rule entry. Each batch then adds its accepted scores to one quantile sketch per
course, so earlier scores are never read again. The sketches after a batch are stored as partition ``batch_id=<n>`` and
start from those of the batch before it: a batch that is retried after a stop replaces its own and counts no row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.sources.files import is_written
from gradebook.sources.tables import Tables
from gradebook.streaming.feeds import has_batches, write_batch
from gradebook.streaming.grade_entry import GradeEntryStream

# Sketches of this size keep ranks within about 0.4% however many scores they hold; a few thousand scores stay exact.
SKETCH_SIZE = 1024
QUANTILES = {"p10": 0.10, "p25": 0.25, "median": 0.50, "p75": 0.75, "p90": 0.90}


def score_sketches(grades: DataFrame) -> DataFrame:
    """Per course (null is a course of its own), the number of scores and a sketch of them."""
    return grades.where(F.col("score").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("scored_count"), F.kll_sketch_agg_double(F.col("score"), F.lit(SKETCH_SIZE)).alias("sketch"))


def merged(held: DataFrame, added: DataFrame) -> DataFrame:
    """Both sets of sketches as one."""
    a, b = held.alias("a"), added.alias("b")
    both = a.join(b, F.col("a.course_id").eqNullSafe(F.col("b.course_id")), "full_outer")
    sketch = F.when(F.col("a.sketch").isNull(), F.col("b.sketch")).when(F.col("b.sketch").isNull(), F.col("a.sketch")).otherwise(
        F.kll_sketch_merge_double("a.sketch", "b.sketch"))
    count = F.coalesce("a.scored_count", F.lit(0)) + F.coalesce("b.scored_count", F.lit(0))
    return both.select(F.coalesce("a.course_id", "b.course_id").alias("course_id"), count.alias("scored_count"), sketch.alias("sketch"))


def quantiles(sketches: DataFrame) -> DataFrame:
    return sketches.select("course_id", "scored_count", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


class ScoreQuantileStream(GradeEntryStream):
    """``foreachBatch`` handler that enters grades and keeps ``sketches`` and ``quantiles`` under ``out``."""

    def __init__(self, ds: Tables, out: str):
        super().__init__(ds, out, "exam")
        self.paths |= {k: os.path.join(out, k) for k in ("start", "sketches", "quantiles")}
        if not is_written(self.spark, self.paths["start"]):
            score_sketches(ds.grades).write.mode("overwrite").parquet(self.paths["start"])

    def sketches(self, before: int | None = None) -> DataFrame:
        """The sketches after the last batch, or after the last one before the given batch."""
        if has_batches(self.spark, self.paths["sketches"]):
            stored = self.spark.read.parquet(self.paths["sketches"]).where("batch_id >= 0")
            stored = stored if before is None else stored.where(F.col("batch_id") < before)
            last = stored.agg(F.max("batch_id")).first()[0]
            if last is not None:
                return stored.where(F.col("batch_id") == last).drop("batch_id")
        return self.spark.read.parquet(self.paths["start"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        if not has_batches(self.spark, self.paths["grades"]):
            return
        accepted = self.spark.read.parquet(self.paths["grades"]).where(F.col("batch_id") == batch_id)
        write_batch(merged(self.sketches(batch_id), score_sketches(accepted)), self.paths["sketches"], batch_id)
        write_batch(quantiles(self.sketches()), self.paths["quantiles"], batch_id)


def run_score_quantile_stream(ds: Tables, source: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Enter every feed file available under ``source`` (``availableNow``), continuing from ``checkpoint``; returns the
    quantiles of all stored and entered scores."""
    handler = ScoreQuantileStream(ds, out)
    handler.run(source, checkpoint, files_per_batch)
    return quantiles(handler.sketches())
