"""The per-course grade summary kept current while submissions arrive.

The stream drops repeated ``seq`` values (a copy can arrive any time later,
so the de-duplication state has no time limit), judges each submission with
the coursework rules through stream-static joins, and keeps one aggregate row
per course in the state store. There is no watermark: late ``submitted_at``
values count like any other row. Each batch writes the starting totals of the
stored grades plus the streamed totals as partition ``batch_id=<n>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.plans import entry, summary
from gradebook.sources.tables import Tables
from gradebook.streaming.feeds import has_batches, read_feed_stream, write_batch


def streamed_totals(ds: Tables, stream: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per-course totals of accepted coursework entries in the stream."""
    subs = stream.select(*entry.SUBMISSION_COLS).dropDuplicates(["seq"])
    judged = entry.judge_coursework(ds, subs, lookups=lookups, dedup=False)
    accepted = judged.where(F.col("error_code").isNull())
    return summary.course_totals(accepted)


def run_course_summary_stream(ds: Tables, source: str, out: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the summary stream over every available file under ``source``
    (``availableNow``), continuing from ``checkpoint``; returns the latest
    stored summary."""
    spark = ds.spark
    start_path = os.path.join(out, "start")
    summary.initial_summary(ds.grades).write.mode("overwrite").parquet(start_path)
    lookups = {}
    for name, df in entry.coursework_lookups(ds).items():
        path = os.path.join(out, "lookups", name)
        df.write.mode("overwrite").parquet(path)
        lookups[name] = spark.read.parquet(path)
    start = spark.read.parquet(start_path)
    table = os.path.join(out, "summary")

    def store(totals: DataFrame, batch_id: int) -> None:
        combined = summary.apply_changes(start.unionByName(totals.select(*summary.SUMMARY_COLS)))
        write_batch(combined, table, batch_id)

    stream = read_feed_stream(spark, source, "grade_submissions", files_per_batch)
    query = (streamed_totals(ds, stream, lookups).writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_summary(spark, table, start)


def latest_summary(spark, table: str, start: DataFrame) -> DataFrame:
    """The summary written by the latest batch (the starting totals if none ran)."""
    if not has_batches(spark, table):
        return summary.apply_changes(start)
    stored = spark.read.parquet(table)
    last = stored.select(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == last).drop("batch_id")
