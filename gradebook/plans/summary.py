"""Per-course grade summary maintained from signed changes.

Instead of recomputing from every grade, the stored summary is updated with
the rows inserted since (+1) and the old images of rows removed or replaced
(-1). Counts and the exact score sum are additive, so the update is a union
and one aggregation over the summary plus the change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S

SUMMARY_COLS = ["course_id", "graded_count", "scored_count", "score_sum", "passed_count", "failed_count"]


def course_totals(grades: DataFrame, sign: int = 1, pass_label: str = S.PASS,
                  fail_label: str = S.FAIL) -> DataFrame:
    """Signed per-course totals of grade-shaped rows."""
    score6 = F.col("score").cast("decimal(38,6)")
    g = grades.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("graded_count"), F.count("score").alias("scored_count"),
        F.sum(score6).alias("score_sum"),
        F.count_if(F.col("status") == pass_label).alias("passed_count"),
        F.count_if(F.col("status") == fail_label).alias("failed_count"))
    if sign == 1:
        return g.select(*SUMMARY_COLS)
    return g.select("course_id", *[(-F.col(c)).alias(c) for c in SUMMARY_COLS[1:]])


def apply_changes(summary: DataFrame, inserted: DataFrame | None = None,
                  removed: DataFrame | None = None) -> DataFrame:
    """The summary after adding ``inserted`` rows and subtracting ``removed`` images.

    Courses whose row count drops to zero leave the summary.
    """
    parts = summary.select(*SUMMARY_COLS)
    if inserted is not None:
        parts = parts.unionByName(course_totals(inserted, 1))
    if removed is not None:
        parts = parts.unionByName(course_totals(removed, -1))
    g = parts.groupBy("course_id").agg(
        F.sum("graded_count").cast("long").alias("graded_count"),
        F.sum("scored_count").cast("long").alias("scored_count"),
        F.sum("score_sum").cast("decimal(38,6)").alias("score_sum"),
        F.sum("passed_count").cast("long").alias("passed_count"),
        F.sum("failed_count").cast("long").alias("failed_count"))
    g = g.withColumn("score_sum", F.when(F.col("scored_count") > 0, F.col("score_sum")))
    return g.where(F.col("graded_count") != 0).select(*SUMMARY_COLS)


def initial_summary(grades: DataFrame) -> DataFrame:
    return apply_changes(course_totals(grades))
