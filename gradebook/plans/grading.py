"""Scoring stored marks under the three grading policies.

``basic`` and ``exam`` only read the two marks. ``coursework`` also needs the
student's mean homework and quiz marks over all courses, which are reduced to
one row per student before the join, so the join input grows with students,
not with coursework rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.sources.tables import Tables

POLICIES = ("basic", "exam", "coursework")


def coursework_means(ds: Tables) -> DataFrame:
    """Per student found in homework or quiz marks: mean and count of non-null
    homework marks and of non-null quiz marks (null mean when none)."""
    hw = ds.assignment_scores.groupBy("student_id").agg(
        F.avg("mark").alias("homework_mean"), F.count("mark").alias("homework_count"))
    qz = ds.quiz_scores.groupBy("student_id").agg(
        F.avg("mark").alias("quiz_mean"), F.count("mark").alias("quiz_count"))
    both = hw.join(qz, "student_id", "full_outer")
    return both.select(
        "student_id", "homework_mean",
        F.coalesce(F.col("homework_count"), F.lit(0)).alias("homework_count"),
        "quiz_mean", F.coalesce(F.col("quiz_count"), F.lit(0)).alias("quiz_count"))


def with_coursework_means(df: DataFrame, ds: Tables) -> DataFrame:
    """Adds ``homework_mean`` and ``quiz_mean`` of the row's student (null when none)."""
    means = coursework_means(ds).select("student_id", "homework_mean", "quiz_mean")
    return df.join(means, "student_id", "left")


def score_grades(df: DataFrame, ds: Tables, policy: str = "basic", normalized: bool = False) -> DataFrame:
    """Adds ``score`` and ``status`` to rows with ``midterm`` and ``final``.

    ``basic`` and ``exam`` give an exact ``decimal(4,1)`` score; ``coursework``
    a double. The stored score and status, if present, are replaced.
    """
    base = df.drop("score", "status")
    if policy == "basic":
        t = S.score_tenths()
        return base.withColumns({"score": S.tenths_to_score(t), "status": S.basic_status(t)})
    if policy == "exam":
        t = S.score_tenths()
        return base.withColumns({"score": S.tenths_to_score(t), "status": S.exam_status(t)})
    if policy == "coursework":
        joined = with_coursework_means(base, ds)
        score = S.coursework_score(F.col("homework_mean"), F.col("quiz_mean"), normalized=normalized)
        scored = joined.withColumn("score", score)
        scored = scored.withColumn("status", S.coursework_status(F.col("score"), normalized=normalized))
        return scored.drop("homework_mean", "quiz_mean")
    raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")


def stale_grade_results(ds: Tables, tolerance: float = 0.000001) -> DataFrame:
    """Stored grades whose score and status follow from their marks under none of the three policies.

    Corrections change marks but never rescore, so corrected grades show up here until they are graded anew.
    """
    rows = with_coursework_means(ds.grades.select("grade_id", "student_id", "midterm", "final", "score", "status"), ds)
    tenths = S.score_tenths()
    coursework = S.coursework_score(F.col("homework_mean"), F.col("quiz_mean"))
    policies = [(S.tenths_to_score(tenths).cast("double"), S.basic_status(tenths)),
                (S.tenths_to_score(tenths).cast("double"), S.exam_status(tenths)),
                (coursework, S.coursework_status(coursework))]
    matches = [F.coalesce((F.col("score").isNull() & score.isNull() | (F.abs(F.col("score") - score) <= tolerance))
                          & (F.col("status") == status), F.lit(False)) for score, status in policies]
    return rows.where(~(matches[0] | matches[1] | matches[2])).select(
        "grade_id", "midterm", "final", "score", "status", S.weighted_score().alias("weighted_score"))


def score_stored_grades(ds: Tables, policy: str = "basic", normalized: bool = False) -> DataFrame:
    """Every stored grade rescored from its marks: ``grade_id, score, status``."""
    return score_grades(ds.grades.select("grade_id", "student_id", "midterm", "final"), ds, policy,
                        normalized).select("grade_id", "score", "status")
