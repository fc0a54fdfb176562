"""Grade corrections with history and audit trails.

A correction sets both marks of one stored grade. Changes with a mark outside
0-100 are rejected, changes to unknown grades are ignored, and per grade the
valid change with the highest ``change_seq`` wins. Corrections never rescore:
the stored score and status stay as they were, and both logs record every
grade with a winning change, even when its marks did not change.

The winner per grade is one ``max(struct(change_seq, ...))`` aggregate, so a
grade corrected many times is reduced map-side and feed copies need no
separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.functions.text import marks_text
from gradebook.operators.keys import drop_feed_repeats
from gradebook.session import materialize
from gradebook.sources.tables import Tables

GRADE_COLS = ["grade_id", "student_id", "course_id", "midterm", "final", "score", "status"]
AUDIT_TABLE = "Notlar"
AUDIT_OPERATION = "UPDATE"


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes (one per ``change_seq``) with a mark outside 0-100."""
    return drop_feed_repeats(changes.where(~S.marks_in_range()), "change_seq")


def winning_changes(changes: DataFrame, grades: DataFrame) -> DataFrame:
    """Per known grade id, the valid change with the highest ``change_seq``:
    ``grade_id, change_seq, midterm, final, changed_by, changed_at``."""
    valid = changes.where(S.marks_in_range())
    best = valid.groupBy("grade_id").agg(
        F.max(F.struct("change_seq", "midterm", "final", "changed_by", "changed_at")).alias("w"))
    known = best.join(grades.select("grade_id"), "grade_id", "left_semi")
    return known.select("grade_id", "w.change_seq", "w.midterm", "w.final", "w.changed_by", "w.changed_at")


def corrected_grades(grades: DataFrame, winners: DataFrame) -> DataFrame:
    """Grades with winning marks applied and ``changed`` set; score and status kept."""
    w = winners.select("grade_id", F.col("midterm").alias("_m"), F.col("final").alias("_f"),
                       F.lit(True).alias("_changed"))
    j = grades.select(*GRADE_COLS).join(w, "grade_id", "left")
    changed = F.col("_changed").isNotNull()
    return j.select("grade_id", "student_id", "course_id",
                    F.when(changed, F.col("_m")).otherwise(F.col("midterm")).alias("midterm"),
                    F.when(changed, F.col("_f")).otherwise(F.col("final")).alias("final"),
                    "score", "status", changed.alias("changed"))


def apply_grade_corrections(ds: Tables) -> DataFrame:
    """Stored grades after the correction feed, one row per grade."""
    return corrected_grades(ds.grades, winning_changes(ds.grade_changes, ds.grades))


def history_entries(before: DataFrame, winners: DataFrame) -> DataFrame:
    """One history row per corrected grade: the score before, who and when."""
    return (winners.select("grade_id", "changed_by", "changed_at")
            .join(before.select("grade_id", F.col("score").alias("old_score")), "grade_id")
            .select("grade_id", "old_score", "changed_by", "changed_at"))


def audit_entries(before: DataFrame, winners: DataFrame) -> DataFrame:
    """One audit row per corrected grade with old and new values as fixed text."""
    j = winners.alias("w").join(before.alias("b"), "grade_id")
    return j.select(
        "grade_id", F.lit(AUDIT_TABLE).alias("table_name"), F.lit(AUDIT_OPERATION).alias("operation"),
        marks_text(F.col("b.midterm"), F.col("b.final"), F.col("b.score")).alias("old_value"),
        marks_text(F.col("w.midterm"), F.col("w.final"), F.col("b.score")).alias("new_value"),
        F.col("w.changed_by").alias("changed_by"), F.to_date(F.col("w.changed_at")).alias("changed_on"))


def correction_activity(ds: Tables) -> DataFrame:
    """Per grade and login, valid, superseded and rejected corrections of known grades.

    Every valid correction but the grade's last is superseded. The last one is found per grade with a
    maximum, so no window holds all corrections of a grade.
    """
    changes = drop_feed_repeats(ds.grade_changes.select("change_seq", "grade_id", "changed_by", "midterm", "final"), "change_seq")
    per_login = changes.groupBy("grade_id", "changed_by").agg(
        F.count_if(S.marks_in_range()).alias("valid_count"), F.count_if(~S.marks_in_range()).alias("rejected_count"),
        F.max(F.when(S.marks_in_range(), F.col("change_seq"))).alias("_own"))
    last = per_login.groupBy("grade_id").agg(F.max("_own").alias("_last"))
    known = per_login.join(last, "grade_id").join(ds.grades.select("grade_id"), "grade_id", "left_semi")
    superseded = F.col("valid_count") - F.coalesce((F.col("_own") == F.col("_last")).cast("long"), F.lit(0))
    return known.select("grade_id", "changed_by", "valid_count", superseded.alias("superseded_count"), "rejected_count")


def grade_history_entries(ds: Tables) -> DataFrame:
    return history_entries(ds.grades, winning_changes(ds.grade_changes, ds.grades))


def audit_log_entries(ds: Tables) -> DataFrame:
    return audit_entries(ds.grades, winning_changes(ds.grade_changes, ds.grades))


def write_corrections(ds: Tables, target: dict[str, str]) -> DataFrame:
    """Apply the feed and write ``grades`` (replacement table), append
    ``history`` and ``audit`` rows and write ``rejected`` changes to the paths
    in ``target``; returns the written grades.

    Winners are checkpointed once so the three outputs agree.
    """
    winners = materialize(winning_changes(ds.grade_changes, ds.grades))
    corrected_grades(ds.grades, winners).write.mode("overwrite").parquet(target["grades"])
    history_entries(ds.grades, winners).write.mode("append").parquet(target["history"])
    audit_entries(ds.grades, winners).write.mode("append").parquet(target["audit"])
    rejected_changes(ds.grade_changes).write.mode("overwrite").parquet(target["rejected"])
    return ds.spark.read.parquet(target["grades"])
