"""The marks each stored grade held over time, and those it held at a given moment.

Version 0 is the stored grade; every valid correction makes the next version in ``change_seq`` order. Feed times can run
backwards, so a version is valid from the latest time among the corrections up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.operators.keys import PAIR, drop_feed_repeats
from gradebook.operators.ranges import value_buckets
from gradebook.operators.running import running
from gradebook.session import materialize
from gradebook.sources.tables import Tables


def _buckets(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _versions(ds: Tables) -> DataFrame:
    """Versions without ``valid_to``."""
    changes = ds.grade_changes.where(S.marks_in_range()).select("change_seq", "grade_id", "midterm", "final", "changed_by", "changed_at")
    known = drop_feed_repeats(changes, "change_seq").join(ds.grades.select("grade_id"), "grade_id", "left_semi")
    made = running(known, "grade_id", [F.col("change_seq")], value_buckets(ds.grade_changes, "change_seq", _buckets(changes)),
                   {"valid_from": "changed_at"}, count="version")
    stored = ds.grades.select("grade_id", "midterm", "final", F.lit(0).alias("version"))
    return made.drop("changed_at").unionByName(stored, allowMissingColumns=True).withColumn("version", F.col("version").cast("int"))


def grade_versions(ds: Tables) -> DataFrame:
    """Every version of every stored grade with the time it was valid; exactly one is valid at any moment."""
    versions = materialize(_versions(ds))
    following = versions.where("version > 0").select("grade_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["grade_id", "version"], "left").select(
        "grade_id", "version", "midterm", "final", "change_seq", "changed_by", "valid_from", "valid_to")


def _seconds(time: str) -> Column:
    """Whole seconds since 1970 of a time without zone, whatever zone the session has."""
    return F.unix_date(F.to_date(time)) * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def marks_at_submission(ds: Tables) -> DataFrame:
    """Per submission and stored grade of its student and course, the marks the grade held at that time.

    An as-of join: corrections and submissions are put in one order of time, a correction ahead of a submission of the
    same moment, and each submission takes the highest version up to it.
    """
    stored = ds.grades.select("grade_id", *PAIR, F.col("midterm").alias("_midterm"), F.col("final").alias("_final"))
    asked = drop_feed_repeats(ds.grade_submissions, "seq").join(stored, PAIR).withColumn("_at", F.col("submitted_at"))
    made = _versions(ds).where("version > 0").select(
        "grade_id", F.col("valid_from").alias("_at"), F.struct("version", "midterm", "final").alias("_version"))
    events = materialize(asked.select("grade_id", "_at", "seq", "entered_by", "midterm", "final", "_midterm", "_final")
                         .unionByName(made, allowMissingColumns=True).withColumn("_second", _seconds("_at")))
    placed = running(events, "grade_id", [F.col("_at"), F.col("seq").asc_nulls_first()],
                     value_buckets(events, "_second", _buckets(events)), {"_held": "_version"})
    corrected = F.col("_held").isNotNull()
    midterm = F.when(corrected, F.col("_held.midterm")).otherwise(F.col("_midterm"))
    final = F.when(corrected, F.col("_held.final")).otherwise(F.col("_final"))
    return placed.where(F.col("seq").isNotNull()).select(
        "seq", "grade_id", "entered_by", F.coalesce("_held.version", F.lit(0)).alias("version"), midterm.alias("held_midterm"),
        final.alias("held_final"), (F.col("midterm").eqNullSafe(midterm) & F.col("final").eqNullSafe(final)).alias("same_marks"))
