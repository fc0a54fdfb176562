"""Data lifecycle: partitioned layout, hot and cold tiers, archiving,
materialized reports and clustered copies for lookups.

A stored grade has no date of its own; its ``grade_date`` is the earliest
enrollment date of its student and course, and its department is the
student's. Writes use ``rebalance`` hints on the partition columns, so
adaptive execution splits a hot partition over several tasks instead of
sending it to one writer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.operators.keys import with_grade_dates, with_student_department
from gradebook.plans.reports import course_dashboard
from gradebook.schema import SCHEMAS
from gradebook.session import materialize
from gradebook.sources.files import path_exists
from gradebook.sources.tables import Tables

GRADE_COLS = SCHEMAS["grades"].fieldNames()
DEFAULT_AS_OF = dt.date(2026, 9, 1)

PARTITIONED_SCHEMA = T.StructType(SCHEMAS["grades"].fields + [
    T.StructField("grade_date", T.DateType()),
    T.StructField("grade_year", T.IntegerType()),
    T.StructField("department_id", T.LongType()),
])


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def cutoff(as_of, years: int) -> Column:
    """``as_of`` minus whole years, same month and day (29 February → 28 February)."""
    return F.add_months(_date(as_of), -12 * years)


def dated_grades(ds: Tables) -> DataFrame:
    """Grades with ``grade_date``, ``grade_year`` and the student's ``department_id``."""
    dated = with_grade_dates(ds.grades.select(*GRADE_COLS), ds.enrollments)
    dated = with_student_department(dated, ds.students)
    return dated.select(*GRADE_COLS, "grade_date", F.col("grade_year").cast("int").alias("grade_year"),
                        "department_id")


def partition_grades(ds: Tables) -> DataFrame:
    """Grades with the year and department columns they are partitioned by."""
    return dated_grades(ds)


def write_partitioned(df: DataFrame, path: str, keys=("grade_year", "department_id")) -> None:
    """Write ``df`` partitioned by ``keys`` (nulls get their own partition), replacing the whole table."""
    (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned grades folder with the declared column types."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def split_hot_cold(ds: Tables, as_of=DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """Grades with ``grade_date`` and ``tier``: cold if dated before the cutoff or the
    student graduated on or before ``as_of``; otherwise hot."""
    dated = with_grade_dates(ds.grades.select(*GRADE_COLS), ds.enrollments)
    grads = ds.students.select("student_id", "graduated_on")
    j = dated.join(grads, "student_id", "left")
    cold = (F.col("grade_date") < cutoff(as_of, years)) | (
        F.col("graduated_on").isNotNull() & (F.col("graduated_on") <= _date(as_of)))
    return j.select(*GRADE_COLS, "grade_date",
                    F.when(F.coalesce(cold, F.lit(False)), F.lit("cold")).otherwise(F.lit("hot")).alias("tier"))


def write_tiers(tiers: DataFrame, path: str) -> None:
    """Write the labelled grades under ``path/tier=hot`` and ``path/tier=cold``, replacing both."""
    (tiers.hint("rebalance", "tier").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("tier").parquet(path))


def archive_labels(ds: Tables, as_of=DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Grades with ``grade_date`` and ``location``: ``archive`` when dated strictly before the cutoff."""
    dated = with_grade_dates(ds.grades.select(*GRADE_COLS), ds.enrollments)
    old = F.coalesce(F.col("grade_date") < cutoff(as_of, years), F.lit(False))
    return dated.select(*GRADE_COLS, "grade_date",
                        F.when(old, F.lit("archive")).otherwise(F.lit("live")).alias("location"))


def archive_grades(ds: Tables, archive_path: str, live_path: str, as_of=DEFAULT_AS_OF,
                   years: int = 5) -> DataFrame:
    """Move old grades into the archive table and write the remaining live table.

    The archive append skips grade ids it already holds, so a rerun (or a run
    after a stop) adds no duplicate. The archive is committed before the live
    table is written; ``live_path`` must not be the folder ``ds.grades`` reads.
    Returns ``grade_id, grade_date, location`` read back from both tables.
    """
    spark = ds.spark
    rows = materialize(archive_labels(ds, as_of, years))
    old = rows.where(F.col("location") == "archive").select(*GRADE_COLS, "grade_date")
    stored = T.StructType(SCHEMAS["grades"].fields + [T.StructField("grade_date", T.DateType())])
    if path_exists(spark, archive_path):
        held = spark.read.schema(stored).parquet(archive_path).select("grade_id")
        old = old.join(held, "grade_id", "left_anti")
    old.write.mode("append").parquet(archive_path)
    live = rows.where(F.col("location") == "live").select(*GRADE_COLS, "grade_date")
    live.write.mode("overwrite").parquet(live_path)
    archived = (spark.read.schema(stored).parquet(archive_path).join(ds.grades.select("grade_id"), "grade_id", "left_semi")
                .select("grade_id", "grade_date", F.lit("archive").alias("location")))
    kept = spark.read.schema(stored).parquet(live_path).select("grade_id", "grade_date", F.lit("live").alias("location"))
    return archived.unionByName(kept)


def refresh_report(report: DataFrame, path: str, refresh_id: str | None = None) -> str:
    """Store ``report`` as the new snapshot under ``path`` and return its id.

    Two slots take turns: a refresh replaces the older snapshot, so the one that
    readers may still have open stays until the refresh after. Ids sort by refresh time.
    """
    rid = refresh_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:6]
    spark, slot = report.sparkSession, 0
    if path_exists(spark, path):
        held = T.StructType([T.StructField("refresh_id", T.StringType()), T.StructField("slot", T.IntegerType())])
        last = spark.read.schema(held).parquet(path).agg(F.max_by("slot", "refresh_id")).first()[0]
        slot = 0 if last is None else 1 - last
    report.withColumn("refresh_id", F.lit(rid)).write.mode("overwrite").parquet(f"{path}/slot={slot}")
    return rid


def serve_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the latest stored snapshot under ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("refresh_id", T.StringType())]))
    stored = reader.parquet(path)
    latest = stored.select(F.max("refresh_id")).scalar()
    return stored.where(F.col("refresh_id") == latest).drop("refresh_id", "slot")


def materialize_course_dashboard(ds: Tables, path: str) -> DataFrame:
    """Refresh the stored course dashboard and serve the stored copy."""
    report = course_dashboard(ds)
    refresh_report(report, path)
    return serve_report(ds.spark, path, report.schema)


def cluster_table(df: DataFrame, keys: list[str], path: str, columns: list[str] | None = None,
                  ranges: int | None = None) -> None:
    """Write a copy sorted by ``keys`` (nulls first), range-partitioned so each
    file covers one key range; Parquet min/max statistics then let a lookup by
    the leading key skip unrelated files and row groups. ``columns`` narrows the
    copy to the keys plus those columns."""
    cols = list(dict.fromkeys(list(keys) + list(columns))) if columns else df.columns
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys]
    (df.select(*cols).repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))


def cluster_grades_for_lookup(ds: Tables, path: str, columns: list[str] | None = None) -> DataFrame:
    """Cluster grades by student and course into ``path`` and read the copy back.

    ``columns`` narrows the copy to ``grade_id``, ``student_id``, ``course_id``
    plus the listed columns.
    """
    keep = None if columns is None else ["grade_id", *columns]
    cluster_table(ds.grades, ["student_id", "course_id"], path, columns=keep)
    return ds.spark.read.parquet(path)
