"""Lifecycle jobs: partition pruning, tier split, rerunnable archiving,
materialized reports and clustered copies."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradebook.plans import lifecycle, reports
from gradebook.sources.tables import Tables

from compare import assert_same_rows, rows_of_spark
from conftest import sf_dir


@pytest.fixture(scope="module")
def ds(spark):
    return Tables.at(spark, sf_dir("sf0.01"))


def test_partitioned_reads_prune(spark, ds):
    path = os.path.join(tempfile.mkdtemp(prefix="part-"), "grades")
    lifecycle.write_partitioned(lifecycle.partition_grades(ds), path)
    years = sorted(p for p in os.listdir(path) if p.startswith("grade_year="))
    assert "grade_year=__HIVE_DEFAULT_PARTITION__" in years or ds.grades.count() == ds.grades.join(
        ds.enrollments.select("student_id", "course_id"), ["student_id", "course_id"], "left_semi").count()
    stored = lifecycle.read_partitioned(spark, path)
    assert_same_rows(rows_of_spark(stored), rows_of_spark(lifecycle.partition_grades(ds)))
    one_year = stored.where(F.col("grade_year") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(grade_year" in plan and "(grade_year#" in plan
    assert one_year.count() == stored.where("grade_year = 2020").count() > 0


def test_hot_and_cold_tiers(spark, ds):
    tiers = lifecycle.split_hot_cold(ds, as_of=dt.date(2026, 9, 1), years=2)
    path = os.path.join(tempfile.mkdtemp(prefix="tiers-"), "tiers")
    lifecycle.write_tiers(tiers, path)
    assert sorted(os.listdir(path))[-2:] == ["tier=cold", "tier=hot"]
    assert spark.read.parquet(path).count() == ds.grades.count()
    counts = {r.tier: r["count"] for r in tiers.groupBy("tier").count().collect()}
    assert counts.get("hot", 0) > 0 and counts.get("cold", 0) > 0


def test_leap_day_cutoff(spark):
    df = spark.createDataFrame([(dt.date(2028, 2, 29),)], "d date")
    assert df.select(lifecycle.cutoff(F.col("d"), 2)).first()[0] == dt.date(2026, 2, 28)


def test_archive_is_rerunnable(spark, ds):
    work = tempfile.mkdtemp(prefix="archive-")
    archive, live = os.path.join(work, "archive"), os.path.join(work, "live")
    first = rows_of_spark(lifecycle.archive_grades(ds, archive, live, as_of=dt.date(2026, 9, 1), years=5))
    second = rows_of_spark(lifecycle.archive_grades(ds, archive, live, as_of=dt.date(2026, 9, 1), years=5))
    assert_same_rows(first, second)
    stored_archive = spark.read.parquet(archive)
    assert stored_archive.count() == stored_archive.select("grade_id").distinct().count() > 0
    both = stored_archive.select("grade_id").unionByName(spark.read.parquet(live).select("grade_id"))
    assert both.count() == both.distinct().count() == ds.grades.count()


def test_archive_after_a_stop(spark, ds):
    work = tempfile.mkdtemp(prefix="archive-stop-")
    archive, live = os.path.join(work, "archive"), os.path.join(work, "live")
    labels = lifecycle.archive_labels(ds)
    # A run stopped after writing part of the archive and none of the live table.
    part = labels.where("location = 'archive'").limit(5).select(*lifecycle.GRADE_COLS, "grade_date")
    part.write.parquet(archive)
    result = lifecycle.archive_grades(ds, archive, live)
    assert_same_rows(rows_of_spark(result), rows_of_spark(labels.select("grade_id", "grade_date", "location")))


def test_archive_after_a_stop_before_its_first_file(spark, ds):
    work = tempfile.mkdtemp(prefix="archive-stop-")
    archive, live = os.path.join(work, "archive"), os.path.join(work, "live")
    os.makedirs(os.path.join(archive, "_temporary", "0"))
    result = lifecycle.archive_grades(ds, archive, live)
    assert_same_rows(rows_of_spark(result), rows_of_spark(lifecycle.archive_labels(ds).select("grade_id", "grade_date", "location")))


def test_materialized_dashboard_serves_stored_rows(spark, ds):
    path = os.path.join(tempfile.mkdtemp(prefix="dash-"), "dash")
    served = lifecycle.materialize_course_dashboard(ds, path)
    assert_same_rows(rows_of_spark(served), rows_of_spark(reports.course_dashboard(ds)))
    changed = ds.replace(grades=ds.grades.where(F.col("grade_id") % 2 == 0))
    assert_same_rows(rows_of_spark(lifecycle.serve_report(spark, path)), rows_of_spark(served))
    refreshed = lifecycle.materialize_course_dashboard(changed, path)
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(reports.course_dashboard(changed)))


def test_clustered_copy_skips_files(spark, ds):
    path = os.path.join(tempfile.mkdtemp(prefix="cluster-"), "grades")
    copy = lifecycle.cluster_grades_for_lookup(ds, path)
    assert_same_rows(rows_of_spark(copy), rows_of_spark(ds.grades))
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        stats = pq.ParquetFile(os.path.join(path, f)).metadata.row_group(0).column(1).statistics
        if stats is not None and stats.has_min_max:
            ranges.append((stats.min, stats.max))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    narrow = lifecycle.cluster_grades_for_lookup(ds, path + "-narrow", columns=["score"])
    assert narrow.columns == ["grade_id", "score", "student_id", "course_id"] or set(narrow.columns) == {
        "grade_id", "student_id", "course_id", "score"}
