"""Plan shape: no Python in the hot path, no Cartesian products, pushdown and pruning."""

import pytest

from gradebook import runners
from gradebook.sources.tables import Tables
from gradebook.plans import reports

from conftest import sf_dir

LAZY = ["student_averages", "department_success", "course_analysis", "course_dashboard", "all_transcripts",
        "enter_exam_grades", "entitlement_matrix", "check_values", "check_references", "enrollment_grade_gaps",
        "score_grades_coursework", "department_year_averages", "top_students", "visible_grades"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_or_cartesian(spark, name):
    ds = Tables.at(spark, sf_dir("sf0.001"))
    job = {"enter_exam_grades": lambda d: __import__("gradebook.plans.entry", fromlist=["x"]).enter_exam_grades(d),
           "entitlement_matrix": lambda d: __import__("gradebook.plans.access", fromlist=["x"]).entitlement_matrix(d),
           "check_values": lambda d: __import__("gradebook.plans.quality", fromlist=["x"]).check_values(d),
           "check_references": lambda d: __import__("gradebook.plans.quality", fromlist=["x"]).check_references(d),
           "score_grades_coursework": lambda d: __import__("gradebook.plans.grading", fromlist=["x"])
           .score_stored_grades(d, "coursework"),
           "visible_grades": lambda d: __import__("gradebook.plans.access", fromlist=["x"]).visible_grades(d, "x"),
           }.get(name) or getattr(reports, name)
    plan = plan_of(job(ds))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_lookup_filter_reaches_parquet(spark):
    df = reports.grade_lookup(Tables.at(spark, sf_dir("sf0.01")), 20000000005, 700004)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(student_id), IsNotNull(course_id), EqualTo(student_id,20000000005)" in plan


def test_scan_reads_only_needed_columns(spark):
    df = reports.department_headcount(Tables.at(spark, sf_dir("sf0.01")))
    plan = plan_of(df)
    assert "ReadSchema: struct<department_id:bigint>" in plan
    assert "first_name" not in plan


def test_exam_judging_never_groups_whole_pairs(spark):
    from gradebook.plans import entry
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = entry.judge_exam(Tables.at(spark, sf_dir("sf0.01")))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Window" not in plan
    # The lowest seq of each pair is taken below every join of submissions.
    assert plan.count("min(seq") >= 1 and "partial_min(seq" in plan
