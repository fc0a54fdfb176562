"""Approximate distinct counts stay within their error bounds of the exact counts."""

import pytest
from pyspark.sql import functions as F

from gradebook.operators.keys import with_grade_dates
from gradebook.plans import approx
from gradebook.sources.tables import Tables

from conftest import sf_dir


def _within(approx_n, exact_n):
    if exact_n >= 1000:
        return abs(approx_n - exact_n) <= 0.05 * exact_n
    return abs(approx_n - exact_n) <= 50


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_course_counts(spark, folder):
    ds = Tables.at(spark, sf_dir(folder))
    exact = {r.course_id: r.n for r in ds.enrollments.groupBy("course_id").agg(
        F.count_distinct("student_id").alias("n")).collect()}
    got = {r.course_id: r.approx_students for r in approx.approx_course_enrollment_counts(ds).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_department_year_counts(spark, folder):
    ds = Tables.at(spark, sf_dir(folder))
    dated = with_grade_dates(ds.grades.select("student_id", "course_id"), ds.enrollments)
    j = dated.join(ds.students.select("student_id", "department_id"), "student_id")
    exact = {(r.department_id, r.grade_year): r.n for r in j.groupBy("department_id", "grade_year").agg(
        F.count_distinct("student_id").alias("n")).collect()}
    got = {(r.department_id, r.grade_year): r.approx_students
           for r in approx.approx_department_student_counts(ds).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
