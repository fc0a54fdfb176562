"""Approximate distinct counts for dashboards.

HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side, so a
course or department holding a large share of all rows costs one sketch per
task instead of a shuffle of its students. The default relative standard
deviation of 1% keeps estimates well inside a 5% error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.operators.keys import with_grade_dates
from gradebook.sources.tables import Tables

RSD = 0.01


def approx_course_enrollment_counts(ds: Tables, rsd: float = RSD) -> DataFrame:
    """Per course id of enrollments: approximate distinct non-null students."""
    return ds.enrollments.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).cast("long").alias("approx_students"))


def approx_department_student_counts(ds: Tables, rsd: float = RSD) -> DataFrame:
    """Per student department and grading year: approximate distinct students with grades."""
    dated = with_grade_dates(ds.grades.select("student_id", "course_id"), ds.enrollments)
    j = dated.join(ds.students.select("student_id", "department_id"), "student_id")
    return j.groupBy("department_id", F.col("grade_year").cast("int").alias("grade_year")).agg(
        F.approx_count_distinct("student_id", rsd).cast("long").alias("approx_students"))
