"""Tables for readers outside the operational database: a wide table of facts, and grades released without ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.operators.keys import PAIR
from gradebook.plans.lifecycle import refresh_report, serve_report
from gradebook.session import materialize
from gradebook.sources.tables import Tables

GRADE = ["grade_id", "midterm", "final", "score", "status"]
SESSIONS = ["sessions_total", "sessions_attended"]
# What a released grade may tell about its student, from coarse to fine.
TRAITS = ["department_id", "cohort_year", "course_id"]


def student_course_facts(ds: Tables) -> DataFrame:
    """One row for every student and course that enrollments, grades or attendance name together.

    Of several grades the one with the highest id is shown. Ids that the students or courses table lacks keep their row,
    with nulls for what is unknown.
    """
    # The three tables are stacked and grouped once, instead of being joined.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        ds.enrollments.select(*PAIR, "enrolled_on", F.lit(1).alias("enrollment")),
        ds.grades.select(*PAIR, F.struct(*GRADE).alias("grade")),
        ds.attendance.select(*PAIR, F.struct(*SESSIONS).alias("sessions"))])
    pairs = stacked.where("student_id is not null and course_id is not null").groupBy(*PAIR).agg(
        F.count("enrollment").alias("enrollment_count"), F.min("enrolled_on").alias("first_enrolled"),
        F.count("grade").alias("grade_count"), F.max("grade").alias("grade"), F.max("sessions").alias("sessions"))
    students = ds.students.join(ds.departments.select("department_id", "faculty_name"), "department_id", "left").select(
        "student_id", "department_id", "faculty_name", F.year("registered_on").alias("cohort_year"))
    courses = ds.courses.select("course_id", F.col("department_id").alias("course_department_id"))
    return pairs.join(students, "student_id", "left").join(courses, "course_id", "left").select(
        *PAIR, "department_id", "faculty_name", "cohort_year", "course_department_id", "enrollment_count", "first_enrolled",
        "grade_count", *(F.col(f"grade.{c}") for c in GRADE), *(F.col(f"sessions.{c}") for c in SESSIONS))


def store_student_course_facts(ds: Tables, path: str) -> DataFrame:
    """Refresh the stored facts under ``path`` and serve them; readers don't need the source tables."""
    facts = student_course_facts(ds)
    refresh_report(facts, path)
    return serve_report(ds.spark, path, facts.schema)


def _same(a: DataFrame, b: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``a`` joined with ``b`` on keys that may be null; a null equals a null."""
    named = b.withColumnsRenamed({k: f"_{k}" for k in keys})
    equal = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.lit(True))
    return a.join(named, equal, how).drop(*(f"_{k}" for k in keys))


def research_extract(ds: Tables, min_students: int = 10) -> DataFrame:
    """Marks of stored grades without ids, each with as many traits as at least ``min_students`` students share.

    ``detail`` is the number of traits shown: department, registration year and course, or fewer of them from the right.
    Grades are released in groups, finest first, and those of small groups wait for the next coarser round. What is still
    too rare with all traits hidden is withheld. Grades of unknown students are left out.
    """
    students = ds.students.select("student_id", "department_id", F.year("registered_on").alias("cohort_year"))
    rows = ds.grades.select("student_id", "course_id", "midterm", "final").join(students, "student_id")
    waiting = rows.select(*TRAITS, "student_id").distinct()
    groups = None
    for detail in range(len(TRAITS), 0, -1):
        traits = TRAITS[:detail]
        members = waiting.select(*traits, "student_id").distinct().groupBy(*traits).agg(F.count(F.lit(1)).alias("members"))
        sizes = materialize(members.select(*traits, (F.col("members") >= min_students).alias(f"big_{detail}")))
        groups = sizes if groups is None else _same(groups, sizes, traits, "left")
        waiting = materialize(_same(waiting, sizes.where(~F.col(f"big_{detail}")).select(*traits), traits, "left_semi"))
    # All that is left makes one last group.
    last = waiting.select("student_id").distinct().limit(min_students).count() >= min_students
    shown = F.when(F.col("big_3"), 3).when(F.col("big_2"), 2).when(F.col("big_1"), 1)
    groups = groups.select(*TRAITS, (F.coalesce(shown, F.lit(0)) if last else shown).alias("detail")).where("detail is not null")
    released = _same(rows, groups, TRAITS, "inner")
    return released.select("detail", *(F.when(F.col("detail") > k, F.col(c)).alias(c) for k, c in enumerate(TRAITS)), "midterm", "final")
