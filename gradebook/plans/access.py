"""Role-scoped grade datasets.

These filter rows for a login's roles; they are not a security boundary,
since anyone who can read the files can read every grade. A login sees its
own student's grades (role ``student``), the grades of courses it teaches
(role ``teacher``) and the grades of students of the department it heads
(role ``department_head``).

Key sets are built small first (one login's students, courses, department)
and semi-joined to grades, so the grades table is scanned once and never
multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.functions.exact import ratio_half_up, scaled_units
from gradebook.sources.tables import Tables

STUDENT, TEACHER, HEAD = "student", "teacher", "department_head"
GRADE_COLS = ["grade_id", "student_id", "course_id", "midterm", "final", "score", "status"]
NAMES = ["first_name", "last_name"]


def _param(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def own_grades(ds: Tables, user_name) -> DataFrame:
    """Grades of the students linked to accounts with exactly that login name."""
    students = (ds.accounts.where((F.col("user_name") == _param(user_name)) & F.col("student_id").isNotNull())
                .select("student_id").distinct())
    return (ds.grades.join(students, "student_id", "left_semi")
            .join(ds.students.select("student_id"), "student_id", "left_semi")
            .join(ds.courses.select("course_id", "course_name"), "course_id")
            .select("grade_id", "student_id", "course_name", "midterm", "final", "score", "status"))


def teacher_grades(ds: Tables, teacher_id=None) -> DataFrame:
    """Grades per teaching assignment; a grade appears once per teacher of its course."""
    tc = ds.teacher_courses
    if teacher_id is not None:
        tc = tc.where(F.col("teacher_id") == _param(teacher_id))
    assigned = tc.join(ds.courses.select("course_id", "course_name"), "course_id")
    return (ds.grades.select(*GRADE_COLS).join(assigned, "course_id")
            .join(ds.students.select("student_id", *NAMES), "student_id")
            .select("teacher_id", "grade_id", "student_id", *NAMES, "course_name", "midterm", "final",
                    "score", "status"))


def department_grades(ds: Tables, department_id=None) -> DataFrame:
    """Departments with their students and grades, keeping departments without
    students and students without grades."""
    deps = ds.departments.select("department_id", "department_name")
    studs = ds.students.select("student_id", *NAMES, "department_id")
    if department_id is not None:
        deps = deps.where(F.col("department_id") == _param(department_id))
        studs = studs.where(F.col("department_id") == _param(department_id))
    graded = (studs.join(ds.grades.select("grade_id", "student_id", "course_id", "score", "status"),
                         "student_id", "left")
              .join(ds.courses.select("course_id", "course_name"), "course_id", "left"))
    cols = ["department_id", "department_name", "student_id", *NAMES, "grade_id", "course_name", "score", "status"]
    # Same rows as departments left-joined to the graded students, but the
    # large side is never the non-preserved side of an outer join: an inner
    # join (which may broadcast the departments, or split a hot department's
    # rows) plus one empty row per department that no student names.
    matched = graded.join(deps, "department_id").select(*cols)
    named = studs.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    empty = deps.join(named, "department_id", "left_anti").select(
        "department_id", "department_name", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("student_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("grade_id", "bigint"),
            ("course_name", "string"), ("score", "double"), ("status", "string"))])
    return matched.unionByName(empty)


def _has_role(role: str) -> Column:
    return F.coalesce(F.array_contains("roles", role), F.lit(False))


def _grants(accounts: DataFrame, ds: Tables) -> list[tuple[str, DataFrame, str]]:
    """Per rule: (flag name, key table with user_id and the grade column, grade column)."""
    by_student = (accounts.where(_has_role(STUDENT) & F.col("student_id").isNotNull())
                  .select("user_id", "student_id"))
    by_course = (accounts.where(_has_role(TEACHER) & F.col("teacher_id").isNotNull())
                 .select("user_id", "teacher_id")
                 .join(ds.teacher_courses, "teacher_id").select("user_id", "course_id").distinct())
    by_head = (accounts.where(_has_role(HEAD) & F.col("head_department_id").isNotNull())
               .select("user_id", F.col("head_department_id").alias("department_id"))
               .join(ds.students.select("student_id", "department_id"), "department_id")
               .select("user_id", "student_id").distinct())
    return [("via_student", by_student, "student_id"), ("via_teacher", by_course, "course_id"),
            ("via_head", by_head, "student_id")]


def visible_grades(ds: Tables, user_name) -> DataFrame:
    """All grades one login may see through its roles, each once."""
    accounts = ds.accounts.where(F.col("user_name") == _param(user_name))
    grades = ds.grades.select(*GRADE_COLS)
    flags = []
    for name, keys, col in _grants(accounts, ds):
        k = keys.select(col).distinct().withColumn(name, F.lit(True))
        grades = grades.join(k, col, "left")
        flags.append(F.col(name).isNotNull())
    return grades.where(flags[0] | flags[1] | flags[2]).select(*GRADE_COLS)


def entitlement_matrix(ds: Tables) -> DataFrame:
    """Per login and visible grade, which roles grant it."""
    parts = []
    for name, keys, col in _grants(ds.accounts, ds):
        hits = keys.join(ds.grades.select("grade_id", col), col).select("user_id", "grade_id")
        parts.append(hits.select("user_id", "grade_id", *[F.lit(n == name).alias(n) for n in
                                                          ("via_student", "via_teacher", "via_head")]))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("user_id", "grade_id").agg(
        F.bool_or("via_student").alias("via_student"), F.bool_or("via_teacher").alias("via_teacher"),
        F.bool_or("via_head").alias("via_head"))


def teacher_course_report(ds: Tables, fail_label: str = S.FAIL) -> DataFrame:
    """Per teaching assignment of a known course: grade rows, mean stored score
    (2 dp) and failures; a course without grades gives 0, null, 0."""
    per_course = ds.grades.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(scaled_units(F.col("score"))).alias("units"),
        F.count("score").alias("scored"), F.count_if(F.col("status") == fail_label).alias("failed"))
    assigned = ds.teacher_courses.join(ds.courses.select("course_id", "course_name"), "course_id")
    j = assigned.join(per_course, "course_id", "left")
    return j.select("teacher_id", "course_id", "course_name",
                    F.coalesce(F.col("rows"), F.lit(0)).alias("graded_count"),
                    ratio_half_up(F.col("units"), F.col("scored") * 10 ** 6, 2, 5).alias("average"),
                    F.coalesce(F.col("failed"), F.lit(0)).alias("failed_count"))
