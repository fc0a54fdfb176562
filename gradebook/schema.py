"""Declared schemas and constraint metadata of the academic tables.

Parquet enforces no constraint, so the keys, references and text lengths
declared here drive the validation jobs in :mod:`gradebook.plans.quality`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _struct(("department_id", L), ("department_name", S), ("faculty_name", S)),
    "students": _struct(
        ("student_id", L), ("first_name", S), ("last_name", S), ("department_id", L),
        ("registered_on", D), ("graduated_on", D),
    ),
    "courses": _struct(("course_id", L), ("course_name", S), ("department_id", L)),
    "enrollments": _struct(("enrollment_id", L), ("student_id", L), ("course_id", L), ("enrolled_on", D)),
    "grades": _struct(
        ("grade_id", L), ("student_id", L), ("course_id", L), ("midterm", I), ("final", I),
        ("score", DBL), ("status", S),
    ),
    "attendance": _struct(("student_id", L), ("course_id", L), ("sessions_total", I), ("sessions_attended", I)),
    "assignment_scores": _struct(("student_id", L), ("assignment_id", L), ("mark", I)),
    "quiz_scores": _struct(("student_id", L), ("quiz_id", L), ("mark", I)),
    "grade_submissions": _struct(
        ("seq", L), ("student_id", L), ("course_id", L), ("midterm", I), ("final", I),
        ("submitted_at", TS), ("entered_by", S),
    ),
    "grade_changes": _struct(
        ("change_seq", L), ("grade_id", L), ("midterm", I), ("final", I), ("changed_by", S),
        ("changed_at", TS), ("note", S),
    ),
    "accounts": _struct(
        ("user_id", L), ("user_name", S), ("student_id", L), ("teacher_id", L),
        ("roles", T.ArrayType(S, True)), ("head_department_id", L),
    ),
    "teacher_courses": _struct(("teacher_id", L), ("course_id", L)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name a ``parent.parent_column`` row."""

    table: str
    column: str
    parent: str
    parent_column: str


# Primary key of every table. The two feeds are keyed by their sequence number.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "departments": ("department_id",),
    "students": ("student_id",),
    "courses": ("course_id",),
    "enrollments": ("enrollment_id",),
    "grades": ("grade_id",),
    "attendance": ("student_id", "course_id"),
    "assignment_scores": ("student_id", "assignment_id"),
    "quiz_scores": ("student_id", "quiz_id"),
    "grade_submissions": ("seq",),
    "grade_changes": ("change_seq",),
    "accounts": ("user_id",),
    "teacher_courses": ("teacher_id", "course_id"),
}

# Feeds deliver some rows twice; a copy repeats the sequence number.
FEEDS: dict[str, str] = {"grade_submissions": "seq", "grade_changes": "change_seq"}

# Key sets that must not repeat: primary keys plus the declared unique keys.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("departments", ("department_id",)),
    ("departments", ("department_name",)),
    ("students", ("student_id",)),
    ("courses", ("course_id",)),
    ("enrollments", ("enrollment_id",)),
    ("enrollments", ("student_id", "course_id")),
    ("grades", ("grade_id",)),
    ("grades", ("student_id", "course_id")),
    ("attendance", ("student_id", "course_id")),
    ("assignment_scores", ("student_id", "assignment_id")),
    ("quiz_scores", ("student_id", "quiz_id")),
    ("accounts", ("user_id",)),
    ("accounts", ("user_name",)),
    ("teacher_courses", ("teacher_id", "course_id")),
)

REFERENCES: tuple[Reference, ...] = (
    Reference("students", "department_id", "departments", "department_id"),
    Reference("courses", "department_id", "departments", "department_id"),
    Reference("enrollments", "student_id", "students", "student_id"),
    Reference("enrollments", "course_id", "courses", "course_id"),
    Reference("grades", "student_id", "students", "student_id"),
    Reference("grades", "course_id", "courses", "course_id"),
    Reference("attendance", "student_id", "students", "student_id"),
    Reference("attendance", "course_id", "courses", "course_id"),
    Reference("assignment_scores", "student_id", "students", "student_id"),
    Reference("quiz_scores", "student_id", "students", "student_id"),
)

# Declared text lengths, in characters: VARCHAR(n) columns of the source schema.
TEXT_LENGTHS: dict[str, int] = {
    "first_name": 20,
    "last_name": 20,
    "department_name": 50,
    "faculty_name": 50,
    "course_name": 50,
    "user_name": 50,
    "status": 10,
    "changed_by": 100,
}

# Mark columns that must lie in 0-100 when present.
MARK_COLUMNS: tuple[str, ...] = ("midterm", "final", "mark")


def marks_of(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c in MARK_COLUMNS]


def texts_of(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c in TEXT_LENGTHS]
