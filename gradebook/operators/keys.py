"""Key-level helpers: feed copies, student and course pairs, grade dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["student_id", "course_id"]


def drop_feed_repeats(feed: DataFrame, key: str, *cluster: str) -> DataFrame:
    """Keep one row per feed sequence number.

    A feed copy is equal in every column, so de-duplicating on ``cluster``
    plus ``key`` is the same as on ``key`` alone; passing the columns a plan is
    already partitioned by (for example the student and course pair after a
    join) lets Spark drop copies without another shuffle.
    """
    return feed.dropDuplicates([*cluster, key])


def pair_counts(df: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per (student_id, course_id), nulls grouped as values."""
    return df.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name))


def enrolled_pairs(enrollments: DataFrame) -> DataFrame:
    """Distinct non-null (student_id, course_id) pairs that have an enrollment."""
    return (enrollments.select(*PAIR)
            .where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
            .distinct())


def graded_pairs(grades: DataFrame) -> DataFrame:
    """Distinct non-null (student_id, course_id) pairs that hold a stored grade."""
    return enrolled_pairs(grades)


def first_enrollment_dates(enrollments: DataFrame) -> DataFrame:
    """Earliest non-null ``enrolled_on`` per pair, as ``grade_date``."""
    return (enrollments.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
            .groupBy(*PAIR).agg(F.min("enrolled_on").alias("grade_date")))


def with_grade_dates(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Grades with ``grade_date`` (earliest enrollment of the pair) and ``grade_year``.

    A grade has no date of its own; undated grades keep a null date.
    """
    dated = grades.join(first_enrollment_dates(enrollments), PAIR, "left")
    return dated.withColumn("grade_year", F.year("grade_date"))


def with_student_department(df: DataFrame, students: DataFrame) -> DataFrame:
    """Adds the student's ``department_id``; null for unknown students."""
    return df.join(students.select("student_id", "department_id"), "student_id", "left")
