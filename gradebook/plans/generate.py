"""Distributed generation of load-test tables.

Random values are drawn from a seeded 64-bit hash of the row's own ids, so a
table does not depend on how the work is split or retried. Draws pick from
the distinct ids of the given tables through a dense numbering of them, so no
table is ever paired with another in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.operators.ids import assign_dense_ids
from gradebook.operators.keys import PAIR, enrolled_pairs, graded_pairs
from gradebook.session import materialize

DEFAULT_AS_OF = dt.date(2026, 9, 1)


def draw(seed: int, tag: str, n: Column | int, *cols: Column) -> Column:
    """A uniform integer in ``0 .. n-1`` from the seeded hash of ``cols``."""
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *cols), bound.cast("long"))


def numbered_ids(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with a dense index ``_idx`` from 0, in value order."""
    ids = materialize(df.select(col).where(F.col(col).isNotNull()).distinct())
    return assign_dense_ids(ids, [col], "_idx", start=-1)


def _count(df: DataFrame, col: str) -> Column:
    return df.select(F.count_distinct(col)).scalar()


def generate_courses(spark: SparkSession, n: int = 100) -> DataFrame:
    """Courses 1..n named ``Ders<i>`` in departments ``(i-1) % 3 + 1``."""
    r = spark.range(1, n + 1)
    return r.select(F.col("id").alias("course_id"), F.concat(F.lit("Ders"), F.col("id").cast("string")).alias(
        "course_name"), (F.pmod(F.col("id") - 1, F.lit(3)) + 1).alias("department_id"))


def generate_students(spark: SparkSession, n: int, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students 1..n named ``Ad<i> Soyad<i>``, departments ``(i-1) % 3 + 1``,
    registered on ``as_of``."""
    r = spark.range(1, n + 1)
    i = F.col("id").cast("string")
    return r.select(F.col("id").alias("student_id"), F.concat(F.lit("Ad"), i).alias("first_name"),
                    F.concat(F.lit("Soyad"), i).alias("last_name"),
                    (F.pmod(F.col("id") - 1, F.lit(3)) + 1).alias("department_id"),
                    F.lit(as_of).cast("date").alias("registered_on"),
                    F.lit(None).cast("date").alias("graduated_on"))


def generate_submissions(spark: SparkSession, students: DataFrame, courses: DataFrame, n: int = 100_000,
                         seed: int = 0) -> DataFrame:
    """``n`` submissions ``seq`` 1..n with a uniform student and course (ignoring
    enrollment) and uniform marks 0-99."""
    seq = F.col("seq")
    base = spark.range(1, n + 1).withColumnRenamed("id", "seq")
    base = base.select("seq", draw(seed, "student", _count(students, "student_id"), seq).alias("_s"),
                       draw(seed, "course", _count(courses, "course_id"), seq).alias("_c"),
                       draw(seed, "midterm", 100, seq).cast("int").alias("midterm"),
                       draw(seed, "final", 100, seq).cast("int").alias("final"))
    s = numbered_ids(students, "student_id").withColumnRenamed("_idx", "_s")
    c = numbered_ids(courses, "course_id").withColumnRenamed("_idx", "_c")
    return base.join(s, "_s").join(c, "_c").select("seq", "student_id", "course_id", "midterm", "final")


def generate_enrollments(students: DataFrame, courses: DataFrame, k: int = 6, as_of=DEFAULT_AS_OF,
                         seed: int = 0) -> DataFrame:
    """Exactly ``min(k, courses)`` distinct random courses per student, dated
    ``as_of`` minus 0-999 days.

    Each student's course set is drawn with Floyd's sampling over course
    indexes inside one array expression, so every set of that size is equally
    likely and no student is paired with all courses.
    """
    n = F.col("_n")
    size = F.least(F.lit(k).cast("long"), n)
    sid = F.col("student_id")

    def step(acc, j):
        t = F.pmod(F.xxhash64(F.lit(seed), F.lit("course"), sid, j), j + 1)
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    picks = F.aggregate(F.sequence(n - size, n - 1), F.array().cast("array<bigint>"), step)
    studs = numbered_ids(students, "student_id").withColumn("_n", _count(courses, "course_id"))
    drawn = studs.select("student_id", "_idx", size.alias("_k"),
                         F.posexplode(F.when(size > 0, picks).otherwise(F.array().cast("array<bigint>")))
                         .alias("_slot", "_c"))
    c = numbered_ids(courses, "course_id").withColumnRenamed("_idx", "_c")
    j = drawn.join(c, "_c")
    days = F.pmod(F.xxhash64(F.lit(seed), F.lit("date"), F.col("student_id"), F.col("course_id")), F.lit(1000))
    return j.select((F.col("_idx") * F.col("_k") + F.col("_slot") + 1).alias("enrollment_id"), "student_id",
                    "course_id", F.date_sub(F.lit(as_of).cast("date"), days.cast("int")).alias("enrolled_on"))


# Samples up to this size are taken with a per-partition top-k and one merge;
# larger ones are ranked by a distributed dense numbering instead.
TOP_K_LIMIT = 10_000


def sample_ungraded_grades(enrollments: DataFrame, grades: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``min(n, candidates)`` random enrolled but ungraded pairs with marks 0-100.

    Candidates are ranked by a seeded hash key and the ``n`` smallest kept,
    which gives every subset of that size the same chance. Small samples use a
    top-``n`` per partition; large ones number the candidates densely in key
    order (the hash keys spread evenly over the buckets) and keep ranks up to
    ``n``, so no task ever holds the whole sample.
    """
    cand = enrolled_pairs(enrollments).join(graded_pairs(grades), PAIR, "left_anti")
    cand = cand.withColumn("_key", F.xxhash64(F.lit(seed), F.lit("pick"), F.col("student_id"), F.col("course_id")))
    order = ["_key", "student_id", "course_id"]
    if n <= TOP_K_LIMIT:
        picked = cand.orderBy(*order).limit(n)
    else:
        picked = assign_dense_ids(cand, order, "_rank").where(F.col("_rank") <= n)
    ids = [F.col("student_id"), F.col("course_id")]
    return picked.select("student_id", "course_id", draw(seed, "midterm", 101, *ids).cast("int").alias("midterm"),
                         draw(seed, "final", 101, *ids).cast("int").alias("final"))
