"""Comparisons of courses by the marks of the students they share: preparation by earlier courses, and fair means."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.functions.exact import ratio_half_up
from gradebook.functions.scoring import score_tenths
from gradebook.operators.keys import PAIR
from gradebook.plans.planning import ordered_pairs
from gradebook.session import materialize
from gradebook.sources.tables import Tables

# The solution is reached once the courses' means are balanced to this many points, as a root mean square over all grades.
BALANCED = 1e-7


def _scored(ds: Tables) -> DataFrame:
    """Student, course and the exact score in tenths of every grade that has all of them."""
    rows = ds.grades.select(*PAIR, score_tenths().alias("tenths"))
    return rows.where("student_id is not null and course_id is not null and tenths is not null")


def course_preparation(ds: Tables) -> DataFrame:
    """Per pair of courses, how students who started the first one on an earlier day score in the second.

    ``prepared_count`` and ``prepared_mean`` are theirs, ``other_count`` and ``other_mean`` those of everyone else with a
    grade and a dated enrollment in the second course. Repeated grades count each time. A student starts a course on the
    day of the earliest enrollment.
    """
    # Enrollments and grades of a pair meet in one aggregation, so repeated enrollments can't repeat grades.
    starts = ds.enrollments.where("student_id is not null and course_id is not null").select(*PAIR, F.col("enrolled_on").alias("day"))
    both = starts.unionByName(_scored(ds), allowMissingColumns=True)
    taken = materialize(both.groupBy(*PAIR).agg(F.min("day").alias("day"), F.count("tenths").alias("scored"), F.sum("tenths").alias("tenths"))
                        .where("day is not null"))
    lists = taken.groupBy("student_id").agg(F.sort_array(F.collect_list(F.struct("day", "course_id", "scored", "tenths"))).alias("courses"))
    pairs = ordered_pairs(lists, "courses", "first", "next").where("next.scored > 0 and first.day < next.day")
    prepared = pairs.groupBy(F.col("first.course_id").alias("earlier_course"), F.col("next.course_id").alias("later_course")).agg(
        F.sum("next.scored").alias("prepared_count"), F.sum("next.tenths").alias("tenths"))
    every = taken.where("scored > 0").groupBy(F.col("course_id").alias("later_course")).agg(
        F.sum("scored").alias("all_count"), F.sum("tenths").alias("all_tenths"))
    others = F.col("all_count") - F.col("prepared_count")
    return prepared.join(every, "later_course").select(
        "earlier_course", "later_course", "prepared_count",
        ratio_half_up(F.col("tenths"), F.col("prepared_count") * 10, 6, 9).alias("prepared_mean"), others.alias("other_count"),
        ratio_half_up(F.col("all_tenths") - F.col("tenths"), others * 10, 6, 9).alias("other_mean"))


def _links(scored: DataFrame) -> DataFrame:
    """For every two courses with common students, in both directions: how firmly these tie them (``weight``), and by how
    much the first one's scores lie above the second's (``lead``, times the weight)."""
    cells = scored.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("tenths"))
    lists = cells.groupBy("student_id").agg(F.sort_array(F.collect_list(F.struct("course_id", "n", "tenths"))).alias("courses"),
                                            F.sum("n").alias("rows"))
    pairs = ordered_pairs(lists, "courses", "x", "y")
    ties = pairs.groupBy(F.col("x.course_id").alias("a"), F.col("y.course_id").alias("b")).agg(
        F.sum(F.col("x.n") * F.col("y.n") / F.col("rows")).alias("weight"),
        F.sum((F.col("x.tenths") * F.col("y.n") - F.col("y.tenths") * F.col("x.n")) / (F.col("rows") * 10)).alias("lead"))
    there, back = F.struct("a", "b", "weight", "lead"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "weight", (-F.col("lead")).alias("lead"))
    return ties.select(F.inline(F.array(there, back)))


def adjusted_course_means(ds: Tables) -> DataFrame:
    """Each course's mean score, plain and with the strength of its students taken out.

    Every score is explained as its course's adjusted mean plus its student's strength, with the least squared error.
    Students that two courses share tie them together. Among courses tied directly or through others, strengths average
    out to 0 over all grades, so adjusted means keep the overall mean.

    The strengths are eliminated first, which leaves one unknown for each course. Conjugate gradients solve for these, one
    pass over the course pairs a step. Steps start at the plain means and are scaled by the number of grades, which
    keeps the overall mean of every group of tied courses without having to find the groups.
    """
    scored = _scored(ds)
    links = materialize(_links(scored))
    courses = scored.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("tenths"))
    courses = courses.withColumn("mean", F.col("tenths") / (F.col("n") * 10.0))

    def pulled(column: str) -> DataFrame:
        """The sum of the linked courses' values, by weight."""
        near = links.join(courses.select(F.col("course_id").alias("b"), F.col(column).alias("_value")), "b")
        return near.groupBy(F.col("a").alias("course_id")).agg(
            F.sum(F.col("weight") * F.col("_value")).alias("pull"), F.sum("weight").alias("ties"), F.sum("lead").alias("lead"))

    zero = F.lit(0.0)
    courses = materialize(courses.join(pulled("mean"), "course_id", "left").select(
        "course_id", "n", "tenths", "mean", F.coalesce("ties", zero).alias("ties"),
        F.coalesce(F.col("lead") - F.col("ties") * F.col("mean") + F.col("pull"), zero).alias("rest")))
    courses = courses.withColumn("step", F.col("rest") / F.col("n"))
    while True:
        own = courses.join(pulled("step").select("course_id", "pull"), "course_id", "left")
        courses = materialize(own.withColumn("moved", F.col("ties") * F.col("step") - F.coalesce("pull", zero)).drop("pull"))
        rest, moved = F.col("rest"), F.col("moved")
        rows, left, cross, square, bend = courses.agg(
            F.sum("n"), F.sum(rest * rest / F.col("n")), F.sum(rest * moved / F.col("n")), F.sum(moved * moved / F.col("n")),
            F.sum(F.col("step") * moved)).first()
        if not rows or math.sqrt(left / rows) <= BALANCED or bend <= 0:
            break
        size = left / bend
        after = max(left - 2 * size * cross + size * size * square, 0.0)
        courses = courses.select("course_id", "n", "tenths", "ties", (F.col("mean") + size * F.col("step")).alias("mean"),
                                 (rest - size * moved).alias("rest"), "step")
        courses = courses.withColumn("step", F.col("rest") / F.col("n") + (after / left) * F.col("step"))
    return courses.select("course_id", F.col("n").alias("graded_count"),
                          ratio_half_up(F.col("tenths"), F.col("n") * 10, 6, 9).alias("plain_mean"), F.col("mean").alias("adjusted_mean"))
