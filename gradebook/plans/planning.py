"""Planning reports over enrollments: exam conflicts, an exam timetable, and how long cohorts stay."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.operators.ids import assign_dense_ids
from gradebook.operators.keys import enrolled_pairs
from gradebook.session import materialize
from gradebook.sources.tables import Tables

# Courses of one student whose partners are listed in one row of work, and courses placed in one step of the timetable.
LEAD_COURSES = 256
COURSES_PER_STEP = 4096
YEAR_START = dt.date(2025, 9, 1)


def _taken(ds: Tables, enrolled_from: dt.date | None) -> DataFrame:
    rows = ds.enrollments if enrolled_from is None else ds.enrollments.where(F.col("enrolled_on") >= F.lit(enrolled_from))
    return enrolled_pairs(rows)


def ordered_pairs(lists: DataFrame, items: str, first: str, second: str) -> DataFrame:
    """Every pair of items of a student's list as columns ``first`` and ``second``, in the order of the list, with the other
    columns of ``lists``.

    A long list is dealt out in parts to several tasks, each of which pairs its part with the items after it.
    """
    others = [c for c in lists.columns if c not in ("student_id", items)]
    starts = F.sequence(F.lit(1), F.size(items), F.lit(LEAD_COURSES))
    short = lists.where(F.size(items).between(2, LEAD_COURSES)).select(*others, items, F.lit(1).alias("_start"))
    long = lists.where(F.size(items) > LEAD_COURSES).select("student_id", *others, items, F.explode(starts).alias("_start"))
    long = long.repartition("student_id", "_start").select(*others, items, "_start")
    lead = F.posexplode(F.slice(items, F.col("_start"), LEAD_COURSES))
    return short.unionByName(long).select(*others, items, "_start", lead.alias("_place", first)).select(
        *others, first, F.explode(F.slice(items, F.col("_start") + F.col("_place") + 1, F.size(items))).alias(second))


def shared_students(taken: DataFrame) -> DataFrame:
    """Per pair of courses, the students who take both, from distinct pairs of student and course.

    The courses of a student make one sorted list. Counts are combined before they are shuffled.
    """
    lists = taken.groupBy("student_id").agg(F.sort_array(F.collect_list("course_id")).alias("courses"))
    pairs = ordered_pairs(lists, "courses", "course_a", "course_b")
    return pairs.groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("shared_students"))


def exam_conflicts(ds: Tables, enrolled_from: dt.date | None = None) -> DataFrame:
    """Pairs of courses with common students, and how many. With a date, only enrollments from then on count."""
    return shared_students(_taken(ds, enrolled_from))


def _place_courses(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The first free slot of each course of one step, in order of rank."""
    slots: dict[int, int] = {}
    for rank, used, before in rows.sort_values("rank")[["rank", "used", "before"]].itertuples(index=False):
        busy = set(used) | {slots[r] for r in before}
        slots[rank] = next(s for s in range(1, len(busy) + 2) if s not in busy)
    return pd.DataFrame({"rank": slots.keys(), "slot": slots.values()}, dtype=np.int64)


def exam_timetable(ds: Tables, enrolled_from: dt.date = YEAR_START, step: int = COURSES_PER_STEP) -> DataFrame:
    """An exam slot for every course taken since ``enrolled_from``, so that no student has two exams at once.

    Courses take the first slot that no conflicting course has, those with most students first and then by id. They are
    placed ``step`` at a time: the slots of earlier steps are joined to a step's courses, and only the conflicts inside
    the step meet in one task.
    """
    taken = materialize(_taken(ds, enrolled_from))
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("students")).withColumn("_fewer", -F.col("students"))
    ranked = materialize(assign_dense_ids(sizes, ["_fewer", "course_id"], "rank").select("course_id", "students", "rank"))
    rank = ranked.select("course_id", "rank")
    edges = (shared_students(taken).join(rank.toDF("course_a", "_a"), "course_a").join(rank.toDF("course_b", "_b"), "course_b")
             .select(F.least("_a", "_b").alias("earlier"), F.greatest("_a", "_b").alias("rank")))
    edges = materialize(edges)
    placed = ranked.select("rank", F.lit(0).cast("long").alias("slot")).limit(0)
    for low in range(0, ranked.count(), step):
        own = ranked.where(F.col("rank").between(low + 1, low + step)).select("rank")
        near = edges.where(F.col("rank").between(low + 1, low + step))
        used = near.where(F.col("earlier") <= low).join(placed.toDF("earlier", "slot"), "earlier").groupBy("rank").agg(
            F.collect_set("slot").alias("used"))
        inside = near.where(F.col("earlier") > low).groupBy("rank").agg(F.collect_list("earlier").alias("before"))
        rows = own.join(used, "rank", "left").join(inside, "rank", "left").select(
            "rank", F.lit(low).alias("step"), *(F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("used", "before")))
        placed = materialize(placed.unionByName(rows.groupBy("step").applyInPandas(_place_courses, "rank long, slot long")))
    return ranked.join(placed, "rank").select("course_id", F.col("slot").cast("int").alias("slot"), "students")


def cohort_retention(ds: Tables) -> DataFrame:
    """Per department and registration year, the students who enroll in each year and those graduated by then."""
    cohort = ["department_id", "cohort_year"]
    students = ds.students.where(F.col("registered_on").isNotNull()).select(
        "student_id", "department_id", F.year("registered_on").alias("cohort_year"), F.year("graduated_on").alias("year"))
    active = ds.enrollments.select("student_id", F.year("enrolled_on").alias("year")).where("year is not null").distinct()
    enrolled = active.join(students.drop("year"), "student_id").groupBy(*cohort, "year").agg(F.count(F.lit(1)).alias("active"))
    # One row for each cohort and year of graduation, null for those who haven't graduated.
    left = students.groupBy(*cohort, "year").agg(F.count(F.lit(1)).alias("members"))
    # A cohort has a row for each year at most, so its years can be summed up together.
    years = left.unionByName(enrolled, allowMissingColumns=True).groupBy(*cohort).agg(
        F.sum("members").alias("cohort_size"),
        F.collect_list(F.when(F.col("members").isNotNull() & F.col("year").isNotNull(), F.struct("year", "members"))).alias("left"),
        F.collect_list(F.when(F.col("active").isNotNull(), F.struct("year", "active"))).alias("enrolled"))
    row = years.select(*cohort, "cohort_size", "left", F.explode("enrolled").alias("e"))
    graduated = F.aggregate("left", F.lit(0).cast("long"),
                            lambda total, g: total + F.when(g["year"] <= F.col("e.year"), g["members"]).otherwise(0))
    return row.select(*cohort, F.col("e.year").alias("activity_year"), "cohort_size", F.col("e.active").alias("active_students"),
                      graduated.alias("graduated_students"))
