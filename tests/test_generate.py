"""Invariants of the load-test generators: sizes, ranges, uniqueness and
independence from how the work is split."""

import collections

import pytest
from pyspark.sql import functions as F

from gradebook.plans import generate
from gradebook.sources.tables import Tables

from conftest import sf_dir


@pytest.fixture(scope="module")
def ds(spark):
    return Tables.at(spark, sf_dir("sf0.01"))


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return sorted(tuple(r) for r in fn().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_submissions(spark, ds):
    subs = generate.generate_submissions(spark, ds.students, ds.courses, n=5000, seed=3)
    got = subs.collect()
    assert len(got) == 5000 and sorted(r.seq for r in got) == list(range(1, 5001))
    students = {r.student_id for r in ds.students.select("student_id").collect()}
    courses = {r.course_id for r in ds.courses.select("course_id").collect()}
    assert all(r.student_id in students and r.course_id in courses for r in got)
    assert all(0 <= r.midterm <= 99 and 0 <= r.final <= 99 for r in got)
    assert len({r.student_id for r in got}) > len(students) * 0.9
    a = _with_partitions(spark, 3, lambda: generate.generate_submissions(spark, ds.students, ds.courses, 2000, 3))
    b = _with_partitions(spark, 17, lambda: generate.generate_submissions(spark, ds.students, ds.courses, 2000, 3))
    assert a == b
    c = sorted(tuple(r) for r in generate.generate_submissions(spark, ds.students, ds.courses, 2000, 4).collect())
    assert a != c


def test_enrollments(spark, ds):
    enr = generate.generate_enrollments(ds.students, ds.courses, k=6, seed=5).collect()
    per_student = collections.defaultdict(list)
    for r in enr:
        per_student[r.student_id].append(r.course_id)
    assert len(per_student) == ds.students.select("student_id").distinct().count()
    assert all(len(v) == 6 and len(set(v)) == 6 for v in per_student.values())
    assert len({r.enrollment_id for r in enr}) == len(enr)
    import datetime as dt
    lo, hi = dt.date(2026, 9, 1) - dt.timedelta(days=999), dt.date(2026, 9, 1)
    assert all(lo <= r.enrolled_on <= hi for r in enr)
    a = _with_partitions(spark, 2, lambda: generate.generate_enrollments(ds.students, ds.courses, seed=5))
    b = _with_partitions(spark, 13, lambda: generate.generate_enrollments(ds.students, ds.courses, seed=5))
    assert a == b


def test_enrollment_sets_are_uniform(spark):
    students = generate.generate_students(spark, 6000)
    courses = generate.generate_courses(spark, 4)
    sets = collections.Counter()
    for r in generate.generate_enrollments(students, courses, k=2, seed=11).groupBy("student_id").agg(
            F.sort_array(F.collect_list("course_id")).alias("c")).collect():
        sets[tuple(r.c)] += 1
    assert len(sets) == 6
    assert all(abs(v - 1000) < 150 for v in sets.values())


def test_fewer_courses_than_k(spark):
    students = generate.generate_students(spark, 50)
    courses = generate.generate_courses(spark, 3)
    enr = generate.generate_enrollments(students, courses, k=6, seed=1)
    counts = {r["count"] for r in enr.groupBy("student_id").count().collect()}
    assert counts == {3}


def test_sample_ungraded(spark, ds):
    picked = generate.sample_ungraded_grades(ds.enrollments, ds.grades, n=100, seed=2).collect()
    assert len(picked) == 100 and len({(r.student_id, r.course_id) for r in picked}) == 100
    graded = {(r.student_id, r.course_id) for r in ds.grades.select("student_id", "course_id").collect()}
    enrolled = {(r.student_id, r.course_id) for r in ds.enrollments.select("student_id", "course_id").collect()}
    assert all((r.student_id, r.course_id) in enrolled - graded for r in picked)
    assert all(0 <= r.midterm <= 100 and 0 <= r.final <= 100 for r in picked)
    candidates = len({p for p in enrolled - graded if None not in p})
    everything = generate.sample_ungraded_grades(ds.enrollments, ds.grades, n=10 ** 9, seed=2).count()
    assert everything == candidates
    # The ranked path keeps exactly n rows, and the same ones as the top-k path.
    big = generate.TOP_K_LIMIT + 1
    ranked = generate.sample_ungraded_grades(ds.enrollments, ds.grades, n=big, seed=2)
    assert ranked.count() == min(big, candidates)
    small = {(r.student_id, r.course_id) for r in picked}
    top = {(r.student_id, r.course_id) for r in ranked.collect()}
    assert small <= top
