"""Planning reports and the forecast against plain Python, with one student in very many courses."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradebook.plans import planning
from gradebook.plans.forecast import final_mark_forecast
from gradebook.sources.tables import Tables

from conftest import sf_dir
from fixtures import frame


def enrolled(spark, pairs, day=dt.date(2025, 10, 1)):
    return frame(spark, "enrollments", [dict(enrollment_id=i, student_id=s, course_id=c, enrolled_on=d[0] if d else day)
                                        for i, (s, c, *d) in enumerate(pairs)])


def made_up(courses=700, seed=3):
    """Student 1 takes every course, as an import account might; the others take a few."""
    draw = random.Random(seed)
    pairs = [(1, c) for c in range(courses)] + [(draw.randint(2, 90), draw.randint(0, 40)) for _ in range(400)]
    return pairs + pairs[:50] + [(None, 3), (5, None)]


def plain_conflicts(pairs):
    own = {}
    for s, c in {(s, c) for s, c, *_ in pairs if s is not None and c is not None}:
        own.setdefault(s, []).append(c)
    return Counter(pair for courses in own.values() for pair in combinations(sorted(courses), 2))


def test_conflicts_equal_a_pair_loop(spark):
    pairs = made_up()
    got = planning.exam_conflicts(Tables.of(spark, enrollments=enrolled(spark, pairs))).collect()
    assert {(r.course_a, r.course_b): r.shared_students for r in got} == plain_conflicts(pairs)
    late = [(1, 1, dt.date(2025, 9, 1)), (1, 2, dt.date(2025, 8, 31)), (1, 3, None), (1, 4, dt.date(2026, 1, 1))]
    ds = Tables.of(spark, enrollments=enrolled(spark, late))
    assert [tuple(r) for r in planning.exam_conflicts(ds, dt.date(2025, 9, 1)).collect()] == [(1, 4, 1)]


@pytest.mark.parametrize("step", [7, 4096])
def test_timetable_laws(spark, step):
    pairs = made_up(courses=30)
    rows = enrolled(spark, pairs)
    slots = {r.course_id: r for r in planning.exam_timetable(Tables.of(spark, enrollments=rows), step=step).collect()}
    conflicts = plain_conflicts(pairs)
    near = {c: set() for c in slots}
    for a, b in conflicts:
        assert slots[a].slot != slots[b].slot
        near[a].add(slots[b].slot)
        near[b].add(slots[a].slot)
    students = Counter(c for s, c in {p for p in pairs if None not in p})
    assert {c: r.students for c, r in slots.items()} == students
    assert all(set(range(1, r.slot)) <= near[c] for c, r in slots.items())
    again = planning.exam_timetable(Tables.of(spark, enrollments=rows.orderBy(F.rand(1)).repartition(5)), step=4096)
    assert {r.course_id: r.slot for r in again.collect()} == {c: r.slot for c, r in slots.items()}
    assert planning.exam_timetable(Tables.of(spark, enrollments=rows.limit(0)), step=step).count() == 0


def test_retention(spark):
    day = dt.date
    students = frame(spark, "students", [
        dict(student_id=1, department_id=1, registered_on=day(2020, 9, 1), graduated_on=day(2022, 7, 1)),
        dict(student_id=2, department_id=1, registered_on=day(2020, 1, 1)), dict(student_id=3, registered_on=day(2020, 1, 1)),
        dict(student_id=4, department_id=1), dict(student_id=5, department_id=1, registered_on=day(2020, 5, 5), graduated_on=day(2019, 1, 1))])
    taken = [(1, 1, day(2019, 3, 1)), (1, 2, day(2022, 3, 1)), (1, 2, day(2022, 9, 1)), (2, 1, day(2022, 1, 1)), (3, 1, day(2021, 1, 1)),
             (4, 1, day(2022, 1, 1)), (9, 1, day(2022, 1, 1)), (2, 1, None)]
    got = planning.cohort_retention(Tables.of(spark, students=students, enrollments=enrolled(spark, taken)))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 2020, 2019, 3, 1, 1), (1, 2020, 2022, 3, 2, 2), (None, 2020, 2021, 1, 1, 0)]


def test_forecast_error_and_held_out_marks(spark):
    ds = Tables.at(spark, sf_dir("sf0.01"))
    got = {r.grade_id: r for r in final_mark_forecast(ds).collect()}
    grades = [r for r in ds.grades.collect() if r.midterm is not None]
    assert set(got) == {r.grade_id for r in grades if r.grade_id % 5 == 0 or r.final is None}
    mean = np.mean([r.final for r in grades if r.grade_id % 5 and r.final is not None])
    known = [(got[r.grade_id].predicted_final, r.final) for r in grades if r.grade_id in got and r.final is not None]
    guess, final = map(np.array, zip(*known))
    assert len(known) >= 1000 and guess.min() >= 0 and guess.max() <= 100
    assert np.sqrt(np.mean((guess - final) ** 2)) <= 0.8 * np.sqrt(np.mean((mean - final) ** 2))
    assert all(r.at_risk == (0.4 * g.midterm + 0.6 * r.predicted_final < 50) for g in grades if (r := got.get(g.grade_id)))
    # Held-out finals, scores and statuses are replaced, and the rows come in another order: every forecast stays.
    hidden = ds.grades.withColumns({"final": F.when((F.col("grade_id") % 5 == 0) & F.col("final").isNotNull(), 0).otherwise(F.col("final")),
                                    "score": F.lit(1.0), "status": F.lit("x")}).repartition(7)
    again = {r.grade_id: r for r in final_mark_forecast(ds.replace(grades=hidden)).collect()}
    assert again == got


def test_forecast_without_known_finals(spark):
    grades = frame(spark, "grades", [dict(grade_id=1, midterm=40), dict(grade_id=2, student_id=3, course_id=1), dict(grade_id=5, midterm=80, final=3)])
    assert sorted(map(tuple, final_mark_forecast(Tables.of(spark, grades=grades)).collect())) == [
        (1, None, None, True, 40.0, True), (5, None, None, False, 80.0, False)]
