"""Course comparisons and released extracts against plain Python, with one student in very many courses."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gradebook.plans import comparisons, extracts
from gradebook.sources.tables import Tables

from fixtures import frame


def grades(spark, rows):
    return frame(spark, "grades", [dict(grade_id=i, student_id=s, course_id=c, midterm=m, final=f) for i, (s, c, m, f) in enumerate(rows)])


def groups_of(rows):
    """The courses tied by shared students, as a label for each course."""
    label = {c: c for _, c, *_ in rows}
    for _ in label:
        for s in {r[0] for r in rows}:
            own = {c for t, c, *_ in rows if t == s}
            low = min(label[c] for c in own)
            label.update(dict.fromkeys(own, low))
    return label


def best_means(rows):
    """Adjusted means by a dense least-squares fit, with one more equation for each group."""
    courses, students = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    label = groups_of(rows)
    matrix = np.zeros((len(rows) + len(courses), len(courses) + len(students)))
    score = np.zeros(len(matrix))
    for k, (s, c, m, f) in enumerate(rows):
        col = len(courses) + students.index(s)
        matrix[k, courses.index(c)] = matrix[k, col] = 1
        score[k] = 0.4 * m + 0.6 * f
        matrix[len(rows) + courses.index(label[c]), col] += 1
    return dict(zip(courses, np.linalg.lstsq(matrix, score, rcond=None)[0]))


def made_up_scores(seed=5):
    """Two groups of courses, a chain of courses that only single students tie together, and a course of its own."""
    draw = random.Random(seed)
    mark = lambda: draw.randint(0, 100)
    rows = [(draw.randint(1, 30), draw.randint(1, 9), mark(), mark()) for _ in range(150)]
    rows += [(draw.randint(40, 50), draw.randint(11, 14), mark(), mark()) for _ in range(40)]
    rows += [(100 + k, 20 + k + side, mark(), mark()) for k in range(12) for side in (0, 1)]
    return rows + rows[:5] + [(99, 50, 70, 80)]


def test_adjusted_means_are_the_least_squares_fit(spark):
    rows = made_up_scores()
    odd = [(None, 1, 5, 5), (1, None, 5, 5), (1, 2, None, 5), (7, 77, 5, None)]
    got = {r.course_id: r for r in comparisons.adjusted_course_means(Tables.of(spark, grades=grades(spark, rows + odd))).collect()}
    want = best_means(rows)
    assert set(got) == set(want)
    assert all(abs(got[c].adjusted_mean - want[c]) < 1e-3 for c in want)
    scores = defaultdict(list)
    for _, c, m, f in rows:
        scores[c].append(0.4 * m + 0.6 * f)
    assert all(got[c].graded_count == len(own) and abs(float(got[c].plain_mean) - np.mean(own)) < 1e-6 for c, own in scores.items())


def test_adjusted_means_of_a_student_in_every_course(spark):
    """Lists of courses that are cut into parts give the same fit; no grades give no rows."""
    rows = [(1, c, c % 101, 50) for c in range(600)] + [(2 + c % 7, c, 60, c % 90) for c in range(0, 600, 5)]
    got = {r.course_id: r.adjusted_mean for r in comparisons.adjusted_course_means(Tables.of(spark, grades=grades(spark, rows))).collect()}
    want = best_means(rows)
    assert len(got) == 600 and all(abs(got[c] - want[c]) < 1e-3 for c in want)
    assert comparisons.adjusted_course_means(Tables.of(spark, grades=grades(spark, []))).count() == 0


def test_preparation_equals_a_plain_loop(spark):
    draw = random.Random(2)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(draw.randint(0, 5))
    taken = [(1, c, day()) for c in range(300)] + [(draw.randint(2, 20), draw.randint(0, 9), day()) for _ in range(150)] + [(2, 3, None), (None, 1, day())]
    rows = [(1, c, 50, c % 100) for c in range(0, 300, 3)] + [(draw.randint(2, 22), draw.randint(0, 9), draw.randint(0, 100), 7) for _ in range(90)]
    rows += rows[-9:] + [(3, 3, None, 4), (None, 2, 1, 1)]
    start = {}
    for s, c, d in taken:
        if s is not None and d is not None:
            start[s, c] = min(d, start.get((s, c), d))
    every, prepared = defaultdict(list), defaultdict(list)
    for s, c, m, f in rows:
        if (s, c) in start and m is not None:
            every[c].append(4 * m + 6 * f)
            for (t, earlier), d in start.items():
                if t == s and d < start[s, c]:
                    prepared[earlier, c].append(4 * m + 6 * f)
    enrollments = frame(spark, "enrollments", [dict(enrollment_id=i, student_id=s, course_id=c, enrolled_on=d) for i, (s, c, d) in enumerate(taken)])
    got = comparisons.course_preparation(Tables.of(spark, enrollments=enrollments, grades=grades(spark, rows))).collect()
    assert {(r.earlier_course, r.later_course) for r in got} == set(prepared) and len(got) == len(prepared)
    for r in got:
        own, all_of = prepared[r.earlier_course, r.later_course], every[r.later_course]
        assert (r.prepared_count, r.other_count) == (len(own), len(all_of) - len(own))
        assert abs(float(r.prepared_mean) - sum(own) / len(own) / 10) < 1e-6
        rest = sum(all_of) - sum(own)
        assert r.other_mean is None if not r.other_count else abs(float(r.other_mean) - rest / r.other_count / 10) < 1e-6


@pytest.mark.parametrize("least", [1, 3, 10, 1000])
def test_released_grades_hide_small_groups(spark, least):
    draw = random.Random(least)
    known = {s: (draw.choice([1, 1, 1, 2, None]), draw.choice([2020, 2020, 2021, None])) for s in range(60)}
    rows = [(draw.randint(0, 65), draw.choice([1, 1, 2, 3, None]), draw.randint(0, 100), k) for k in range(200)] + [(None, 1, 1, 1)]
    students = frame(spark, "students", [dict(student_id=s, department_id=d, registered_on=y and dt.date(y, 3, 1)) for s, (d, y) in known.items()])
    waiting, want = [(s, (*known[s], c), m, f) for s, c, m, f in rows if s in known], Counter()
    for detail in (3, 2, 1, 0):
        members = defaultdict(set)
        for s, traits, *_ in waiting:
            members[traits[:detail]].add(s)
        big = {k for k, own in members.items() if len(own) >= least}
        want.update((detail, *traits[:detail], *[None] * (3 - detail), m, f) for _, traits, m, f in waiting if traits[:detail] in big)
        waiting = [r for r in waiting if r[1][:detail] not in big]
    got = extracts.research_extract(Tables.of(spark, students=students, grades=grades(spark, rows)), least).collect()
    assert Counter(map(tuple, got)) == want


def test_facts_keep_unknown_ids_and_the_last_grade(spark, tmp_path):
    ds = Tables.of(
        spark, students=frame(spark, "students", [dict(student_id=1, department_id=4, registered_on=dt.date(2021, 2, 3))]),
        departments=frame(spark, "departments", [dict(department_id=4, faculty_name="F")]),
        enrollments=frame(spark, "enrollments", [dict(enrollment_id=k, student_id=s, course_id=2, enrolled_on=d)
                                                 for k, (s, d) in enumerate([(1, None), (1, dt.date(2022, 1, 1)), (None, None)])]),
        grades=frame(spark, "grades", [dict(grade_id=7, student_id=1, course_id=2, midterm=9, final=9, score=9.0, status="x"),
                                       dict(grade_id=8, student_id=1, course_id=2, final=3)]),
        attendance=frame(spark, "attendance", [dict(student_id=5, course_id=6, sessions_total=3)] * 2))
    for _ in range(2):
        got = extracts.store_student_course_facts(ds, str(tmp_path / "facts")).collect()
        assert sorted(map(tuple, got)) == [
            (1, 2, 4, "F", 2021, None, 2, dt.date(2022, 1, 1), 2, 8, None, 3, None, None, None, None),
            (5, 6, None, None, None, None, 0, None, 0, None, None, None, None, None, 3, None)]
