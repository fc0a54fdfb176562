"""Grade versions and marks at a moment against plain loops, with one grade that takes half of a made-up feed."""

import datetime as dt
import random

from gradebook.plans import grading, reports
from gradebook.plans.versions import grade_versions, marks_at_submission
from gradebook.sources.tables import Tables

from fixtures import frame

START = dt.datetime(2025, 9, 1)


def made_up(spark, seed=5):
    draw = random.Random(seed)
    grades = [dict(grade_id=g, student_id=g % 4, course_id=g % 3, midterm=draw.choice([None, 50]), final=60) for g in range(1, 15)]
    changes = [dict(change_seq=s, grade_id=1 if s % 2 else draw.randint(1, 16), midterm=draw.choice([None, 7, 55, 101]),
                    final=draw.randint(0, 100), changed_by="a", changed_at=START + dt.timedelta(hours=draw.randint(0, 60)))
               for s in draw.sample(range(1000), 400)]
    entries = [dict(seq=s, student_id=draw.choice([1, 1, 2, None]), course_id=draw.choice([1, 2]), midterm=draw.choice([None, 7, 55]),
                    final=draw.choice([60, 1]), submitted_at=START + dt.timedelta(hours=draw.randint(-2, 62)), entered_by="b")
               for s in range(150)]
    return grades, changes, entries


def plain_versions(grades, changes):
    found = {g["grade_id"]: [(0, g["midterm"], g["final"], None, None)] for g in grades}
    for c in sorted(changes, key=lambda c: c["change_seq"]):
        if c["grade_id"] in found and (c["midterm"] or 0) <= 100:
            own = found[c["grade_id"]]
            own.append((len(own), c["midterm"], c["final"], c["change_seq"], max(c["changed_at"], own[-1][4] or c["changed_at"])))
    return found


def test_versions_and_marks_at_submission(spark):
    grades, changes, entries = made_up(spark)
    ds = Tables.of(spark, grades=frame(spark, "grades", grades), grade_changes=frame(spark, "grade_changes", changes + changes[:50]),
                   grade_submissions=frame(spark, "grade_submissions", entries + entries[:9]))
    wanted = plain_versions(grades, changes)
    assert max(map(len, wanted.values())) > 100
    rows = {(g, v[0]): (v[1:], own[v[0] + 1][4] if v[0] + 1 < len(own) else None) for g, own in wanted.items() for v in own}
    got = grade_versions(ds).collect()
    assert {(r.grade_id, r.version): ((r.midterm, r.final, r.change_seq, r.valid_from), r.valid_to) for r in got} == rows
    assert len(got) == len(rows)
    for moment in (START - dt.timedelta(days=1), START + dt.timedelta(hours=30), START + dt.timedelta(days=9)):
        valid = [r.grade_id for r in got if (r.valid_from is None or r.valid_from <= moment) and (r.valid_to is None or r.valid_to > moment)]
        assert sorted(valid) == [g["grade_id"] for g in grades]
    held = {}
    for e in entries:
        for g in grades:
            if (e["student_id"], e["course_id"]) == (g["student_id"], g["course_id"]):
                v = [v for v in wanted[g["grade_id"]] if v[4] is None or v[4] <= e["submitted_at"]][-1]
                held[e["seq"], g["grade_id"]] = ("b", *v[:3], v[1:3] == (e["midterm"], e["final"]))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in marks_at_submission(ds).collect()} == held and len(held) > 50


def test_versions_of_grades_without_corrections(spark):
    grades, _, entries = made_up(spark)
    ds = Tables.of(spark, grades=frame(spark, "grades", grades), grade_submissions=frame(spark, "grade_submissions", entries))
    assert {(r.version, r.valid_from, r.valid_to) for r in grade_versions(ds).collect()} == {(0, None, None)}
    assert {r.version for r in marks_at_submission(ds).collect()} == {0}


def test_stale_results(spark):
    """One matching and one stale row for each policy; student 1 has a homework mean of 80 and a quiz mean of 60."""
    marks = [(1, 60, 60, 60.0, "Gecti"), (2, 60, 60, 61.0, "Gecti"), (3, 90, 39, 59.4, "Kaldi!"), (4, 90, 39, 59.4, "Gecti!"),
             (5, 60, 60, 134.0, "Gecti"), (6, 60, 60, 134.0, "Kaldi"), (7, None, 60, None, "Gecti!"), (8, None, 60, None, "Gecti"),
             (9, 60, 60, 60.0, None), (10, 60, 60, None, "Gecti")]
    ds = Tables.of(spark, grades=frame(spark, "grades", [dict(grade_id=g, student_id=1, midterm=m, final=f, score=s, status=t) for g, m, f, s, t in marks]),
                   assignment_scores=frame(spark, "assignment_scores", [dict(student_id=1, assignment_id=1, mark=80)]),
                   quiz_scores=frame(spark, "quiz_scores", [dict(student_id=1, quiz_id=1, mark=60)]))
    assert sorted(r.grade_id for r in grading.stale_grade_results(ds).collect()) == [2, 4, 6, 8, 9, 10]


def test_a_score_just_below_a_band_stays_in_it(spark):
    scores = [49.999999, 50.0, 9.9999999, 104.0]
    ds = Tables.of(spark, grades=frame(spark, "grades", [dict(grade_id=i, course_id=1, score=s) for i, s in enumerate(scores)]))
    assert sorted(r.band_start for r in reports.course_score_distribution(ds).collect()) == [10, 40, 50, 100]
