"""Exam-rule entry against a plain-Python reading of the rules, on random
submissions with one heavily repeated pair, feed copies, out-of-range and
missing marks, unknown ids and seq values that arrive out of order."""

import random

from gradebook.plans import entry

from fixtures import edge_case_tables, submissions


def expected_codes(ds, rows):
    enrolled = {(r.student_id, r.course_id) for r in ds.enrollments.collect()
                if r.student_id is not None and r.course_id is not None}
    taken = {(r.student_id, r.course_id) for r in ds.grades.collect()
             if r.student_id is not None and r.course_id is not None}
    codes = {}
    for seq, s, c, m, f in sorted({r[0]: r for r in rows}.values()):
        if any(v is not None and not 0 <= v <= 100 for v in (m, f)):
            codes[seq] = 50001
        elif (s, c) not in enrolled:
            codes[seq] = 50002
        elif (s, c) in taken:
            codes[seq] = 50003
        else:
            codes[seq] = None
            taken.add((s, c))
    return codes


def test_exam_entry_matches_rules_on_random_feeds(spark):
    ds = edge_case_tables(spark)
    rnd = random.Random(7)
    marks = [None, -5, 0, 35, 50, 100, 101]
    for _ in range(3):
        seqs = rnd.sample(range(1, 400), 120)
        rows = []
        for seq in seqs:
            # About half the feed goes to the enrolled, ungraded pair (4, 10).
            pair = (4, 10) if rnd.random() < 0.5 else (rnd.choice([1, 2, 3, 4, 5, 9, None]),
                                                       rnd.choice([10, 11, 12, 13, 99]))
            rows.append((seq, *pair, rnd.choice(marks), rnd.choice(marks)))
        rows += [rnd.choice(rows) for _ in range(30)]  # exact copies
        rnd.shuffle(rows)
        out = entry.enter_exam_grades(ds, submissions=submissions(spark, rows)).collect()
        assert {r.seq: r.error_code for r in out} == expected_codes(ds, rows)
        accepted = sorted((r.seq, r.grade_id) for r in out if r.accepted)
        assert [g for _, g in accepted] == list(range(6, 6 + len(accepted)))
