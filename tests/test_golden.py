"""Worked examples on the hand-built edge-case tables."""

from decimal import Decimal

import pytest

from gradebook.plans import corrections, entry, grading, reports
from gradebook.functions.text import number_text
from pyspark.sql import functions as F

from fixtures import edge_case_tables, frame, submissions


@pytest.fixture(scope="module")
def ds(spark):
    return edge_case_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_policies(ds):
    by_pair = {}
    g = ds.grades.select("grade_id", "student_id", "course_id").collect()
    ids = {r.grade_id: (r.student_id, r.course_id) for r in g}
    for policy in ("basic", "exam", "coursework"):
        for r in grading.score_stored_grades(ds, policy).collect():
            by_pair.setdefault(ids[r.grade_id], {})[policy] = (r.score, r.status)
    assert by_pair[(1, 10)] == {"basic": (Decimal("86.0"), "Gecti"), "exam": (Decimal("86.0"), "Gecti!"),
                                "coursework": (165.0, "Gecti")}
    assert by_pair[(1, 11)]["exam"] == (Decimal("63.4"), "Kaldi!")
    assert by_pair[(1, 11)]["coursework"] == (145.5, "Gecti")
    assert by_pair[(2, 10)]["coursework"] == (40.0, "Gecti")
    assert by_pair[(3, 12)] == {"basic": (Decimal("26.0"), "Kaldi"), "exam": (Decimal("26.0"), "Kaldi!"),
                                "coursework": (21.0, "Kaldi")}
    assert by_pair[(4, 12)] == {"basic": (None, "Kaldi"), "exam": (None, "Gecti!"), "coursework": (None, "Kaldi")}


def test_normalized_coursework_stays_within_100(ds):
    scores = [r.score for r in grading.score_stored_grades(ds, "coursework", normalized=True).collect()]
    assert max(s for s in scores if s is not None) <= 100


def test_student_averages_merge_namesakes(ds):
    got = rows(reports.student_averages(ds), "first_name", "last_name", "average")
    assert got == [("Ada", "Kim", Decimal("58.466667")), ("Bo", "Lee", Decimal("50.000000")), ("Cy", "Oz", None)]


def test_failing_students_by_name_and_by_id(ds):
    assert reports.failing_students(ds).count() == 0
    by_id = reports.student_averages(ds, by_id=True).where(F.col("average") < 50)
    assert [r.student_id for r in by_id.collect()] == [3]


def test_department_success(ds):
    got = [tuple(r) for r in reports.department_success(ds).collect()]
    assert got == [("D1", 2, 2, Decimal("66.47"), "Ada Kim", Decimal("74.70")),
                   ("D2", 3, 2, Decimal("26.00"), "Ada Kim", Decimal("26.00")),
                   ("D3", 0, 0, None, None, None)]


def test_course_analysis(ds):
    got = rows(reports.course_analysis(ds), "course_name", "enrolled_count", "average", "pass_rate")
    assert got == [("C10", 3, Decimal("68.00"), Decimal("66.67")), ("C11", 1, Decimal("63.40"), Decimal("100.00")),
                   ("C12", 2, Decimal("26.00"), Decimal("0.00")), ("C13", 0, None, None)]


def test_absence_limits(ds):
    assert rows(reports.absence_list(ds), "student_id", "course_id") == [(2, 10), (4, 12)]
    assert rows(reports.absence_list(ds, exact=True), "student_id", "course_id") == [(4, 12)]
    subs = submissions(ds.spark, [(1, 2, 10, 50, 50), (2, 3, 12, 50, 50), (3, 4, 12, 50, 50)])
    # (2, 10) is exactly 30% absent, (3, 12) has zero sessions, (4, 12) is 50% absent.
    assert rows(entry.attendance_violations(ds, submissions=subs), "seq") == [(1,), (3,)]


def test_system_average_skips_null(ds):
    assert reports.system_average(ds).first().average == Decimal("56.350000")


def test_exam_entry_in_call_order(ds):
    subs = submissions(ds.spark, [(1, 4, 10, 101, 50), (2, 5, 10, 50, 50), (3, 1, 10, 1, 1),
                                  (4, 4, 10, 60, 60), (5, 4, 10, 70, 70), (4, 4, 10, 60, 60)])
    out = {r.seq: r for r in entry.enter_exam_grades(ds, submissions=subs).collect()}
    assert len(out) == 5
    assert [out[s].error_code for s in (1, 2, 3, 4, 5)] == [50001, 50002, 50003, None, 50003]
    assert out[4].accepted and out[4].grade_id == 6 and out[4].score == Decimal("60.0") and out[4].status == "Gecti!"
    atomic = entry.enter_exam_grades(ds, atomic=True, submissions=subs)
    assert atomic.where("accepted").count() == 0


def test_audit_text_after_a_correction(ds):
    change = frame(ds.spark, "grade_changes", [dict(change_seq=1, grade_id=1, midterm=80, final=95,
                                                    changed_by="t1")])
    bundle = ds.replace(grade_changes=change)
    audit = corrections.audit_log_entries(bundle).first()
    assert audit.old_value == "Vize: 80- Final: 90- Ortalama: 86"
    assert audit.new_value == "Vize: 80- Final: 95- Ortalama: 86"
    fixed = {r.grade_id: r for r in corrections.apply_grade_corrections(bundle).collect()}
    assert fixed[1].final == 95 and fixed[1].score == 86.0 and fixed[1].changed
    assert not fixed[2].changed


def test_number_text(spark):
    df = spark.createDataFrame([(86.00000000000001,), (63.4,), (100.0,), (152.69400000000002,), (None,)], "x double")
    assert [r[0] for r in df.select(number_text(F.col("x"))).collect()] == ["86", "63.4", "100", "152.694", None]


def test_transcript_marks_pending_grades(spark):
    deps = frame(spark, "departments", [dict(department_id=100, department_name="A"),
                                        dict(department_id=101, department_name="B")])
    studs = frame(spark, "students", [dict(student_id=1, first_name="X", last_name="Y", department_id=100),
                                      dict(student_id=2, first_name="Z", last_name="W", department_id=101)])
    courses = frame(spark, "courses", [dict(course_id=50, course_name="K50"), dict(course_id=51, course_name="K51")])
    enr = frame(spark, "enrollments", [dict(enrollment_id=1, student_id=1, course_id=50),
                                       dict(enrollment_id=2, student_id=2, course_id=51)])
    grades = frame(spark, "grades", [dict(grade_id=1, student_id=1, course_id=50, midterm=80, final=90)])
    from gradebook.sources.tables import Tables
    ds = Tables.of(spark, departments=deps, students=studs, courses=courses, enrollments=enr, grades=grades)
    one = reports.transcript(ds, 1).first()
    assert (one.midterm_text, one.final_text, one.status, one.score) == ("80", "90", "GECTI", Decimal("86.0"))
    two = reports.transcript(ds, 2).first()
    assert (two.midterm_text, two.final_text, two.status, two.score) == ("-", "-", "NOT GIRILMEDI", None)
    got = rows(reports.course_analysis(ds), "course_name", "enrolled_count", "average", "pass_rate")
    assert got == [("K50", 1, Decimal("86.00"), Decimal("100.00")), ("K51", 1, None, Decimal("0.00"))]
