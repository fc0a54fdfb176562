"""Small hand-built academic tables for golden tests.

Names, ids and marks are made up for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.schema import SCHEMAS
from gradebook.sources.tables import Tables
from gradebook.streaming.grade_entry import sightings


def frame(spark, table: str, rows: list[dict]):
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def edge_case_tables(spark, stored_policy: str = "basic") -> Tables:
    """Three departments (one empty), five students (namesakes, one without
    courses), four courses (one empty), six enrollments, coursework marks for
    one student and attendance with a zero-session row and an exact 30%."""
    deps = [dict(department_id=i, department_name=f"D{i}", faculty_name="F") for i in (1, 2, 3)]
    studs = [dict(student_id=1, first_name="Ada", last_name="Kim", department_id=1),
             dict(student_id=2, first_name="Bo", last_name="Lee", department_id=1),
             dict(student_id=3, first_name="Ada", last_name="Kim", department_id=2),
             dict(student_id=4, first_name="Cy", last_name="Oz", department_id=2),
             dict(student_id=5, first_name="Di", last_name="Wu", department_id=2)]
    courses = [dict(course_id=c, course_name=f"C{c}", department_id=1) for c in (10, 11, 12, 13)]
    pairs = [(1, 10), (1, 11), (2, 10), (3, 12), (4, 12), (4, 10)]
    enr = [dict(enrollment_id=i + 1, student_id=s, course_id=c) for i, (s, c) in enumerate(pairs)]
    marks = [(1, 10, 80, 90), (1, 11, 100, 39), (2, 10, 50, 50), (3, 12, 20, 30), (4, 12, 70, None)]
    basic = {(1, 10): (86.0, "Gecti"), (1, 11): (63.4, "Gecti"), (2, 10): (50.0, "Gecti"),
             (3, 12): (26.0, "Kaldi"), (4, 12): (None, "Kaldi")}
    grades = [dict(grade_id=i + 1, student_id=s, course_id=c, midterm=m, final=f,
                   score=basic[(s, c)][0], status=basic[(s, c)][1]) for i, (s, c, m, f) in enumerate(marks)]
    hw = [dict(student_id=1, assignment_id=1, mark=80), dict(student_id=1, assignment_id=2, mark=100)]
    qz = [dict(student_id=1, quiz_id=1, mark=60)]
    att = [dict(student_id=1, course_id=10, sessions_total=10, sessions_attended=8),
           dict(student_id=2, course_id=10, sessions_total=10, sessions_attended=7),
           dict(student_id=3, course_id=12, sessions_total=0, sessions_attended=0),
           dict(student_id=4, course_id=12, sessions_total=10, sessions_attended=5)]
    return Tables.of(spark, departments=frame(spark, "departments", deps), students=frame(spark, "students", studs),
                     courses=frame(spark, "courses", courses), enrollments=frame(spark, "enrollments", enr),
                     grades=frame(spark, "grades", grades), assignment_scores=frame(spark, "assignment_scores", hw),
                     quiz_scores=frame(spark, "quiz_scores", qz), attendance=frame(spark, "attendance", att))


def submissions(spark, rows: list[tuple]):
    """Submission rows (seq, student_id, course_id, midterm, final)."""
    return frame(spark, "grade_submissions", [dict(seq=r[0], student_id=r[1], course_id=r[2], midterm=r[3],
                                                   final=r[4], entered_by="t1") for r in rows])


def sighted(batches: list) -> list:
    """What the entry stream's state hands over for each batch of submissions, recomputed from all rows up to it."""
    times = [F.timestamp_seconds(F.lit(n)) for n in range(len(batches))]
    timed = [b.withColumn("at", t) for b, t in zip(batches, times)]
    return [sightings(reduce(DataFrame.union, timed[:n + 1]), now=F.col("at")).where(F.col("last_seen") == t)
            for n, t in enumerate(times)]
