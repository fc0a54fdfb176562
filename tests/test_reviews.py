"""Review reports, key checks and stored tables that are written again, on small made-up tables."""

import os
import tempfile

from gradebook.operators.ids import assign_dense_ids
from gradebook.plans import corrections, entry, lifecycle, quality, reports
from gradebook.sources.tables import Tables
from gradebook.streaming.corrections import CorrectionStream
from gradebook.streaming.grade_entry import GradeEntryStream

from fixtures import edge_case_tables, frame, sighted, submissions


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def changed(spark, changes):
    return frame(spark, "grade_changes", [dict(change_seq=c[0], grade_id=c[1], midterm=c[2], final=c[3], changed_by=c[4])
                                          for c in changes])


def test_submissions_by_login(spark):
    ds = edge_case_tables(spark)
    fed = submissions(spark, [(1, 4, 10, 50, 60), (1, 4, 10, 50, 60), (2, 4, 10, 70, 70), (3, 1, 10, 101, 5), (4, 5, 10, 5, 5)])
    ds = Tables.of(spark, **{**{t: ds[t] for t in ("enrollments", "grades")}, "grade_submissions": fed})
    assert rows(entry.submission_entry_by_login(ds)) == [("t1", 4, 1, 1, 1, 1)]


def test_score_bands(spark):
    grades = frame(spark, "grades", [dict(grade_id=i, course_id=1, score=s, status=t) for i, (s, t) in enumerate(
        [(9.9999996, "Kaldi"), (10.0, "Gecti!"), (100.0, "Gecti"), (None, None), (104.5, "Gecti")])])
    got = reports.course_score_distribution(Tables.of(spark, grades=grades))
    assert rows(got) == sorted([(1, 10, 2, 1, 1), (1, 100, 2, 2, 0), (1, None, 1, 0, 0)], key=str)


def test_correction_activity(spark):
    ds = edge_case_tables(spark)
    feed = changed(spark, [(1, 1, 5, 5, "a"), (2, 1, 6, 6, "b"), (2, 1, 6, 6, "b"), (3, 1, 101, 6, "a"), (4, 99, 1, 1, "a"),
                           (5, 2, -1, 0, "a")])
    got = corrections.correction_activity(Tables.of(spark, grades=ds.grades, grade_changes=feed))
    assert rows(got) == [(1, "a", 1, 1, 1), (1, "b", 1, 0, 0), (2, "a", 0, 0, 1)]


def test_null_keys(spark):
    attendance = frame(spark, "attendance", [dict(student_id=None, course_id=None), dict(student_id=0, course_id=1)])
    ds = Tables.of(spark, attendance=attendance)
    keys = {"attendance": ("student_id", "course_id")}
    assert rows(quality.check_null_keys(ds, keys)) == [("attendance", "course_id", 2, 1), ("attendance", "student_id", 2, 1)]
    assert quality.rows_without_key(ds, keys).count() == 1


def test_rewritten_partitions_hold_each_grade_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "grades")
    first = spark.createDataFrame([(1, 2024, 1), (2, 2025, 2)], "grade_id long, grade_year int, department_id long")
    lifecycle.write_partitioned(first, path)
    lifecycle.write_partitioned(first.selectExpr("grade_id", "2024 as grade_year", "1L as department_id"), path)
    assert rows(lifecycle.read_partitioned(spark, path).select("grade_id")) == [(1,), (2,)]


def test_refresh_replaces_the_stored_report(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "dashboard")
    for n in range(3):
        lifecycle.refresh_report(spark.createDataFrame([(n,)], "n int"), path)
    report = spark.createDataFrame([(0,)], "n int")
    assert rows(lifecycle.serve_report(spark, path, report.schema)) == [(2,)]
    assert spark.read.parquet(path).count() == 2


def test_grade_entry_stream_goes_on_after_a_batch_without_accepted_rows(spark):
    ds = edge_case_tables(spark)
    for policy in ("exam", "coursework"):
        handler = GradeEntryStream(ds, os.path.join(tempfile.mkdtemp(prefix="entry-"), "out"), policy)
        for n, batch in enumerate(sighted([submissions(spark, [(1, 4, 10, 101, 5)]), submissions(spark, [(2, 4, 10, 50, 60)])])):
            handler.process(batch, n)
        assert [(r.seq, r.accepted) for r in handler.outcomes().orderBy("seq").collect()] == [(1, False), (2, True)]


def test_streamed_entry_reads_no_earlier_output(spark):
    first, second = [(1, 4, 10, 50, 60)], [(1, 4, 10, 50, 60), (2, 4, 10, 70, 80), (3, 2, 10, 200, 0)]
    handler = GradeEntryStream(edge_case_tables(spark), os.path.join(tempfile.mkdtemp(prefix="entry-"), "out"))
    handler.process(sighted([submissions(spark, first), submissions(spark, second)])[1], 1)
    assert rows(handler.outcomes().select("seq", "error_code")) == [(2, 50003), (3, 50001)]


def test_correction_stream_logs_rejections_once_and_shows_current_grades(spark):
    handler = CorrectionStream(edge_case_tables(spark), os.path.join(tempfile.mkdtemp(prefix="fix-"), "out"))
    assert handler.current_grades().where("changed").count() == 0
    handler.process(changed(spark, [(1, 1, 101, 5, "a")]), 0)
    handler.process(changed(spark, [(1, 1, 101, 5, "a"), (2, 1, 7, 8, "a")]), 1)
    now = handler.current_grades().where("changed").select("grade_id", "midterm", "final")
    assert rows(now) == [(1, 7, 8)] == rows(spark.read.parquet(handler.paths["changed"]).select("grade_id", "midterm", "final"))
    assert spark.read.parquet(handler.paths["rejected"]).count() == 1


def test_streams_restart_after_a_stop_in_their_first_write(spark):
    ds = edge_case_tables(spark)
    entries = sighted([submissions(spark, [(2, 4, 10, 50, 60)])] * 2)
    for make, batches, tables in [
            (lambda out: GradeEntryStream(ds, out, "exam"), entries, ("outcomes", "grades", "rejected")),
            (lambda out: GradeEntryStream(ds, out, "coursework"), entries, ("outcomes", "grades", "rejected")),
            (lambda out: CorrectionStream(ds, out), [changed(spark, [(2, 1, 7, 8, "a")])] * 2, ("winners", "changed", "history", "audit", "rejected"))]:
        out = tempfile.mkdtemp(prefix="stop-")
        for table in tables:
            os.makedirs(os.path.join(out, table, "batch_id=-1", "_temporary", "0"))
        handler = make(out)
        for n, batch in enumerate(batches):
            handler.process(batch, n)
        assert [spark.read.parquet(os.path.join(out, t)).count() for t in tables] == [int(t != "rejected") for t in tables]


def test_dense_ids_with_one_far_value(spark):
    values = spark.range(1000).selectExpr("id as k").union(spark.createDataFrame([(10 ** 12,)], "k long"))
    got = assign_dense_ids(values, ["k"], "n", buckets=16).orderBy("k").collect()
    assert [r.n for r in got] == list(range(1, 1002))
