"""Feed streams: batch by batch results equal the one-shot batch jobs, and a
stop and restart from the checkpoint neither loses nor repeats rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from gradebook.plans import corrections, entry, summary
from gradebook.sources.tables import Tables, table_path
from gradebook.streaming import grade_entry
from gradebook.streaming.corrections import run_correction_stream
from gradebook.streaming.grade_entry import GradeEntryStream, run_grade_entry_stream
from gradebook.streaming.quantiles import QUANTILES, ScoreQuantileStream, run_score_quantile_stream
from gradebook.streaming.summary import run_course_summary_stream

from compare import assert_same_rows, rows_of_spark
from conftest import sf_dir
from fixtures import edge_case_tables, sighted, submissions

ROOT = sf_dir("sf0.01")


def split_feed(table: str, parts: int) -> list[str]:
    """Cut a feed file into ``parts`` files in row order, like arrivals."""
    t = pq.read_table(table_path(ROOT, table))
    folder = tempfile.mkdtemp(prefix=f"feed-{table}-")
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def ds(spark):
    return Tables.at(spark, ROOT)


def _arrive(files, folder, upto):
    """Copy the first ``upto`` files in, stamping one second apart so the file
    source sees them in arrival order."""
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("policy", ["exam", "coursework"])
def test_grade_entry_stream_restarts(spark, ds, policy):
    files = split_feed("grade_submissions", 4)
    source, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="entry-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _arrive(files, source, 2)
    first = run_grade_entry_stream(ds, source, out, ckpt, policy, files_per_batch=1).count()
    assert 0 < first < ds.grade_submissions.select("seq").distinct().count()
    _arrive(files, source, 4)
    streamed = run_grade_entry_stream(ds, source, out, ckpt, policy, files_per_batch=1)
    enter = entry.enter_exam_grades if policy == "exam" else entry.enter_coursework_grades
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(enter(ds)))
    appended = spark.read.parquet(os.path.join(out, "grades"))
    assert appended.count() == appended.select("grade_id").distinct().count() == streamed.where("accepted").count()


def test_retried_batch_is_replaced(spark, ds):
    files = split_feed("grade_submissions", 3)
    out = os.path.join(tempfile.mkdtemp(prefix="retry-"), "out")
    handler = GradeEntryStream(ds, out, "exam")
    batches = sighted([spark.read.parquet(f) for f in files])
    handler.process(batches[0], 0)
    handler.process(batches[1], 1)
    handler.process(batches[1], 1)
    handler.process(batches[2], 2)
    expected = entry.enter_exam_grades(ds)
    assert_same_rows(rows_of_spark(handler.outcomes()), rows_of_spark(expected))


@pytest.mark.parametrize("stop_at", ["outcomes", "grades", "rejected"])
def test_entry_stream_stopped_in_a_write_goes_on(spark, monkeypatch, stop_at):
    """A pair stays taken by its first batch, copies stay out and ids go on, wherever the second batch was stopped."""
    ds = edge_case_tables(spark)
    work, source = tempfile.mkdtemp(prefix="halt-"), tempfile.mkdtemp(prefix="arrivals-")
    feed = [[(1, 4, 10, 50, 60), (2, 4, 10, 70, 70), (3, 4, 11, 1, 1), (4, 1, 10, 9, 9), (5, None, 10, 9, 9)],
            [(1, 4, 10, 50, 60), (6, 4, 10, 80, 80), (7, 4, 10, 101, 1), (8, 4, 11, 2, 2), (9, 5, 10, 3, 3)],
            [(6, 4, 10, 80, 80), (10, 1, 11, 4, 4), (11, 4, 10, 90, 90)]]
    files = []
    for n, batch in enumerate(feed):
        files.append(os.path.join(work, f"part-{n}.parquet"))
        pq.write_table(submissions(spark, batch).toArrow(), files[-1])
    _arrive(files, source, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    write = grade_entry.write_batch

    def stopping(df, path, batch_id):
        write(df, path, batch_id)
        if batch_id == 1 and path.endswith(stop_at):
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(grade_entry, "write_batch", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        run_grade_entry_stream(ds, source, out, ckpt, files_per_batch=1)
    monkeypatch.undo()
    got = run_grade_entry_stream(ds, source, out, ckpt, files_per_batch=1).orderBy("seq").collect()
    assert [(r.seq, r.error_code, r.grade_id) for r in got] == [
        (1, None, 6), (2, 50003, None), (3, 50002, None), (4, 50003, None), (5, 50002, None), (6, 50003, None),
        (7, 50001, None), (8, 50002, None), (9, 50002, None), (10, 50003, None), (11, 50003, None)]
    assert [r.grade_id for r in spark.read.parquet(os.path.join(out, "grades")).collect()] == [6]


def test_correction_stream_restarts(spark, ds):
    files = split_feed("grade_changes", 3)
    source, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="fix-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _arrive(files, source, 1)
    run_correction_stream(ds, source, out, ckpt, files_per_batch=1)
    _arrive(files, source, 3)
    final = run_correction_stream(ds, source, out, ckpt, files_per_batch=1)
    assert_same_rows(rows_of_spark(final), rows_of_spark(corrections.apply_grade_corrections(ds)))
    winners = spark.read.parquet(os.path.join(out, "winners"))
    history = spark.read.parquet(os.path.join(out, "history"))
    assert history.count() == winners.count()
    assert winners.select("grade_id", "change_seq").distinct().count() == winners.count()
    changed = final.where("changed").count()
    assert history.select("grade_id").distinct().count() == changed


def test_summary_stream_restarts(spark, ds):
    files = split_feed("grade_submissions", 3)
    source, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="sum-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _arrive(files, source, 2)
    run_course_summary_stream(ds, source, out, ckpt, files_per_batch=1)
    _arrive(files, source, 3)
    final = run_course_summary_stream(ds, source, out, ckpt, files_per_batch=1)
    accepted = entry.as_grade_rows(entry.enter_coursework_grades(ds))
    recomputed = summary.initial_summary(ds.grades.unionByName(accepted))
    assert_same_rows(rows_of_spark(final), rows_of_spark(recomputed))


def scores_by_course(ds):
    found = {}
    for df in (ds.grades, entry.as_grade_rows(entry.enter_exam_grades(ds))):
        for r in df.where("score is not null").select("course_id", "score").collect():
            found.setdefault(r.course_id, []).append(r.score)
    return found


def test_entries_are_judged_without_going_through_the_state_again(spark, ds):
    sources = []

    class Watched(GradeEntryStream):
        def _judge(self, subs, *others):
            sources.append(subs._jdf.queryExecution().toRdd().toDebugString())
            return super()._judge(subs, *others)

    work = tempfile.mkdtemp(prefix="once-")
    Watched(ds, f"{work}/out").run(f"{ROOT}/grade_submissions.parque[t]", f"{work}/ckpt")
    assert sources and not any("StateStore" in s for s in sources)


def assert_quantiles(rows, scores):
    assert {r.course_id: r.scored_count for r in rows} == {c: len(s) for c, s in scores.items()}
    for r in rows:
        own = scores[r.course_id]
        values = [r[name] for name in QUANTILES]
        assert values == sorted(values) and min(own) <= values[0] and values[-1] <= max(own)
        for value, q in zip(values, QUANTILES.values()):
            assert sum(s < value for s in own) <= (q + 0.01) * len(own) and sum(s <= value for s in own) >= (q - 0.01) * len(own)


def test_score_quantile_stream_restarts(spark, ds):
    files = split_feed("grade_submissions", 3)
    source, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="spread-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _arrive(files, source, 1)
    run_score_quantile_stream(ds, source, out, ckpt, files_per_batch=1)
    _arrive(files, source, 3)
    final = run_score_quantile_stream(ds, source, out, ckpt, files_per_batch=1).collect()
    assert_quantiles(final, scores_by_course(ds))
    # The last batch tried again replaces its own sketches, and one without submissions changes nothing.
    handler = ScoreQuantileStream(ds, out)
    last = sighted([spark.read.parquet(f) for f in files])[2]
    handler.process(last, 2)
    handler.process(last.limit(0), 3)
    assert sorted(r.scored_count for r in handler.sketches().collect()) == sorted(r.scored_count for r in final)
