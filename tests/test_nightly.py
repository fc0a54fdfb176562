"""The nightly run on small made-up tables: its rows, its logs, and a restart after a stop at any write."""

import os
import tempfile

import pytest

from gradebook.plans.nightly import LOGS, SNAPSHOTS, run_night
from gradebook.sources.runs import RunStore
from gradebook.sources.tables import Tables

from fixtures import edge_case_tables, frame, submissions


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """These tests start many small jobs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def feeds(spark, changes, entries, enrollments=()):
    """The fixture tables with corrections (change_seq, grade_id, midterm, final) and submissions made up for a night."""
    ds = edge_case_tables(spark)
    fixes = frame(spark, "grade_changes", [dict(change_seq=c, grade_id=g, midterm=m, final=f, changed_by="dean") for c, g, m, f in changes])
    more = frame(spark, "enrollments", [dict(enrollment_id=90 + i, student_id=s, course_id=c) for i, (s, c) in enumerate(enrollments)])
    return Tables.of(spark, courses=ds.courses, grades=ds.grades, enrollments=ds.enrollments.union(more), grade_changes=fixes,
                     grade_submissions=submissions(spark, entries))


def first_night(spark):
    return feeds(spark, [(1, 1, 10, 20), (2, 1, 30, None), (2, 1, 30, None), (3, 2, 101, 5), (4, 6, 1, 1), (5, 3, 50, 50)],
                 [(1, 4, 10, 90, 95), (2, 4, 10, 10, 10), (3, 5, 10, 60, 60), (4, 1, 10, 70, 70), (5, 4, 10, 101, 3)])


FIRST = [(1, 1, 10, 30, None, 86.0, "Gecti", "corrected"), (2, 1, 11, 100, 39, 63.4, "Gecti", "stored"),
         (3, 2, 10, 50, 50, 50.0, "Gecti", "corrected"), (4, 3, 12, 20, 30, 26.0, "Kaldi", "stored"),
         (5, 4, 12, 70, None, None, "Kaldi", "stored"), (6, 4, 10, 90, 95, 93.0, "Gecti!", "entered")]


def everything(store):
    return {t: rows(store.read(t)) for t in SNAPSHOTS} | {t: rows(store.read_log(t)) for t in LOGS}


def test_two_nights(spark):
    store = RunStore(spark, tempfile.mkdtemp(prefix="nights-"))
    assert rows(run_night(first_night(spark), store, "mon")) == FIRST
    found = everything(store)
    # Change 4 names grade 6, which exists only after this run, so it is ignored.
    assert [r[:2] for r in found["history"]] == [(1, 86.0), (3, 50.0)] and len(found["audit"]) == 2
    assert [(r[0], r[-1]) for r in found["rejected_submissions"]] == [(2, 50003), (3, 50002), (4, 50003), (5, 50001)]
    assert [r[0] for r in found["rejected_changes"]] == [3]
    assert ("C10", 3) in [r[:2] for r in found["dashboard"]]
    # The second night works on the published grades, whatever ds.grades holds.
    second = feeds(spark, [(6, 6, 0, 0)], [(6, 4, 10, 1, 1), (7, 5, 10, 40, 60)], enrollments=[(5, 10)])
    got = {r[0]: r for r in rows(run_night(second, store, "tue"))}
    assert got[6] == (6, 4, 10, 0, 0, 93.0, "Gecti!", "corrected") and got[7] == (7, 5, 10, 40, 60, 52.0, "Gecti!", "entered")
    assert got[1][-1] == "stored" and len(got) == 7
    assert len(rows(store.read_log("history"))) == 3 and store.published() == ["mon", "tue"]
    before = everything(store)
    run_night(first_night(spark), store, "tue")
    assert everything(store) == before


class Stopped(Exception):
    pass


class FailingStore(RunStore):
    """Stops after a number of finished writes and leaves the next one half done."""

    def __init__(self, spark, path, writes):
        super().__init__(spark, path)
        self.left = writes

    def _step(self, path, write):
        if self.left == 0:
            os.makedirs(os.path.join(path, "_temporary", "0"))
            raise Stopped
        self.left -= 1
        return write()

    def _record(self, path, run_id, number, after):
        self._step(path, lambda: super(FailingStore, self)._record(path, run_id, number, after))

    def save(self, run_id, table, build):
        return self._step(self._folder(run_id, table), lambda: super(FailingStore, self).save(run_id, table, build))


def test_a_stop_at_any_write_changes_nothing(spark):
    ds = first_night(spark)
    whole = RunStore(spark, tempfile.mkdtemp(prefix="nights-"))
    run_night(ds, whole, "mon")
    wanted = everything(whole)
    # The writes: the begun record, eight tables and the published record.
    for writes in range(10):
        path = tempfile.mkdtemp(prefix="nights-")
        with pytest.raises(Stopped):
            run_night(ds, FailingStore(spark, path, writes), "mon")
        store = RunStore(spark, path)
        assert store.published() == []
        run_night(ds, store, "mon")
        assert everything(store) == wanted, writes


def test_a_run_refuses_to_publish_over_a_newer_one(spark):
    store = RunStore(spark, tempfile.mkdtemp(prefix="nights-"))
    store.begin("slow")
    store.begin("fast")
    store.publish("fast")
    with pytest.raises(RuntimeError, match="published since"):
        store.publish("slow")
