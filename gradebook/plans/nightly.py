"""The nightly batch: corrections, grade entry, logs and the stored dashboard in one restartable run.

Both feeds act on the grades of the last published run, so their order doesn't matter and a correction never reaches a
grade that the same run enters. The decisions (winning corrections, judged submissions) are stored first and every other
table is built from them, so a run that was stopped and started again can't mix two readings of a feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.plans import corrections as C
from gradebook.plans import entry
from gradebook.plans.reports import course_dashboard
from gradebook.sources.runs import RunStore
from gradebook.sources.tables import Tables

SNAPSHOTS = ("grades", "dashboard")
LOGS = ("history", "audit", "rejected_submissions", "rejected_changes")


def next_grades(grades: DataFrame, winners: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Corrected and newly entered grades; ``origin`` is ``stored``, ``corrected`` or ``entered``."""
    kept = C.corrected_grades(grades, winners)
    kept = kept.withColumn("origin", F.when(F.col("changed"), "corrected").otherwise("stored")).drop("changed")
    return kept.unionByName(entry.as_grade_rows(outcomes).withColumn("origin", F.lit("entered")))


def run_night(ds: Tables, store: RunStore, run_id: str) -> DataFrame:
    """Run one night over the feeds in ``ds`` and return the published grades.

    ``ds.grades`` is read only while the store has no published run. Calling it again with the id of a stopped run
    finishes that run; with the id of a published one it changes nothing.
    """
    if run_id not in store.published():
        after = store.begin(run_id)
        grades = (ds.grades if after is None else store.read("grades", after)).select(*C.GRADE_COLS)
        winners = store.save(run_id, "winners", lambda: C.winning_changes(ds.grade_changes, grades))
        outcomes = store.save(run_id, "outcomes", lambda: entry.enter_exam_grades(ds, grades=grades))
        store.save(run_id, "rejected_changes", lambda: C.rejected_changes(ds.grade_changes))
        store.save(run_id, "rejected_submissions", lambda: entry.rejected_rows(outcomes))
        store.save(run_id, "history", lambda: C.history_entries(grades, winners))
        store.save(run_id, "audit", lambda: C.audit_entries(grades, winners))
        new = store.save(run_id, "grades", lambda: next_grades(grades, winners, outcomes))
        store.save(run_id, "dashboard", lambda: course_dashboard(ds.replace(grades=new)))
        store.publish(run_id)
    return store.read("grades", run_id)
