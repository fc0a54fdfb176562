"""Curated ingestion against a row-by-row pandas check of the same rules."""

import os
import tempfile

import pandas as pd
import pytest

from gradebook.plans import quality
from gradebook.schema import FEEDS, PRIMARY_KEYS, REFERENCES, TEXT_LENGTHS, marks_of, texts_of

from conftest import sf_dir

TABLES = ("departments", "students", "grades", "attendance", "grade_submissions", "grade_changes")


def _failing(root: str, table: str) -> pd.Series:
    """True for each raw row (feed copies removed) that breaks any rule."""
    df = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    if table in FEEDS:
        df = df.drop_duplicates(FEEDS[table]).reset_index(drop=True)
    bad = pd.Series(False, index=df.index)
    for c in marks_of(table):
        v = df[c]
        bad |= v.notna() & ((v < 0) | (v > 100))
    for c in texts_of(table):
        bad |= df[c].map(lambda s: s is not None and len(s) > TEXT_LENGTHS[c])
    if table not in FEEDS:
        pk = list(PRIMARY_KEYS[table])
        bad |= df.groupby(pk, dropna=False)[pk[0]].transform("size").fillna(0).astype(int) > 1
    for ref in REFERENCES:
        if ref.table == table:
            parent = pd.read_parquet(os.path.join(root, f"{ref.parent}.parquet"))[ref.parent_column]
            known = set(parent.dropna().tolist())
            bad |= df[ref.column].map(lambda v: v is not None and not pd.isna(v) and v not in known)
    return bad


@pytest.fixture(scope="module")
def ingested(spark):
    target = tempfile.mkdtemp(prefix="gradebook-ingest-")
    summary = quality.ingest_tables(spark, sf_dir("odd"), target, tables=TABLES + ("courses",))
    return target, {(r.table_name, r.rule): (r.checked_rows, r.failed_rows) for r in summary.collect()}


@pytest.mark.parametrize("table", TABLES)
def test_curated_rows_are_those_failing_no_rule(spark, ingested, table):
    target, _ = ingested
    bad = _failing(sf_dir("odd"), table)
    curated = spark.read.parquet(os.path.join(target, "curated", table)).count()
    assert curated == int((~bad).sum())


def test_quarantine_matches_summary(spark, ingested):
    target, summary = ingested
    q = spark.read.parquet(os.path.join(target, "quarantine"))
    counts = {(r.table_name, r.rule): r["count"] for r in q.groupBy("table_name", "rule").count().collect()}
    assert counts == {k: v[1] for k, v in summary.items()}
    assert counts, "the odd tables break at least one rule"


def test_rerun_replaces_outputs(spark):
    target = tempfile.mkdtemp(prefix="gradebook-ingest-")
    first = sorted(quality.ingest_tables(spark, sf_dir("odd"), target, tables=("grades", "students", "courses",
                                                                              "departments")).collect())
    second = sorted(quality.ingest_tables(spark, sf_dir("odd"), target, tables=("grades", "students", "courses",
                                                                               "departments")).collect())
    assert first == second
    q = spark.read.parquet(os.path.join(target, "quarantine"))
    per_table = {r.table_name: r["count"] for r in q.groupBy("table_name").count().collect()}
    assert per_table.get("grades", 0) == sum(r.failed_rows for r in first if r.table_name == "grades")
