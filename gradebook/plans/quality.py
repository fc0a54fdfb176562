"""Constraint checks and curated ingestion.

Parquet enforces no key, reference or length, so these jobs find the rows
that break the declared constraints of :mod:`gradebook.schema`. Each check
scans its table once: the per-column tests are packed into one array per
row and only failing entries are exploded. Feed copies are removed after
filtering, so only failing rows are shuffled.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.operators.keys import drop_feed_repeats
from gradebook.schema import (FEEDS, PRIMARY_KEYS, REFERENCES, SCHEMAS, TABLE_NAMES, TEXT_LENGTHS, UNIQUE_KEYS,
                              marks_of, texts_of)
from gradebook.session import materialize
from gradebook.sources.tables import Tables, read_table

VALUE_TABLES = ("departments", "students", "courses", "grades", "assignment_scores", "quiz_scores",
                "grade_submissions", "grade_changes", "accounts")
REFERENCE_TABLES = ("departments", "students", "courses", "enrollments", "grades", "attendance",
                    "assignment_scores", "quiz_scores")


def row_key(table: str) -> Column:
    """The row's primary key as text, composite parts joined by ``|``."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def _range_fails(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).between(0, 100)


def _length_fails(col: str) -> Column:
    return F.col(col).isNotNull() & (F.length(col) > TEXT_LENGTHS[col])


def value_failures(df: DataFrame, table: str) -> DataFrame:
    """``table_name, row_key, column_name, rule, value`` per failing value."""
    checks = [F.when(_range_fails(c), F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("rule"),
                                               F.col(c).cast("string").alias("value")))
              for c in marks_of(table)]
    checks += [F.when(_length_fails(c), F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"),
                                                 F.col(c).alias("value")))
               for c in texts_of(table)]
    if not checks:
        return None
    cond = None
    for c in marks_of(table):
        cond = _range_fails(c) if cond is None else cond | _range_fails(c)
    for c in texts_of(table):
        cond = _length_fails(c) if cond is None else cond | _length_fails(c)
    failing = df.where(cond).select(row_key(table).alias("row_key"),
                                    F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
    out = failing.select(F.lit(table).alias("table_name"), "row_key", "f.column_name", "f.rule", "f.value")
    return out.distinct() if table in FEEDS else out


def check_values(ds: Tables, tables=VALUE_TABLES) -> DataFrame:
    """Marks outside 0-100 (nulls pass) and text longer than declared, in code points."""
    parts = [value_failures(ds[t], t) for t in tables]
    return _union([p for p in parts if p is not None])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(ds: Tables, key_sets=UNIQUE_KEYS) -> DataFrame:
    """Key values held by more than one row, per table and key set; nulls compare equal."""
    parts = []
    for table, keys in key_sets:
        counts = ds[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                                   value.alias("key_value"), "row_count"))
    return _union(parts)


def check_null_keys(ds: Tables, keys=PRIMARY_KEYS) -> DataFrame:
    """Per table and key column, the stored rows and those without a value in that column."""
    parts = []
    for table, columns in keys.items():
        counts = ds[table].agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        parts.append(counts.select("rows", F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                                              for c in columns))))
                     .select(F.lit(table).alias("table_name"), "column_name", F.col("rows").alias("checked_rows"), "null_rows"))
    return _union(parts)


def rows_without_key(ds: Tables, keys=PRIMARY_KEYS) -> DataFrame:
    """Every row that lacks a key value: its table and its values as JSON."""
    parts = []
    for table, columns in keys.items():
        lacks = F.greatest(*(F.col(c).isNull().cast("int") for c in columns), F.lit(0)) == 1
        parts.append(ds[table].where(lacks).select(F.lit(table).alias("table_name"), F.to_json(F.struct("*")).alias("row")))
    return _union(parts)


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_references(ds: Tables, references=REFERENCES) -> DataFrame:
    """Non-null foreign keys naming no parent: ``table_name, column_name, row_key, missing_id``."""
    parts = []
    for ref in references:
        bad = orphans(ds[ref.table], ds[ref.parent], ref.column, ref.parent_column)
        parts.append(bad.select(F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"),
                                row_key(ref.table).alias("row_key"), F.col(ref.column).alias("missing_id")))
    return _union(parts)


RULES = ("range", "length", "duplicate_key", "orphan")


def flag_rows(ds: Tables, table: str) -> DataFrame:
    """The table (feed copies removed) with one boolean column per rule."""
    df = ds[table]
    if table in FEEDS:
        df = drop_feed_repeats(df, FEEDS[table])
    cols = SCHEMAS[table].fieldNames()
    rng = [_range_fails(c) for c in marks_of(table)]
    lng = [_length_fails(c) for c in texts_of(table)]
    flagged = df.withColumns({
        "_range": _any(rng),
        "_length": _any(lng),
    })
    if table not in FEEDS:
        pk = list(PRIMARY_KEYS[table])
        dups = (df.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(*pk, F.lit(True).alias("_duplicate_key")))
        flagged = flagged.join(dups, pk, "left")
    else:
        flagged = flagged.withColumn("_duplicate_key", F.lit(False))
    orphan_terms = []
    for i, ref in enumerate(r for r in REFERENCES if r.table == table):
        keys = ds[ref.parent].select(F.col(ref.parent_column).alias(ref.column)).distinct() \
            .withColumn(f"_known{i}", F.lit(True))
        flagged = flagged.join(keys, ref.column, "left")
        orphan_terms.append(F.col(ref.column).isNotNull() & F.col(f"_known{i}").isNull())
    flagged = flagged.withColumn("_orphan", _any(orphan_terms))
    flagged = flagged.withColumn("_duplicate_key", F.coalesce(F.col("_duplicate_key"), F.lit(False)))
    return flagged.select(*cols, *[f"_{r}" for r in RULES])


def _any(terms: list[Column]) -> Column:
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def rule_summary(flagged: DataFrame, table: str) -> DataFrame:
    """``table_name, rule, checked_rows, failed_rows`` for rules with a failure."""
    agg = flagged.agg(F.count(F.lit(1)).alias("checked_rows"),
                      *[F.count_if(F.col(f"_{r}")).alias(r) for r in RULES])
    stacked = agg.select(F.lit(table).alias("table_name"), "checked_rows", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed_rows")) for r in RULES])).alias("r"))
    return stacked.select("table_name", "r.rule", "checked_rows", "r.failed_rows").where("failed_rows > 0")


def quarantine_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Failing rows: ``table_name, rule, row`` with the original values as JSON."""
    cols = SCHEMAS[table].fieldNames()
    rules = F.filter(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flagged.where(F.size(rules) > 0).select(
        F.lit(table).alias("table_name"), F.explode(rules).alias("rule"),
        F.to_json(F.struct(*cols)).alias("row"))


def _ingest_one(raw: Tables, table: str, target: str) -> DataFrame:
    flagged = materialize(flag_rows(raw, table))
    clean = flagged.where(~(F.col("_range") | F.col("_length") | F.col("_duplicate_key") | F.col("_orphan")))
    clean.select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(
        os.path.join(target, "curated", table))
    (quarantine_rows(flagged, table).drop("table_name").write.mode("overwrite")
     .parquet(os.path.join(target, "quarantine", f"table_name={table}")))
    return rule_summary(flagged, table)


def ingest_tables(spark: SparkSession, source: str, target: str, tables=TABLE_NAMES,
                  parallel_tables: int = 4) -> DataFrame:
    """Read raw tables under ``source`` with their declared schemas (a type
    mismatch raises), write rows failing no rule to ``target/curated/<table>``
    and failing rows to ``target/quarantine/table_name=<table>``; returns the
    rule summary written to ``target/summary``.

    Each flagged table is checkpointed once, so the curated copy, the
    quarantine and the summary all come from one evaluation. Up to
    ``parallel_tables`` tables are submitted at once: the small dimension
    tables would otherwise each leave most of the cluster idle while the
    scheduler works through them one by one. Every table writes only its own
    folders, so concurrent jobs never share a commit directory.
    """
    raw = Tables(spark, frames={t: read_table(spark, source, t, strict=True) for t in tables})
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        summaries = list(pool.map(lambda t: _ingest_one(raw, t, target), tables))
    _union(summaries).coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "summary"))
    return spark.read.parquet(os.path.join(target, "summary"))
