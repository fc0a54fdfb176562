"""Mixing sources to target weights by budgets that flow down a tree of domains, languages and sources.

A token budget is divided among the children of each node by their weights. A child never gets more than its documents
can give in the allowed epochs; what it leaves goes to its siblings first and reaches other branches only when all of
them are full. Each leaf then takes whole epochs of its documents and, of the last epoch, the first documents in a
seeded order until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.llm.texts import stage

BUCKETS = 1024
UNKNOWN = "(none)"


def divide(budget: float, weights: Mapping[str, float], capacity: Mapping[str, float]) -> dict[str, float]:
    """The budget by weight, no share above its capacity; what is over goes to the others, by weight again."""
    given, left, open_names = dict.fromkeys(capacity, 0.0), min(budget, sum(capacity.values())), set(capacity)
    while left > 1e-9 and open_names:
        total = sum(weights.get(n, 0.0) for n in open_names)
        share = {n: left * (weights.get(n, 0.0) / total if total > 0 else 1 / len(open_names)) for n in open_names}
        full = {n for n in open_names if share[n] >= capacity[n]}
        for n in full or open_names:
            given[n] = min(share[n], capacity[n])
        left -= sum(given[n] for n in full or open_names)
        open_names = open_names - full if full else set()
    return given


def leaf_budgets(budget: float, leaves: Mapping[tuple[str, ...], float],
                 weights: Mapping[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf path, given what each can supply.

    ``weights`` maps a path prefix to its weight among its siblings. One without a weight keeps the part that it has of
    the siblings' supply; the weighted ones divide the rest.
    """
    if () in leaves:
        return {(): min(budget, leaves[()])}
    supply: dict[str, float] = {}
    for path, tokens in leaves.items():
        supply[path[0]] = supply.get(path[0], 0.0) + tokens
    whole = sum(supply.values()) or 1.0
    weighted = {name: weights[name,] for name in supply if (name,) in weights}
    rest = sum(supply[name] for name in weighted) / whole / (sum(weighted.values()) or 1.0)
    own = {name: weighted[name] * rest if name in weighted else tokens / whole for name, tokens in supply.items()}
    out = {}
    for name, share in divide(budget, own, supply).items():
        below = {p[1:]: t for p, t in leaves.items() if p[0] == name}
        deeper = {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == name}
        out |= {(name, *p): t for p, t in leaf_budgets(share, below, deeper).items()}
    return out


def word_count(text: str) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple[str, ...], float], key: str = "doc_id",
        tokens: Column | None = None, budget: float | None = None, epochs: int = 1, seed: int = 17) -> DataFrame:
    """``docs`` mixed to the weights, with a column ``epoch`` (from 1) in place of any it had.

    ``levels`` are the path of a document from the root of the tree; a null counts as a group of its own. ``tokens`` is
    a document's size (by default its words), ``budget`` the total to reach. By default it is all there is: documents
    already at their weights come back whole, groups above their weight lose only what is in excess, and those below
    repeat, up to ``epochs`` times; what these still lack is left to the others. A document without tokens joins its leaf's whole epochs and the prefix it falls into. The last document of a prefix
    may pass the leaf's budget by part of its size. One row for each leaf of the tree goes through the driver;
    the documents themselves are filtered where they are read, without a shuffle.
    """
    path = [F.coalesce(c.cast("string"), F.lit(UNKNOWN)) for c in levels]
    turn = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.shiftrightunsigned(turn, 64 - BUCKETS.bit_length() + 1).bitwiseXOR(F.lit(BUCKETS // 2))
    size = tokens if tokens is not None else word_count("text")
    sizes = stage(docs.select(F.array(*path).alias("path"), turn.alias("turn"), bucket.alias("bucket"), size.alias("n")),
                  "document-sizes")
    per_bucket = sizes.groupBy("path", "bucket").agg(F.sum("n").alias("n"))
    supply = {tuple(r["path"]): float(r["n"]) for r in per_bucket.groupBy("path").agg(F.sum("n").alias("n")).collect()}
    wanted = leaf_budgets(sum(supply.values()) if budget is None else budget,
                          {p: n * epochs for p, n in supply.items()}, weights)
    # Whole tokens, so that rounding errors neither cut nor repeat a document.
    plan = [(list(p), int(round(t) // supply[p]) if supply[p] else 1, round(t) % supply[p] if supply[p] else 0.0)
            for p, t in wanted.items()]
    leaves = docs.sparkSession.createDataFrame(plan, "path array<string>, whole int, rest double")
    # The bucket in which a leaf's running total meets the budget, then the last document in it.
    before = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    met = (per_bucket.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(leaves, "path")
           .where("rest > before and rest <= before + n").select("path", "bucket", (F.col("rest") - F.col("before")).alias("rest")))
    inside = Window.partitionBy("path", "bucket").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    last = (sizes.join(met, ["path", "bucket"]).withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .where("before < rest").groupBy("path").agg(F.max("turn").alias("last")))
    cut = F.broadcast(leaves.select(F.col("path").alias("_path"), F.col("whole").alias("_whole")).join(
        last.select(F.col("path").alias("_path"), F.col("last").alias("_last")), "_path", "left"))
    taken = F.col("_whole") + F.coalesce((turn <= F.col("_last")).cast("int"), F.lit(0))
    kept = docs.drop("epoch")
    return (kept.join(cut, F.array(*path) == F.col("_path")).withColumn("_taken", taken).where("_taken > 0")
            .select(*kept.columns, F.explode(F.sequence(F.lit(1), F.col("_taken"))).alias("epoch")))
