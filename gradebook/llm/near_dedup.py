"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every document posts itself under each of its 40 coordinate values. A coordinate joins three minimums, so that texts
which merely use the same common words seldom share one, however large the corpus. Two documents with a Jaccard
similarity of 0.8 agree in 20 coordinates on average, and in fewer than 6 less than once in a million pairs, so 6
collisions are the match threshold. Prefix filtering keeps the merge small: documents that share 6 values must share
one among all but the 5 most common of each, so only those are posted, and values that no other document has aren't
posted at all.

Large groups of near copies are linked through a few leaders of each posting list instead of pair by pair. What those
links leave in different groups is then compared in full, so no link that could join two groups is lost. Collisions
only propose a pair: links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.components import components
from gradebook.llm.texts import map_texts, mix, random_words, shingle_sets, stage

COORDINATES = 40
MINIMUMS = 3
MATCHES = 6
LEADER_ROUNDS = 2
LEADERS = 4
COMMON_LISTS = 4
MAX_SENT_KEYS = 1_000_000
# Sets beyond this size are also compared by 64-bit hashes: in larger ones, 32-bit hashes may agree by chance.
BRIEF_SET = 4096
_TURNS = random_words(COORDINATES * MINIMUMS, 23) | np.uint64(1)
_SKETCH = [f"s{i}" for i in range(COORDINATES // 8)]
_OUTLINE = [f"o{i}" for i in range(16)]


def _list_column(values: np.ndarray, sizes: np.ndarray, kind: type = np.int64) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(kind)))


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Set size, set digest, the 40 posting values and a sketch of one byte for each of them."""

    def compute(data: np.ndarray, bounds: np.ndarray) -> list:
        rows = len(bounds) - 1
        doc, code = shingle_sets(data, bounds, words)
        size = np.bincount(doc, minlength=rows)
        some = np.flatnonzero(size)
        values = np.zeros((len(some), COORDINATES), np.uint64)
        digest = np.zeros((2, rows), np.uint64)
        if len(some):
            first = np.searchsorted(doc, some)
            for k, turn in enumerate(_TURNS):
                own = values[:, k // MINIMUMS]
                own[:] = mix(own + np.minimum.reduceat(code * turn, first))
            for k in range(2):
                digest[k, some] = np.add.reduceat(mix(code + np.uint64(k + 1)), first)
        values = mix(values) & ~np.uint64(63) | np.arange(COORDINATES, dtype=np.uint64)
        sketch = np.zeros((rows, COORDINATES), np.uint8)
        sketch[some] = (values >> np.uint64(40)).astype(np.uint8)
        return [size, *digest.view(np.int64), _list_column(values.ravel(), np.where(size > 0, COORDINATES, 0)),
                *np.ascontiguousarray(sketch).view(np.int64).T.copy()]

    return map_texts(docs, key, text, [("n_shingles", T.LongType()), ("d0", T.LongType()), ("d1", T.LongType()),
                                       ("posts", T.ArrayType(T.LongType())), *((s, T.LongType()) for s in _SKETCH)],
                     compute)


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every document: ``brief`` as 32-bit hashes, and that of a large set also as 64-bit ones in
    ``whole``, which is empty for others.

    The outline has 1024 bits. Every shingle turns one of them over, so two outlines differ in no more bits than the sets
    differ in shingles.
    """
    def compute(data: np.ndarray, bounds: np.ndarray) -> list:
        doc, code = shingle_sets(data, bounds, words)
        size = np.bincount(doc, minlength=len(bounds) - 1)
        large = size > BRIEF_SET
        brief = _list_column((code >> np.uint64(32)).astype(np.uint32), size, np.int32)
        outline = np.zeros((len(bounds) - 1) * len(_OUTLINE), np.uint64)
        if len(code):
            part = doc * len(_OUTLINE) + (code >> np.uint64(60)).astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            outline[part[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (code >> np.uint64(54) & np.uint64(63)), first)
        whole = _list_column(code[large[doc]], np.where(large, size, 0))
        return [size, pa.StructArray.from_arrays([brief, whole], ["brief", "whole"]),
                *outline.view(np.int64).reshape(-1, len(_OUTLINE)).T.copy()]

    sets = T.StructType([T.StructField("brief", T.ArrayType(T.IntegerType())), T.StructField("whole", T.ArrayType(T.LongType()))])
    return map_texts(docs, "doc", "text", [("n_shingles", T.LongType()), ("shingles", sets),
                                           *((o, T.LongType()) for o in _OUTLINE)], compute)


def _collisions(a: str, b: str) -> Column:
    """Equal bytes of two sketches: at least the number of equal coordinates."""
    differ = F.lit(0)
    for s in _SKETCH:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return F.lit(COORDINATES) - differ


def _could_match(a: str, b: str, percent: int) -> Column:
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (_collisions(a, b) >= MATCHES)


def _outlines_fit(a: str, b: str, percent: int) -> Column:
    """False only for sets that differ in too many shingles to be similar enough."""
    differ = sum((F.bit_count(F.col(f"{a}.{o}").bitwiseXOR(F.col(f"{b}.{o}"))) for o in _OUTLINE), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _only(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of these documents. Up to a million keys are sent to the rows; beyond that, both are shuffled."""
    keys = docs.distinct()
    return rows.join(F.broadcast(keys) if keys.count() <= MAX_SENT_KEYS else keys, "doc", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough. Those with fitting outlines bring both sets together.

    Pairs are stored first: planned together with the search for them, Spark would carry each of its long conditions
    through every join that follows, which takes seconds and hundreds of megabytes.
    """
    outline = F.struct("n_shingles", *_OUTLINE)
    proposed = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "proposed-links")
    likely = stage(proposed
                   .join(sets.select(F.col("doc").alias("a"), outline.alias("x")), "a")
                   .join(sets.select(F.col("doc").alias("b"), outline.alias("y")), "b")
                   .where(_outlines_fit("x", "y", percent)).select("a", "b"), "likely-links")
    both = (sets.select("doc", "shingles").join(likely.select("a", "b", F.explode(F.array("a", "b")).alias("doc")), "doc")
            .groupBy("a", "b").agg(F.collect_list("shingles").alias("both")))
    return both.select("a", "b", F.col("both")[0].alias("x"), F.col("both")[1].alias("y")).where(
        _alike("x", "y", percent)).select("a", "b")


def _alike(x: str, y: str, percent: int) -> Column:
    def similar(hashes: str) -> Column:
        a, b = f"{x}.{hashes}", f"{y}.{hashes}"
        return (100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (F.size(a) + F.size(b))

    large = (F.size(f"{x}.whole") > 0) & (F.size(f"{y}.whole") > 0)
    return F.when(large, similar("whole")).otherwise(similar("brief"))


def _postings(documents: DataFrame) -> DataFrame:
    """Posting lists of the values that at least two documents have.

    ``needed`` marks the rarest values of each document, under which a match can't be missed. Its most common values
    follow: their long lists give large groups of copies the same leaders.
    """
    posts = documents.select("doc", F.explode("posts").alias("post"))
    ranked = (posts.withColumn("holders", F.count("*").over(Window.partitionBy("post"))).where("holders > 1").groupBy("doc")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "post"))).alias("held"))
              .where(F.size("held") >= MATCHES)
              .select("doc", F.expr("held.post").alias("held")))
    rank = F.col("rank") < F.col("n") - (MATCHES - 1)
    return (ranked.join(documents.select("doc", "n_shingles", *_SKETCH), "doc")
            .select("doc", "n_shingles", *_SKETCH, F.size("held").alias("n"), F.posexplode("held").alias("rank", "post"))
            .where(rank | (F.col("rank") >= F.col("n") - COMMON_LISTS)).withColumn("needed", rank).drop("n", "rank"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Key, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of word shingles (ASCII case folded) have a Jaccard similarity of at least
    ``percent``; ``component_id`` is the smallest key that links reach, and ``kept`` marks that document. Null
    texts and texts without words are linked with nothing. Keys should be unique and not null; other columns of
    ``docs`` aren't read.
    """
    signed = stage(signatures(docs, key, text, words).withColumnRenamed(key, "doc"), "signatures")
    filled = signed.where("n_shingles > 0")
    equal = filled.groupBy("n_shingles", "d0", "d1").agg(F.min("doc").alias("twin"))
    known = stage(filled.join(equal, ["n_shingles", "d0", "d1"]).select("doc", "twin", "n_shingles"), "twins")
    own = filled.join(known.where("doc = twin").select("doc"), "doc", "left_semi")
    lists = stage(_postings(own), "postings")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sets = stage(_shingles(_only(texts, lists.select("doc")), words), "shingle-sets")

    groups = None
    for seed in range(LEADER_ROUNDS):
        found = stage(_confirmed(_best_leaders(lists, groups, seed, percent), sets, percent), "leader-links")
        # Groups link every member to the smallest one, so they stand for all links found before.
        groups = stage(components(found if groups is None else found.union(groups)), "groups")
    rest = stage(_across_groups(lists, groups, sets, percent), "other-links")
    joined = components(rest.union(groups))

    named = known.join(joined, known["twin"] == joined["node"], "left")
    whole = named.select("doc", "n_shingles", F.coalesce("component", "twin").alias("component_id")).union(
        signed.where("n_shingles = 0").select("doc", "n_shingles", "doc"))
    return whole.withColumn("kept", F.col("doc") == F.col("component_id")).withColumnRenamed("doc", key)


def _grouped(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Postings with the group of their document and its size; a document without links is its own group."""
    if groups is None:
        return lists.withColumns({"grp": F.col("doc"), "members": F.lit(1)})
    size = groups.groupBy("component").agg(F.count("*").alias("members"))
    named = groups.join(size, "component").select(F.col("node").alias("doc"), F.col("component").alias("grp"), "members")
    return lists.join(named, "doc", "left").withColumns(
        {"grp": F.coalesce("grp", "doc"), "members": F.coalesce("members", F.lit(1))})


def _best_leaders(lists: DataFrame, groups: DataFrame | None, seed: int, percent: int) -> DataFrame:
    """For every document, the leader of one of its lists that it agrees with most and isn't yet grouped with.

    The leaders of a list are a few members of its largest group, picked by hashes.
    """
    # Dealt out before the candidates for leaders are written beside every row.
    rows = _grouped(lists.drop("needed"), groups).repartition("post")
    facts = ["doc", "grp", "n_shingles", *_SKETCH]
    pick = [F.max(F.struct("members", F.xxhash64("doc", F.lit(LEADERS * seed + k)).alias("turn"), *facts))
            .over(Window.partitionBy("post")) for k in range(LEADERS)]
    leaders = F.array_distinct(F.transform(F.array(*pick), lambda l: F.struct(*(l[c].alias(c) for c in facts))))
    pairs = (rows.select(F.struct(*facts).alias("x"), leaders.alias("leaders")).select("x", F.explode("leaders").alias("y"))
             .where((F.col("x.grp") != F.col("y.grp")) & _could_match("x", "y", percent)))
    return pairs.groupBy(F.col("x.doc").alias("a")).agg(
        F.max_by(F.col("y.doc"), F.struct(_collisions("x", "y"), F.col("y.doc"))).alias("b"))


def _across_groups(lists: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link between documents in different groups, each once.

    In a list, documents outside its largest group meet all others; those inside needn't meet each other. Likely pairs are
    found by sketches and outlines. Each is then compared in one of the lists it shares, and only the entries that this
    takes carry their sets there: a document with many likely partners sends its set once for each list, not for each pair.
    """
    held = Window.partitionBy("post")
    open_lists = stage(_grouped(lists.where("needed").drop("needed"), groups)
                       .withColumns({"main": F.max(F.struct("members", "grp")).over(held)["grp"],
                                     "mixed": F.min("grp").over(held) != F.max("grp").over(held)})
                       .where("mixed").drop("mixed", "members").join(sets.select("doc", *_OUTLINE), "doc"), "open-lists")
    likely = ((F.col("x.post") == F.col("y.post")) & (F.col("x.grp") != F.col("y.grp")) &
              ((F.col("y.grp") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc"))) &
              _could_match("x", "y", percent) & _outlines_fit("x", "y", percent))

    def meet(entries: DataFrame) -> DataFrame:
        return entries.where("grp <> main").alias("x").join(entries.alias("y"), likely)

    pairs = stage(meet(open_lists).groupBy(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
                  .agg(F.min("x.post").alias("post")), "likely-links")
    entries = pairs.select("post", F.explode(F.array("a", "b")).alias("doc")).distinct()
    full = stage(open_lists.join(entries, ["post", "doc"], "left_semi")
                 .join(_only(sets, entries.select("doc")).select("doc", "shingles"), "doc"), "compared-entries")
    return meet(full).where(_alike("x.shingles", "y.shingles", percent)).select(
        F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
