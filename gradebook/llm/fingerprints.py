"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph is hashed to a wide vector and the fingerprint is the sum of these vectors, lane by lane, modulo a
power of two. The order of paragraphs doesn't matter, and adding or removing a paragraph adds or subtracts its vector
without reading the rest of the text. The first lanes (64 bits each) hold a cryptographic hash of the whole paragraph
and decide equality. The other lanes count its three-word runs with random signs, so the angle between two fingerprints
estimates how much of their wording two texts share. They are added modulo 2^64 and written in 16, 32 or 64 bits each,
the least that holds them all, so equal lanes always give equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.texts import SLICE_BYTES, map_texts, windows, words
from gradebook.operators.ranges import value_buckets

EQUAL_LANES = 8
COUNT_LANES = 256
_WIDTHS = (np.int16, np.int32, np.int64)
RUN = 3


def fingerprints(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Both groups of lanes for every text; a null text counts as the empty text, which is one empty paragraph."""
    texts = [t or "" for t in texts]
    paragraphs = [t.encode().split(b"\n") for t in texts]
    sizes = [len(p) for p in paragraphs]
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EQUAL_LANES).digest() for own in paragraphs for p in own)
    first = np.cumsum([0, *sizes[:-1]]) if texts else np.zeros(0, int)
    equal = np.add.reduceat(np.frombuffer(digests, "<u8").reshape(-1, EQUAL_LANES), first, axis=0) if texts else (
        np.zeros((0, EQUAL_LANES), np.uint64))

    data = np.frombuffer(b"\n".join(b"\n".join(own) for own in paragraphs), np.uint8)
    ends = np.cumsum([len(p) + 1 for own in paragraphs for p in own])
    w = words(data, np.concatenate([[0], ends[:-1], [len(data)]]) if texts else np.zeros(1, int))
    doc = np.repeat(np.arange(len(texts)), sizes)
    at, code = windows(w, RUN)
    place = doc[w.doc[at]]
    # The words of a paragraph that is too short for a run count one by one.
    few = np.flatnonzero(np.bincount(w.doc, minlength=len(doc))[w.doc] < RUN) if len(w.doc) else w.doc
    place, code = np.concatenate([place, doc[w.doc[few]]]), np.concatenate([code, w.code[few]])
    lane = place * COUNT_LANES + (code >> np.uint64(56)).astype(np.int64) % COUNT_LANES
    sign = 1.0 - 2.0 * (code & np.uint64(1)).astype(float)
    counts = np.bincount(lane, sign, len(texts) * COUNT_LANES).astype(np.int64)
    return equal, counts.reshape(-1, COUNT_LANES)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How alike the texts behind two rows of fingerprints are, 0 to 1; equal fingerprints give 1."""
    x, y = a[1].astype(float), b[1].astype(float)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    angle = np.clip((x * y).sum(1) / np.maximum(size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1) & (a[1] == b[1]).all(1), 1.0, angle)


def encoded(lanes: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each fingerprint as base64 text."""
    def least(counts: np.ndarray) -> np.ndarray:
        return next(own for own in map(counts.astype, _WIDTHS) if (own == counts).all())

    return [base64.b64encode(e.tobytes() + least(c).tobytes()).decode() for e, c in zip(*lanes, strict=True)]


def decoded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lanes of one encoded fingerprint."""
    raw = base64.b64decode(text)
    equal, counts = raw[:8 * EQUAL_LANES], raw[8 * EQUAL_LANES:]
    width = next(w for w in _WIDTHS if len(counts) == COUNT_LANES * np.dtype(w).itemsize)
    return np.frombuffer(equal, np.uint64)[None], np.frombuffer(counts, width)[None].astype(np.int64)


def changed(text: str, added: Iterable[str] = (), removed: Iterable[str] = ()) -> str:
    """The encoded fingerprint after paragraphs are added to and removed from its text."""
    equal, counts = decoded(text)
    for sign, paragraphs in ((1, added), (-1, removed)):
        for e, c in zip(*fingerprints(paragraphs), strict=True):
            equal = equal + e if sign > 0 else equal - e
            counts = counts + c if sign > 0 else counts - c
    return encoded((equal, counts))[0]


def document_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``fingerprint`` of every document. Null and empty texts share one fingerprint."""
    def compute(data, bounds):
        return [encoded(fingerprints(bytes(data[a:b]).decode() for a, b in zip(bounds, bounds[1:], strict=False)))]

    return map_texts(docs, key, text, [("fingerprint", T.StringType())], compute)


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edit of it, to watch how likeness follows real changes.

    The edit replaces the last quarter of the characters by as many from the start of the next document by key
    (after the last, the first). ``near_edited`` and ``near_next`` are the likeness of the document to its edit and
    to the next document. A null text is empty. Keys are unique numbers; documents without a key have no place in the
    order, so an empty text follows each of them.

    Texts are shuffled once, by ranges of the key. The first document of each range is also sent to the range
    before, so no task needs to see more than two documents at a time.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every_row = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = every_row.where(F.col("key").isNotNull())
    rows = rows.withColumn("bucket", value_buckets(rows, "key", buckets))
    heads = rows.groupBy("bucket").agg(F.min("key").alias("key"))
    # One row a bucket: their order and the broadcast stay as small as the number of buckets.
    every = Window.orderBy("bucket")
    last = F.max("bucket").over(Window.partitionBy())
    heads = heads.select("key", F.coalesce(F.lag("bucket").over(every), last).alias("before"))
    sent = rows.join(F.broadcast(heads), "key", "left").select(
        "key", "text", F.explode(F.when(F.col("before").isNull(), F.array(F.struct("bucket", F.lit(False).alias("tail"))))
                                 .otherwise(F.array(F.struct("bucket", F.lit(False).alias("tail")),
                                                    F.struct(F.col("before").alias("bucket"), F.lit(True).alias("tail")))))
        .alias("to")).select("key", "text", "to.*")
    ordered = sent.repartition(buckets, "bucket").sortWithinPartitions("bucket", "tail", "key")
    fields = [("n_chars", T.LongType()), ("edited_sha256", T.StringType()), ("fingerprint", T.StringType()),
              ("edited_fingerprint", T.StringType()), ("near_edited", T.DoubleType()), ("near_next", T.DoubleType())]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *(T.StructField(*f) for f in fields)])

    def described(own: list[tuple[int | None, str]], tail: str) -> pa.RecordBatch:
        keys, texts = [k for k, _ in own], [t for _, t in own]
        following = [*texts[1:], tail]
        edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following, strict=True)]
        lanes, after = fingerprints([*texts, tail]), fingerprints(edited)
        here, there = tuple(x[:-1] for x in lanes), tuple(x[1:] for x in lanes)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(encoded(here)),
            pa.array(encoded(after)), pa.array(likeness(here, after)), pa.array(likeness(here, there))], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, str]] = []
        size = 0
        for batch in batches:
            for k, tail, t in zip(batch.column("key").to_pylist(), batch.column("tail").to_pylist(),
                                  batch.column("text"), strict=True):
                t = t.as_py()
                if waiting and (tail or size > SLICE_BYTES):
                    yield described(waiting, t)
                    waiting, size = [], 0
                if not tail:
                    waiting.append((k, t))
                    size += len(t)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.column("text"):
                yield described([(None, t.as_py())], "")

    return ordered.mapInArrow(run, schema).union(every_row.where(F.col("key").isNull()).mapInArrow(alone, schema))
