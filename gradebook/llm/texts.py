"""Whole texts as Arrow byte buffers, and the word, line and shingle hashes taken from them with numpy.

Texts reach a task as Arrow batches. They are worked on in slices of about half a megabyte, so memory follows the
longest single text and not the batch. Every hash below is a polynomial over random 64-bit byte values, which
gives the hash of any byte range from one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gradebook.session import new_run_dir

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def random_words(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values, the same on every machine."""
    return mix(mix(np.arange(1, n + 1, dtype=_U) * _U(_BASE) + _U(seed)))


SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = random_words(256, 11)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, _U)
        table[0] = 1
        _powers[base] = table = np.cumprod(table)
    return table


class Hashes:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum((_FOLDED if fold_case else _BYTE)[data] * _power_table(_BASE, len(data))[:len(data)],
                  out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _power_table(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(_U))


class Words(NamedTuple):
    """The words of a slice of texts in order: byte range, row of the text, hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    code: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends; null is the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most that many bytes of text each, or a single row."""
    _, bounds = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False, hashes: Hashes | None = None) -> Words:
    """Runs of bytes other than space and the ASCII control characters from tab to carriage return."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    doc = np.searchsorted(bounds, start, "right") - 1
    return Words(start, end, doc, (hashes or Hashes(data, fold_case)).of(start, end))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of that many words within one text."""
    n = len(w.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    code = np.zeros(n, _U)
    for k in range(size):
        code = code * _U(0xC2B2AE3D27D4EB4F) + w.code[k:k + n]
    at = np.flatnonzero(w.doc[:n] == w.doc[size - 1:])
    return at, mix(code[at])


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text, case folded, as (row, hash) sorted by row and hash.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    w = words(data, bounds, fold_case=True)
    at, code = windows(w, size)
    doc = w.doc[at]
    count = np.bincount(w.doc, minlength=len(bounds) - 1)
    for row in np.flatnonzero((count > 0) & (count < size)):
        first = np.searchsorted(w.doc, row)
        whole = _U(count[row])
        for c in w.code[first:first + count[row]]:
            whole = whole * _U(0xC2B2AE3D27D4EB4F) + c
        doc, code = np.append(doc, row), np.append(code, mix(np.array([whole], _U)))
    order = np.lexsort((code, doc))
    doc, code = doc[order], code[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
    return doc[new], code[new]


def count_bytes(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def table(spark, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps neither recompute it nor depend on it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, key: str, text: str, fields: list[tuple[str, T.DataType]],
              compute: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """Key and the computed fields of every row; ``compute`` gets the bytes and bounds of a slice of texts."""
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] +
                          [T.StructField(name, kind) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(x if isinstance(x, pa.Array) else pa.array(x)
                                           for x in compute(*utf8(part.column("text"))))], schema.names)

    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text: str, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose text the given test keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(keep(*utf8(part.column(text)))))

    return docs.mapInArrow(run, docs.schema)
