"""Which tokens of two tokenizers cover the same bytes, and how often each pair of ids does so in a whole corpus.

One side is a byte-level BPE over a space and the text, the other a SentencePiece model over the text, which puts that
space in front itself. Where both reproduce these bytes exactly, every token has a byte range. An as-of join over the
token starts finds what covers them on either side. This gives every overlap; overlaps that end together are links, and
the shared ends cut the tokens into groups.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.byte_pairs import ByteCodec
from gradebook.llm.texts import slices, stage


def _written_bytes() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, reversed.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def byte_level_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in the tokenizers library's JSON format, special tokens left out.

    The ids must follow the merges, as a rank file's do; other vocabularies are refused.
    """
    model, letters = json.loads(content)["model"], _written_bytes()
    merged = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merged]
    if order != sorted(order) or not all(model["vocab"][c] < min(order, default=1 << 31) for c in letters):
        raise ValueError("the ids of the vocabulary don't follow its merges")
    tokens = [*letters, *(a + b for a, b in merged)]
    return {bytes(letters[c] for c in token): model["vocab"][token] for token in tokens}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: U+2581 is a space, and a byte piece its byte. Control and unknown pieces have none."""
    def of(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        if model.is_control(i) or model.is_unknown(i):
            return b""
        return model.id_to_piece(i).replace("▁", " ").encode()
    return [of(i) for i in range(model.get_piece_size())]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Every pair of ids that can end together, as ``first * len(second) + second``, sorted.

    One token's bytes must end with the other's, so there are at most a few pairs for each byte of the vocabularies,
    however large the corpus is.
    """
    by_bytes: dict[bytes, list[int]] = {}
    for i, token in enumerate(second):
        if token:
            by_bytes.setdefault(token, []).append(i)
    found = {a * len(second) + b for a, token in enumerate(first) for cut in range(len(token)) for b in by_bytes.get(token[cut:], ())}
    own: dict[bytes, list[int]] = {}
    for i, token in enumerate(first):
        if token:
            own.setdefault(token, []).append(i)
    found |= {a * len(second) + b for b, token in enumerate(second) for cut in range(len(token)) for a in own.get(token[cut:], ())}
    return np.array(sorted(found), np.int64)


class Tokens(NamedTuple):
    """Tokens of a batch of texts in order: text number, byte range within the batch, id."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def overlaps(first: Tokens, second: Tokens) -> pd.DataFrame:
    """Every pair of tokens ``a`` of ``first`` and ``b`` of ``second`` (places in them) that share a byte, in order.

    Both sides cover the same bytes. An overlap begins where one of its tokens does, and is of the last token that began on
    either side.
    """
    begins = np.zeros((2, int(first.end[-1]) if len(first.end) else 0), bool)
    begins[0, first.start] = begins[1, second.start] = True
    at = np.flatnonzero(begins[0] | begins[1])
    return pd.DataFrame({name: np.cumsum(own[at]) - 1 for name, own in zip("ab", begins, strict=True)})


class Aligner:
    """Both tokenizers and their token bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(byte_level)
        self.codec = ByteCodec(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second = piece_bytes(self.model)
        self.first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first[i] = token
        self.sizes = np.array([len(t) for t in self.first]), np.array([len(t) for t in self.second])
        self.links = possible_links(self.first, self.second)
        # Most links are of equal tokens: for each id of the first side, one of the second with its bytes, and their link.
        places = {token: i for i, token in enumerate(self.second) if token}
        self.twin = np.array([places.get(token, -1) for token in self.first])
        self.twin_link = np.searchsorted(self.links, np.arange(len(self.first)) * len(self.second) + self.twin)
        self.pieces = pa.array(self.second, pa.large_binary())
        # Each id as text, with what can follow it in a list of groups: those of the first side, then those of the second.
        self.written = pa.array([f"{i}{mark}" for side, marks in ((self.first, ",|"), (self.second, ",;"))
                                 for mark in marks for i in range(len(side))], pa.large_string())

    def tokens(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """The tokens of both sides. Texts that the pieces don't reproduce, and null and empty ones, have none.

        Byte-level tokens reproduce every text.
        """
        sides: tuple[list, list] = [], []
        at = 0
        offsets = []
        found = [np.array(ids, np.int32) for ids in self.model.encode([t or "" for t in texts], num_threads=1)]
        data, bounds = _joined(self.pieces, np.concatenate([*found, np.zeros(0, np.int32)]), [len(ids) for ids in found])
        for text, second, start, end in zip(texts, found, bounds[:-1], bounds[1:], strict=True):
            padded = " " + (text or "")
            whole = padded.encode()
            exact = text and data[start:end] == whole
            sides[0].append(self.codec.encode(padded) if exact else found[0][:0])
            sides[1].append(second if exact else second[:0])
            offsets.append(at)
            at += len(whole)
        return tuple(self._placed(side, size, offsets) for side, size in zip(sides, self.sizes, strict=True))

    @staticmethod
    def _placed(side: list[np.ndarray], size: np.ndarray, offsets: list[int]) -> Tokens:
        counts = np.array([len(ids) for ids in side], np.int64)
        code = np.concatenate([*side, np.zeros(0, np.int64)])
        doc = np.repeat(np.arange(len(side)), counts)
        length = size[code]
        end = np.cumsum(length)
        before = np.concatenate([[0], end])[np.cumsum(counts) - counts]
        end = end + (np.array(offsets, np.int64) - before)[doc]
        return Tokens(doc, end - length, end, code)

    def link_places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place in ``links`` of each pair of ids."""
        found = self.twin_link[first]
        other = np.flatnonzero(self.twin[first] != second)
        found[other] = np.searchsorted(self.links, first[other] * len(self.second) + second[other])
        return found

    def group_texts(self, sides: tuple[Tokens, Tokens], last: tuple[np.ndarray, np.ndarray], texts: int) -> list[bytes]:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``. ``last`` tells of each token whether it ends a group."""
        codes = [tokens.code + ends * len(size) for tokens, ends, size in zip(sides, last, self.sizes, strict=True)]
        codes[1] += 2 * len(self.first)
        # In the order of the groups, tokens of the first side ahead.
        group = [np.cumsum(ends) - ends for ends in last]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        counts = sum(np.bincount(tokens.doc, minlength=texts) for tokens in sides)
        data, bounds = _joined(self.written, np.concatenate(codes)[order], counts)
        return [data[start:max(start, end - 1)] for start, end in zip(bounds[:-1], bounds[1:], strict=True)]


def _joined(words: pa.Array, codes: np.ndarray, counts: list[int] | np.ndarray) -> tuple[bytes, list[int]]:
    """The words of these numbers one after the other, and where each run of so many words begins and ends."""
    column = words.take(pa.array(codes))
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1) if len(column) else np.zeros(1, np.int64)
    return data.to_pybytes() if data else b"", ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()


def _aligner(byte_level: bytes, pieces: bytes, cache: dict[bytes, Aligner] = {}) -> Aligner:
    mark = hashlib.sha256(byte_level + pieces).digest()
    if mark not in cache:
        cache[mark] = Aligner(byte_level, pieces)
    return cache[mark]


def _read(*paths: str) -> list[bytes]:
    found = []
    for path in paths:
        with open(path, "rb") as file:
            found.append(file.read())
    return found


ROWS_AT_ONCE = 256
ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts, groups and links of every row of ``docs``.

    ``groups_sha256`` is of the groups written as ``a1,a2|b1;a3|b2,b3``. ``links`` holds a number for each pair of tokens
    that end together, the place of their ids in :func:`possible_links`. Texts that are null or empty, or that a
    tokenizer doesn't reproduce byte by byte, have zeros, an empty checksum and no links.
    """
    files = _read(byte_level, pieces)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(ALIGNED).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(*files)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("key"), *_aligned(own, part.column("text").to_pylist())], schema.names)

    return rows.mapInArrow(run, schema)


def _aligned(own: Aligner, texts: list[str | None]) -> list[pa.Array]:
    first, second = own.tokens(texts)
    pairs = overlaps(first, second)
    a, b = pairs["a"].to_numpy(np.int64), pairs["b"].to_numpy(np.int64)
    together = first.end[a] == second.end[b]
    a, b = a[together], b[together]
    last = np.zeros(len(first.end), bool), np.zeros(len(second.end), bool)
    last[0][a] = last[1][b] = True
    rows = np.arange(len(texts) + 1)
    checksums = [hashlib.sha256(groups).hexdigest() if groups else ""
                 for groups in own.group_texts((first, second), last, len(texts))]
    links = own.link_places(first.code[a], second.code[b]).astype(np.int32)
    return [pa.array(np.bincount(first.doc, minlength=len(texts))), pa.array(np.bincount(second.doc, minlength=len(texts))),
            pa.array(np.bincount(first.doc[last[0]], minlength=len(texts))), pa.array(checksums, pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(first.doc[a], rows).astype(np.int32)), pa.array(links))]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in the corpus: ``link``, ``n``."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))


def score_links(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every document, and how usual its links are in the whole corpus.

    ``n_links`` counts the links, ``count_sum`` adds up how often the pair of ids of each occurs in the corpus, and
    ``n_best`` counts those whose pair is the most frequent one of its SentencePiece id, ties included. The counts are
    sent to every task: the vocabularies bound their number (:func:`possible_links`).
    """
    aligned = stage(align(docs, byte_level, pieces, key, text), "aligned-tokens")
    own = _aligner(*_read(byte_level, pieces))
    found = link_counts(aligned).toArrow()
    counts = np.zeros(len(own.links), np.int64)
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    second = own.links % len(own.second)
    most = np.zeros(len(own.second), np.int64)
    np.maximum.at(most, second, counts)
    sent = docs.sparkSession.sparkContext.broadcast((counts, counts == most[second]))
    kept = [name for name in aligned.columns if name != "links"]
    schema = T.StructType([aligned.schema[name] for name in kept] +
                          [T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = sent.value
        for batch in batches:
            # A few rows at a time: the links of a whole batch take many times the memory of its texts.
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                links = part.column("links")
                flat, size = links.flatten().to_numpy(), links.value_lengths().to_numpy()
                ends = np.cumsum(size)
                sums = [np.concatenate([[0], np.cumsum(values[flat], dtype=np.int64)]) for values in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept), pa.array(size.astype(np.int64)),
                     *(pa.array(total[ends] - total[ends - size]) for total in sums)], schema.names)

    return aligned.mapInArrow(run, schema)
