"""SentencePiece encoding that keeps the place of every piece in the original text.

Texts are normalised here, with the character map stored in the model: at each position the longest mapped prefix is
replaced, and each resulting character remembers where it came from. The library then splits the normalised text into
pieces without changing it again, and every piece is projected back to a byte span of the original.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from gradebook.llm.texts import slices

MARK = "▁"


def character_map(compiled: bytes) -> dict[str, str]:
    """All replacements of a compiled character map: a double-array trie followed by its zero-ended results."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
    results = compiled[4 + size:]
    below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found, open_nodes, labels = {}, [(b"", int(below(units[0])))], np.arange(1, 256)
    while open_nodes:
        prefix, base = open_nodes.pop()
        places = base ^ labels
        inside = places < len(units)
        for label in labels[inside][(units[places[inside]] & 0x800000FF) == labels[inside]]:
            at = base ^ int(label)
            unit, key = int(units[at]), prefix + bytes([label])
            if unit >> 8 & 1:
                start = int(units[at ^ int(below(unit))]) & 0x7FFFFFFF
                found[key.decode("utf-8", "replace")] = results[start:results.index(b"\0", start)].decode()
            open_nodes.append((key, at ^ int(below(unit))))
    return found


class Encoded(NamedTuple):
    """Ids of a text without end id, and the byte span of each piece."""

    ids: list[int]
    start: np.ndarray
    end: np.ndarray


class Codec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        self.prefix, self.trim, self.escape = (spec.add_dummy_prefix, spec.remove_extra_whitespaces,
                                               spec.escape_whitespaces)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        first = "".join(sorted({k[0] for k in self.map}))
        self.mapped = re.compile(f"[{re.escape(first)}]") if first else None
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [(p.piece, p.type) for p in proto.pieces]
        # Characters each piece moves on; of the bytes that spell a character only the first does.
        byte = [int(p[1:-1], 16) if kind == 6 else -1 for p, kind in pieces]
        self.moves = np.array([len(p) if b < 0 else int(b & 0xC0 != 0x80)
                               for (p, _), b in zip(pieces, byte, strict=True)])
        self.unknown = self.library.unk_id()
        self.written = [str(i) for i in range(len(pieces))]

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text the pieces are found in, and the source character each of its characters begins at, plus the end."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.mapped is None and not self.trim:
            start = np.arange(len(text) + 1)
        else:
            text, start = self._mapped(text)
            if not text:
                return "", np.zeros(1, np.int64)
        if self.prefix:
            text = text + " " if self.suffix else " " + text
            start = np.concatenate([start, start[-1:]]) if self.suffix else np.concatenate([start[:1], start])
        if self.escape:
            text = text.replace(" ", MARK)
            if self.trim and text[-1] == MARK:
                text = text.rstrip(MARK)
                start = np.append(start[:len(text)], start[-1])
        return text, start

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        parts, start, at = [], [], 0
        while at < len(text):
            hit = self.mapped.search(text, at) if self.mapped else None
            to = hit.start() if hit else len(text)
            parts.append(text[at:to])
            start.append(np.arange(at, to))
            if hit:
                size = next((n for n in range(min(self.longest, len(text) - to), 0, -1) if text[to:to + n] in self.map), 0)
                new = self.map[text[to:to + size]] if size else text[to]
                parts.append(new)
                start.append(np.full(len(new), to))
                to += max(size, 1)
            at = to
        joined, start = "".join(parts), np.concatenate([*start, [len(text)]])
        if self.trim:
            kept = np.ones(len(joined) + 1, bool)
            for gap in re.finditer(" +", joined):
                inner = 0 < gap.start() and gap.end() < len(joined)
                kept[gap.start() + inner:gap.end()] = False
            joined, start = "".join(c for c, k in zip(joined, kept, strict=False) if k), start[kept]
        return joined, start

    def encode(self, texts: list[str | None]) -> list[Encoded]:
        """The ids that the library gives for each text, with byte spans; null is the empty text."""
        clean = [self.normalise(t or "") for t in texts]
        out = []
        for text, (normal, source), ids in zip(texts, clean, self.splitter.encode([c for c, _ in clean], num_threads=1),
                                               strict=True):
            codes = np.array(ids, np.int64)
            moves = self.moves[codes]
            if self.unknown in ids:
                pieces = self.splitter.encode(normal, out_type="immutable_proto").pieces
                moves = np.array([p.end - p.begin for p in pieces])
            last = np.cumsum(moves)
            place = source
            if text and not text.isascii():
                raw = np.frombuffer(text.encode(), np.uint8)
                place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[source]
            out.append(Encoded(ids, place[last - np.maximum(moves, 1)], place[last]))
        return out


def _codec(model: bytes, cache: dict[bytes, Codec] = {}) -> Codec:
    mark = hashlib.sha256(model).digest()
    if mark not in cache:
        cache[mark] = Codec(model)
    return cache[mark]


def _map(docs: DataFrame, text: str, model: str, fields: list[T.StructField], compute) -> DataFrame:
    with open(model, "rb") as file:
        content = file.read()
    kept = docs.drop(*(f.name for f in fields if f.name != text))
    schema = T.StructType([f for f in kept.schema.fields if f.name != text or text not in {x.name for x in fields}] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for part in slices(batch, text):
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                columns |= dict(zip((f.name for f in fields), compute(codec, part.column(text).to_pylist()), strict=True))
                yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return kept.mapInArrow(run, schema)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (ending in the end id) and, for all but the end id, ``starts`` and ``ends`` in UTF-8 bytes.

    Columns of those names are replaced. Null and empty texts have the end id only. ``model`` is the path of a
    SentencePiece model file, read by the driver and sent with the tasks.
    """
    def compute(codec: Codec, texts: list[str | None]) -> list[pa.Array]:
        found = codec.encode(texts)
        return [pa.array([[*e.ids, codec.library.eos_id()] for e in found], pa.list_(pa.int64())),
                pa.array([e.start for e in found], pa.list_(pa.int64())),
                pa.array([e.end for e in found], pa.list_(pa.int64()))]

    return _map(docs, text, model, [T.StructField(n, T.ArrayType(T.LongType())) for n in ("ids", "starts", "ends")], compute)


def round_trips(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Checksums that show an exact encoding and decoding of every document, without keeping the ids.

    ``n_tokens`` counts the end id. ``ids_sha256`` is of the decimal ids joined by spaces, ``decoded_sha256`` of the
    decoded text, and ``covered_bytes`` tells how many bytes of the original the pieces span.
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType()), T.StructField("covered_bytes", T.LongType())]

    def compute(codec: Codec, texts: list[str | None]) -> list[pa.Array]:
        end = codec.library.eos_id()
        out: list[tuple] = []
        for e in codec.encode(texts):
            ids = [*e.ids, end]
            joined = " ".join([codec.written[i] for i in ids])
            decoded = codec.library.decode(ids)
            new = np.maximum(e.start[1:], np.maximum.accumulate(e.end)[:-1]) if len(e.ids) > 1 else e.start[1:]
            covered = int(np.sum(e.end[:1] - e.start[:1]) + np.maximum(e.end[1:] - new, 0).sum())
            out.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                        hashlib.sha256(decoded.encode()).hexdigest(), covered))
        return [pa.array(column) for column in zip(*out, strict=True)]

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return _map(rows, "_text", model, fields, compute).drop("_text")


def normalise(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with each text replaced by what decoding its ids gives back; null stays null."""
    def compute(codec: Codec, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([None if t is None else codec.library.decode(e.ids)
                          for t, e in zip(texts, codec.encode(texts), strict=True)], pa.string())]

    return _map(docs, text, model, [docs.schema[text]], compute).select(*docs.columns)
