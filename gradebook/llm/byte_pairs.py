"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The library splits a text with a pattern and encodes every match on its own. Its pattern engine runs out of stack on
very long runs of white space, and one call holds the whole text, so long texts are cut first, only where the pattern
always ends a match: before white space that follows another character. A run of white space is one match except for
its last character, which belongs to what follows; runs over a thousand characters are therefore encoded as that match.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gradebook.llm.texts import map_texts, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space, which the pattern's \s stands for.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(f"[{_WHITE}]{{1000,}}")
_WORD_END = re.compile(f"[^{_WHITE}](?=[{_WHITE}])")
PART_CHARS = 1 << 18


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteCodec:
    """Encoder and decoder of one vocabulary, given as token bytes with their merge ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = PART_CHARS):
        self.library = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("match", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.part_chars = part_chars

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        at = 0
        for gap in _LONG_GAP.finditer(text):
            yield from self._between(text[at:gap.start()])
            at = gap.end() if gap.end() == len(text) else gap.end() - 1
            yield self.one_match, text[gap.start():at]
        yield from self._between(text[at:])

    def _between(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        at = 0
        while len(text) - at > self.part_chars:
            cut = _WORD_END.search(text, at + self.part_chars)
            if cut is None:
                break
            yield self.library, text[at:cut.end()]
            at = cut.end()
        yield self.library, text[at:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text as unsigned 32-bit integers; special tokens have no meaning in it."""
        if len(text) < 1000:
            return np.array(self.library.encode_ordinary(text), np.uint32)
        return np.concatenate([np.array(encoder.encode_ordinary(part), np.uint32) for encoder, part in self._parts(text)])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, which need not be valid UTF-8."""
        return self.library.decode_bytes(ids)


def codec(ranks: bytes, cache: dict[bytes, ByteCodec] = {}) -> ByteCodec:
    """The codec of a rank file's content, built once in each Python process."""
    mark = hashlib.sha256(ranks).digest()
    if mark not in cache:
        cache[mark] = ByteCodec(read_ranks(ranks))
    return cache[mark]


def _with_column(rows: DataFrame, source: str, field: T.StructField, ranks: str,
                 compute: Callable[[ByteCodec, pa.Array], list]) -> DataFrame:
    """``rows`` with one column computed from ``source`` with a codec; a column of that name is replaced."""
    with open(ranks, "rb") as file:
        content = file.read()
    schema = T.StructType([f for f in rows.schema.fields if f.name != field.name] + [field])
    is_text = isinstance(rows.schema[source].dataType, T.StringType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content)
        for batch in batches:
            for part in slices(batch, source) if is_text else [batch]:
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                columns[field.name] = compute(own, part.column(source))
                yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text; null and empty texts have none.

    Repeated rows and rows with missing ids are encoded like any other. ``ranks`` is the path of a tiktoken rank file,
    read by the driver and sent with the tasks.
    """
    return _with_column(docs, text, T.StructField(ids, T.ArrayType(T.LongType())), ranks, lambda own, column: pa.array(
        [own.encode(t or "") for t in column.to_pylist()], pa.list_(pa.int64())))


def decode(tokens: DataFrame, ranks: str, ids: str = "ids", content: str = "content") -> DataFrame:
    """``tokens`` with the bytes that each list of ids stands for. A null list gives null; unknown ids are an error."""
    return _with_column(tokens, ids, T.StructField(content, T.BinaryType()), ranks, lambda own, column: pa.array(
        [None if x is None else own.decode(x) for x in column.to_pylist()], pa.binary()))


def round_trips(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Checksums that show an exact encoding and decoding of every document, without keeping the ids.

    ``ids_sha256`` is of the ids as little-endian unsigned 32-bit integers and ``decoded_sha256`` of the decoded bytes.
    One row for each row of ``docs``; null and empty texts have no tokens.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    def compute(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        own, out = codec(content), []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            ids = own.encode(data[a:b].tobytes().decode())
            out.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                        hashlib.sha256(own.decode(ids.tolist())).hexdigest()))
        return [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.string()),
                                                               strict=True)]

    return map_texts(docs, key, text, [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()),
                                       ("decoded_sha256", T.StringType())], compute)
