"""Token counts by section: every document is encoded once and its tokens are attributed to the sections they lie in.

The bytes of the tokens add up to the text, so each token has a byte span. Spans are joined to the sections by binary
search. A token that crosses a boundary belongs to the section of its first byte, or of its last, as asked.
"""

from __future__ import annotations

import hashlib
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gradebook.llm.byte_pairs import ByteCodec, read_ranks
from gradebook.llm.texts import map_texts


class Tokenizer:
    """A byte-pair encoding from a rank file, with the length of every token in bytes."""

    def __init__(self, ranks: bytes):
        pairs = read_ranks(ranks)
        self.codec = ByteCodec(pairs)
        self.size = np.zeros(max(pairs.values()) + 1, np.int64)
        self.size[list(pairs.values())] = [len(token) for token in pairs]

    def ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in bytes."""
        return np.cumsum(self.size[self.codec.encode(text)])


def _tokenizer(ranks: bytes, cache: dict[bytes, Tokenizer] = {}) -> Tokenizer:
    mark = hashlib.sha256(ranks).digest()
    if mark not in cache:
        cache[mark] = Tokenizer(ranks)
    return cache[mark]


def attribute(ends: np.ndarray, cuts: np.ndarray, crossing: Literal["first", "last"] = "first") -> np.ndarray:
    """Tokens of each section. ``ends`` are the ends of the tokens and ``cuts`` the ends of the sections, in bytes."""
    starts = np.concatenate([[0], ends[:-1]])
    place = np.searchsorted(cuts, starts if crossing == "first" else ends - 1, "right")
    return np.bincount(np.minimum(place, len(cuts) - 1), minlength=len(cuts))


def section_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                   crossing: Literal["first", "last"] = "first") -> DataFrame:
    """``n_tokens``, ``section_tokens`` (one count for each line) and ``n_crossing`` for every document.

    A section is a line with its line end, so the counts of a document add up to ``n_tokens``. ``n_crossing`` counts
    the tokens that span a boundary. Null and empty texts have one section without tokens. ``ranks`` is the path of
    a tiktoken rank file, read by the driver and sent with the tasks.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    def compute(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        tokenizer, total, crossed, parts = _tokenizer(content), [], [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = data[a:b]
            cuts = np.flatnonzero(own == 10) + 1
            cuts = cuts if len(cuts) and cuts[-1] == len(own) else np.append(cuts, len(own))
            ends = tokenizer.ends(own.tobytes().decode())
            total.append(len(ends))
            crossed.append(len(cuts) - len(np.intersect1d(cuts, ends, assume_unique=True)) if len(ends) else 0)
            parts.append(attribute(ends, cuts, crossing) if len(ends) else np.zeros(len(cuts), np.int64))
        return [pa.array(total, pa.int64()), pa.array(parts, pa.list_(pa.int64())), pa.array(crossed, pa.int64())]

    return map_texts(docs, key, text, [("n_tokens", T.LongType()), ("section_tokens", T.ArrayType(T.LongType())),
                                       ("n_crossing", T.LongType())], compute)
