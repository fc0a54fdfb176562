"""Counts over whole texts from which quality rules and the quality classifier judge a document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gradebook.llm.texts import Hashes, count_bytes, map_texts, mix, windows, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_upper", "n_digits", "n_marks", "n_loud", "n_plain_words"]
FEATURES = ["log_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
            "words_a_line", "upper_share", "digit_share", "mark_share", "loud_share", "plain_share"]
REPEAT_WINDOW = 8


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_MARKS = _flags(".,;:?")
_LOUD = _flags("!")
_WORD_END = ~_flags("#*$%&|<>!@^~=+_\\/{}[]")


def count(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns of COUNTS for a slice of texts.

    n_repeat_words counts the words that lie in a window of eight words found at least twice in the text;
    n_dup_lines counts lines with a word that equal an earlier line.
    """
    rows = len(bounds) - 1
    hashes = Hashes(data)
    w = words(data, bounds, hashes=hashes)
    n_words = np.bincount(w.doc, minlength=rows)
    # A continuation byte belongs to the character before it.
    later = count_bytes((data & 0xC0) == 0x80, bounds)
    white = np.diff(bounds) - np.bincount(w.doc, (w.end - w.start), rows).astype(np.int64)
    word_chars = np.diff(bounds) - white - later

    salt = np.arange(rows, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at, code = windows(w, REPEAT_WINDOW)
    covered = np.zeros(len(w.code) + 1, np.int64)
    if len(at):
        code = code ^ mix(salt[w.doc[at]])
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        np.add.at(covered, at[again], 1)
        np.add.at(covered, at[again] + REPEAT_WINDOW, -1)
    repeated = np.bincount(w.doc[np.cumsum(covered[:-1]) > 0], minlength=rows)

    ends = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], ends + 1]))
    end = np.sort(np.concatenate([bounds[1:], ends]))
    line_doc = np.sort(np.concatenate([np.arange(rows), np.searchsorted(bounds, ends, "right") - 1]))
    spoken = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    lines = np.bincount(line_doc[spoken], minlength=rows)
    _, first = np.unique(hashes.of(start[spoken], end[spoken]) ^ mix(salt[line_doc[spoken]]), return_index=True)
    different = np.bincount(line_doc[spoken][first], minlength=rows)
    _, first = np.unique(w.code ^ mix(salt[w.doc]), return_index=True)
    plain = _WORD_END[data[w.end - 1]] & _WORD_END[data[w.start]] if len(w.end) else np.zeros(0, bool)
    return [n_words, word_chars, count_bytes(_SYMBOLS[data], bounds), lines - different, repeated,
            np.bincount(w.doc[first], minlength=rows), lines, *(count_bytes(x[data], bounds)
                                                               for x in (_UPPER, _DIGITS, _MARKS, _LOUD)),
            np.bincount(w.doc[plain], minlength=rows)]


def features(counts: list[np.ndarray]) -> np.ndarray:
    """One row of FEATURES per text: shares and lengths that don't grow with the text, but for its logarithm."""
    c = dict(zip(COUNTS, (np.asarray(x, np.float64) for x in counts), strict=True))
    of_words, of_chars, of_lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / of_words, c["n_symbols"] / of_chars, c["n_dup_lines"] / of_lines,
        c["n_repeat_words"] / of_words, c["n_distinct_words"] / of_words,
        np.log1p(c["n_words"] / of_lines), c["n_upper"] / of_chars, c["n_digits"] / of_chars,
        c["n_marks"] / of_words, c["n_loud"] / of_words, c["n_plain_words"] / of_words])


def document_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and COUNTS for every row; a null or empty text counts 0 everywhere."""
    return map_texts(docs, key, text, [(name, T.LongType()) for name in COUNTS], count)
