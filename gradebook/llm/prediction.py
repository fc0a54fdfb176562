"""Language-model scores of documents by prediction by partial matching (PPM).

The model counts which byte follows each context of up to four bytes in all training texts. A byte is predicted from
the longest known context; if it never followed there, the model pays for an escape and asks the next shorter context,
leaving out the bytes that the longer one knew (symbol exclusion). Escapes are estimated from the number of different
followers. No context is left out: the trie is cut into parts by the last two bytes of the context, and each part
scores the different runs of five bytes that belong to it. A document's score is the sum over its runs.

Beside it, a smoothed count of whole words gives a plain score to compare with. Both cover every run and word: up to
``MAX_SENT`` of the most frequent ones are sent to the tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.llm.texts import slices, stage, utf8, words

ORDER = 4
MAX_SENT = 1 << 19
_MERGE_ROWS = 1 << 20
_BEFORE, _END = 0xFE, 0xFF  # Bytes that no UTF-8 text has.
_U = np.uint64


class Lookup:
    """Positions of 64-bit keys in an array, by open addressing; at most a quarter of the slots are used."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(4 * len(keys) - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, _U)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        place = self._home(keys)
        while len(left):
            free = self.rows[place] < 0
            self.rows[place[free]] = left[free]
            self.keys[place[free]] = keys[left[free]]
            lost = self.rows[place] != left
            left, place = left[lost], (place[lost] + 1) & ((1 << self.bits) - 1)
        # A slot taken by several keys at once holds the last row and the last key alike.

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _U(0x9E3779B97F4A7C15)) >> _U(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        place = self._home(keys)
        found = self.rows[place]
        left = np.flatnonzero((found >= 0) & (self.keys[place] != keys))
        while len(left):
            place[left] = (place[left] + 1) & ((1 << self.bits) - 1)
            found[left] = self.rows[place[left]]
            left = left[(found[left] >= 0) & (self.keys[place[left]] != keys[left])]
        return found


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of text, that symbol with the four before it as one number; and where each text begins."""
    rows = len(bounds) - 1
    width = ORDER + 1
    symbols = np.full(len(data) + width * rows, _BEFORE, np.uint8)
    doc = np.repeat(np.arange(rows), np.diff(bounds))
    symbols[np.arange(len(data)) + width * doc + ORDER] = data
    symbols[bounds[1:] + width * np.arange(1, rows + 1) - 1] = _END
    gram = symbols[ORDER:].astype(_U)
    for back in range(1, width):
        gram |= symbols[ORDER - back:len(symbols) - back].astype(_U) << _U(8 * back)
    own = np.ones(len(gram), bool)
    for gap in range(ORDER):
        own[(bounds[1:-1] + width * np.arange(1, rows) + gap - ORDER)] = False
    return gram[own], bounds[:-1] + np.arange(rows)


def _node(gram: np.ndarray, order: int) -> np.ndarray:
    """The key of the last ``order`` context bytes and the symbol."""
    return (gram & _U((1 << 8 * (order + 1)) - 1)) | _U((order + 1) << 48)


@dataclass
class Trie:
    """Nodes with the logarithms needed at each: ``first`` if its context is asked first, ``later`` after an
    escape from the longer context; ``escape`` by context likewise. Base-10 logarithms."""

    nodes: Lookup
    first: np.ndarray
    weight: np.ndarray
    contexts: Lookup
    first_escape: np.ndarray
    later_escape: np.ndarray
    later_total: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of the probability of every text, its end included."""
        gram, begins = _grams(data, bounds)
        return np.add.reduceat(self.steps(gram), begins) if len(begins) else np.zeros(0)

    def steps(self, gram: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of the probability of the last symbol of each run after the others."""
        out = np.zeros(len(gram))
        left = np.arange(len(gram))
        above = np.full(len(gram), -1)  # The longer context that each open position escaped from.
        for order in range(ORDER, -1, -1):
            row = self.nodes.find(_node(gram[left], order))
            hit = row >= 0
            fresh = above < 0
            out[left[hit]] += np.where(fresh[hit], self.first[row[hit]],
                                       self.weight[row[hit]] - self.later_total[above[hit]])
            left, above, fresh = left[~hit], above[~hit], fresh[~hit]
            context = self.contexts.find(_context(gram[left], order))
            known = context >= 0
            out[left[known]] += np.where(fresh[known], self.first_escape[context[known]],
                                         self.later_escape[above[known]])
            above = np.where(known, context, above)
        out[left] -= np.where(above >= 0, self.later_total[above], np.log10(256)) if len(self.later_total) else np.log10(256)
        return out


def _context(gram: np.ndarray, order: int) -> np.ndarray:
    return ((gram >> _U(8)) & _U((1 << 8 * order) - 1)) | _U((order + 1) << 48)


def build_trie(gram: np.ndarray, order: np.ndarray, count: np.ndarray) -> Trie:
    """The trie of the given nodes. With each node, its context's other kept followers and its suffix must be given."""
    key = (gram & ((_U(1) << (8 * (order + 1)).astype(_U)) - _U(1))) | ((order + 1).astype(_U) << _U(48))
    own = ((key >> _U(8)) & ((_U(1) << (8 * order).astype(_U)) - _U(1))) | ((order + 1).astype(_U) << _U(48))
    contexts, place = np.unique(own, return_inverse=True)
    total = np.bincount(place, count, len(contexts))
    kinds = np.bincount(place, minlength=len(contexts)).astype(float)
    nodes, found = Lookup(key), Lookup(contexts)
    level = (contexts >> _U(48)).astype(np.int64) - 1
    shorter = np.maximum(level - 1, 0)
    suffix = found.find((contexts & ((_U(1) << (8 * shorter).astype(_U)) - _U(1))) | ((shorter + 1).astype(_U) << _U(48)))
    low = np.maximum(order - 1, 0)
    same = nodes.find((gram & ((_U(1) << (8 * (low + 1)).astype(_U)) - _U(1))) | ((low + 1).astype(_U) << _U(48)))
    # What the shorter context knows beyond the followers of the longer one.
    seen = np.bincount(place, np.where(same >= 0, count[same], 0), len(contexts))
    rest = np.where(level > 0, total[suffix] - seen, 0)
    others = np.where(level > 0, kinds[suffix] - kinds, 256 - kinds)
    with np.errstate(divide="ignore"):
        later_total = np.log10(np.maximum(rest + others, 1))
        later_escape = np.where(others > 0, np.log10(np.maximum(others, 1)) - later_total, 0)
    return Trie(nodes, np.log10(count) - np.log10(total + kinds)[place], np.log10(count), found,
                np.log10(kinds) - np.log10(total + kinds), later_escape, later_total)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return key, np.bincount(place, np.concatenate([n for _, n in parts]), len(key)).astype(np.int64)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``kind`` 0, by hash) and each run of five bytes (``kind`` 1) occurs in column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list] = [[], []]

        def rows(kind: int) -> pa.RecordBatch:
            key, n = parts[kind][0]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)),
                                               pa.array(n)], ["kind", "code", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = utf8(part.column("text"))
                for kind, codes in enumerate((words(data, bounds, fold_case=True).code, _grams(data, bounds)[0])):
                    parts[kind].append(np.unique(codes, return_counts=True))
                    if sum(len(k) for k, _ in parts[kind][1:]) > _MERGE_ROWS:
                        parts[kind] = [_merged(parts[kind])]
                        if len(parts[kind][0][0]) > 2 * _MERGE_ROWS:
                            yield rows(kind)
                            parts[kind] = []
        for kind in (0, 1):
            if parts[kind]:
                parts[kind] = [_merged(parts[kind])]
                yield rows(kind)

    found = texts.select("text").mapInArrow(run, "kind int, code long, n long")
    return found.groupBy("kind", "code").agg(F.sum("n").alias("n"))


def run_scores(runs: DataFrame) -> DataFrame:
    """``runs`` (``code`` and its count ``n`` in training texts, 0 if it is only asked for) with ``score``.

    That is the base-10 logarithm of the probability of the last of its five bytes after the others. All runs that
    share the two bytes before the last meet in one task, with every longer context they have. The shorter contexts are
    sent to all tasks: there are at most 65,536 of their nodes.
    """
    pair = F.col("code").bitwiseAND(F.lit(0xFFFF))
    short = runs.where("n > 0").groupBy(pair.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    pairs, often = short["gram"].to_numpy().astype(_U), short["n"].to_numpy()

    def nodes(code: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gram, place = np.unique(code & _U((1 << 8 * (order + 1)) - 1), return_inverse=True)
        return gram, np.full(len(gram), order), np.bincount(place, n, len(gram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(b.column("code").to_numpy().view(_U), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if own:
            code, n = map(np.concatenate, zip(*own, strict=True))
            known = n > 0
            parts = [nodes(pairs, often, order) for order in (0, 1)]
            parts += [nodes(code[known], n[known], order) for order in range(2, ORDER + 1)]
            trie = build_trie(*map(np.concatenate, zip(*parts, strict=True)))
            for at in range(0, len(code), _MERGE_ROWS):
                part = slice(at, at + _MERGE_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(code[part].view(np.int64)), pa.array(n[part]),
                                                  pa.array(trie.steps(code[part]))], ["code", "n", "score"])

    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (runs.select("code", "n").repartition(tasks, F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF)))
            .mapInArrow(run, "code long, n long, score double"))


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    most: int = MAX_SENT) -> DataFrame:
    """PPM and word-count scores of every document, learned from the rows where ``training`` is true.

    Words are case folded in ASCII, and each text has one end token. Returns the key, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` and ``score``, both base-10 logarithms of a
    probability. Null texts are empty: they have the end token only. Without training texts every byte and token
    is equally likely. Keys may be missing or repeated: every row has its own result. ``most`` bounds the words and the runs of bytes sent to every task; it
    doesn't change a result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("_training"))
    learned = rows.where("_training")
    counts = stage(corpus_counts(learned), "corpus-counts")
    ends = learned.count()
    of_words = counts.where("kind = 0")
    tokens, kinds = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    asked = corpus_counts(rows.where("not _training")).where("kind = 1").select("code", F.lit(0).cast("long").alias("n"))
    runs = stage(run_scores(stage(counts.where("kind = 1").select("code", "n").union(asked)
                                  .groupBy("code").agg(F.sum("n").alias("n")), "byte-runs")), "run-scores")
    common = of_words.orderBy(F.desc("n"), "code").limit(most).select("code", "n").toArrow()
    frequent = runs.orderBy(F.desc("n"), "code").limit(most).select("code", "score").toArrow()
    sent = spark.sparkContext.broadcast((
        Lookup(frequent["code"].to_numpy().view(_U)), frequent["score"].to_numpy(),
        Lookup(common["code"].to_numpy().view(_U)), common["n"].to_numpy().astype(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_lookup, run_score, lookup, often = sent.value
        often, run_score = np.append(often, 0), np.append(run_score, 0)
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = utf8(part.column("text"))
                w = words(data, bounds, fold_case=True)
                row = lookup.find(w.code)
                hit = row >= 0
                size = len(bounds) - 1
                rare = w.code[~hit]
                offsets = np.searchsorted(w.doc[~hit], np.arange(size + 1)).astype(np.int32)
                gram, begins = _grams(data, bounds)
                place = run_lookup.find(gram)
                other = np.flatnonzero(place < 0)
                run_offsets = np.searchsorted(other, np.append(begins, len(gram))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("key"), pa.array(np.bincount(w.doc, minlength=size) + 1),
                    pa.array(np.bincount(w.doc[hit], minlength=size) + int(ends > 0)),
                    pa.array(np.bincount(w.doc[hit], np.log10(often[row[hit]] + 0.1), size) + np.log10(ends + 0.1)),
                    pa.array(np.add.reduceat(run_score[place], begins)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(run_offsets), pa.array(gram[other].view(np.int64)))],
                    ["row", "key", "n_tokens", "n_known", "logs", "score", "rare", "rare_runs"])

    kind = docs.schema[key].dataType.simpleString()
    # Rows are numbered as they are stored, so that rare words find their way back to them.
    scored = stage(rows.select(F.monotonically_increasing_id().alias("row"), "key", "text").mapInArrow(
        run, f"row long, key {kind}, n_tokens long, n_known long, logs double, score double, rare array<long>, rare_runs array<long>"),
                   "scores")
    rare = scored.select("row", F.explode("rare").alias("code"))
    other = rare.join(of_words.select("code", "n"), "code", "left").groupBy("row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("_logs"))
    other_runs = (scored.select("row", F.explode("rare_runs").alias("code")).join(runs.select("code", "score"), "code")
                  .groupBy("row").agg(F.sum("score").alias("_score")))
    whole = scored.drop("rare", "rare_runs").join(other, "row", "left").join(other_runs, "row", "left")
    return whole.select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) -
         F.col("n_tokens") * F.lit(float(np.log10(tokens + 0.1 * (kinds + 1))))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"))
