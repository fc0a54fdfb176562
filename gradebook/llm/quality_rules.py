"""Quality rules: gradient-boosted trees over document statistics.

The trees are grown on histograms of a bounded number of labelled rows and kept as flat numpy node arrays, so a
slice of documents is scored level by level without a loop over rows. Features named in ``MONOTONE`` can only
lower (-1) or raise (+1) the score as they grow: more repetition or more symbols never helps a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm import statistics as stats
from gradebook.llm.texts import keep_texts, map_texts

MAX_TRAINING_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MONOTONE = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "loud_share": -1, "plain_share": 1}


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node 2i+1 and 2i+2 follow node i. A row goes right above the cut."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is good."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 40, depth: int = 3, bins: int = 64,
         rate: float = 0.2, ridge: float = 5.0) -> Trees:
    """Boosted trees for the labels. ``direction`` holds -1, 0 or 1 for each feature.

    Monotonic splits keep the child means in order, and each child inherits the midpoint as a bound on all
    values below it. With no rows or one label only, the score is that label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    place = [np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=False)]
    out = (np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(x), base)
    for t in range(trees if len(np.unique(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        rows, limits = {0: np.arange(len(x))}, {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            own, (low, high) = rows.get(node, np.zeros(0, np.int64)), limits.get(node, (0.0, 0.0))
            mean = lambda g, h: np.clip(g / (h + ridge), low, high)
            if node >= inner:
                out[2][t, node - inner] = rate * mean(slope[own].sum(), bend[own].sum())
                total[own] += out[2][t, node - inner]
                continue
            best = (1e-9, 0, np.inf, 0.0)
            for f, (c, b) in enumerate(zip(cuts, place, strict=True)):
                g = np.cumsum(np.bincount(b[own], slope[own], len(c) + 1))
                h = np.cumsum(np.bincount(b[own], bend[own], len(c) + 1))
                left, right = mean(g[:-1], h[:-1]), mean(g[-1] - g[:-1], h[-1] - h[:-1])
                gain = (lambda v, gg, hh: v * gg - (hh + ridge) * v * v / 2)
                won = gain(left, g[:-1], h[:-1]) + gain(right, g[-1] - g[:-1], h[-1] - h[:-1]) - gain(
                    mean(g[-1], h[-1]), g[-1], h[-1])
                won[(right - left) * direction[f] < 0] = -np.inf
                if len(won) and won.max() > best[0]:
                    k = int(won.argmax())
                    best = (won[k], f, c[k], (left[k] + right[k]) / 2)
            _, f, cut, middle = best
            out[0][t, node], out[1][t, node] = f, cut
            above = x[own, f] > cut
            rows[2 * node + 1], rows[2 * node + 2] = own[~above], own[above]
            side = direction[f] if cut < np.inf else 0
            limits[2 * node + 1] = (low, middle) if side > 0 else (middle, high) if side < 0 else (low, high)
            limits[2 * node + 2] = (middle, high) if side > 0 else (low, middle) if side < 0 else (low, high)
    return Trees(*out, base)


def first_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows first by a hash of the key, or all if there are fewer.

    Hashes are spread evenly, so all but a little more than ``most`` rows are left out before any are sorted: what
    the tasks hand over stays the same however many there are. Many rows of one key may leave fewer than ``most``.
    """
    turn = F.xxhash64(F.col(key))
    share = (most + 10 * most ** 0.5 + 100) / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(turn < int((share - 0.5) * 2 ** 64))
    return rows.orderBy(turn, *(c for c in rows.columns if c != key)).limit(most)


def fit(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        most: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees from at most ``most`` labelled rows, those first by a hash of the key; rows without a label don't count."""
    wanted = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    sample = first_by_hash(counts.select(key, *stats.COUNTS).join(wanted, key), key, most).toPandas()
    x = stats.features([sample[c].to_numpy() for c in stats.COUNTS])
    return grow(x, sample["_label"].to_numpy(np.float64), np.array([MONOTONE.get(f, 0) for f in stats.FEATURES]))


def verdicts(counts: list[np.ndarray], model: Trees, threshold: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the fixed rules, and which pass both those and the trees."""
    n_words, repeated = counts[0], counts[4]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    return failed, ~failed & (model.score(stats.features(counts)) >= threshold)


def judge(docs: DataFrame, model: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every document. Null and empty texts have no words and fail."""
    def compute(data, bounds):
        counts = stats.count(data, bounds)
        return [*counts, *verdicts(counts, model)]

    return map_texts(docs, key, text, [*((c, T.LongType()) for c in stats.COUNTS), ("base_failed", T.BooleanType()),
                                       ("kept", T.BooleanType())], compute)


def judge_counts(counts: DataFrame, model: Trees) -> DataFrame:
    """Like ``judge``, from stored counts."""
    schema = T.StructType([*counts.schema.fields, T.StructField("base_failed", T.BooleanType()),
                           T.StructField("kept", T.BooleanType())])

    def run(batches):
        for batch in batches:
            got = verdicts([batch.column(c).to_numpy() for c in stats.COUNTS], model)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, got)], schema.names)

    return counts.mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: Trees, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that pass the rules and the trees."""
    return keep_texts(docs, text, lambda data, bounds: verdicts(stats.count(data, bounds), model)[1])
