"""Quality classifier: kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features turn a Gaussian kernel into a fixed number of cosines. Each partition of the labelled rows
adds its own normal equations, so what is fitted has the same size for any corpus, and no labelled row leaves its
task. Isotonic calibration over fixed score bins makes the result a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm import statistics as stats
from gradebook.llm.texts import keep_texts

COSINES = 128
BINS = 400


@dataclass(frozen=True)
class Classifier:
    """Fourier directions on scaled features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    share: np.ndarray

    def cosines(self, counts: list[np.ndarray]) -> np.ndarray:
        x = (stats.features(counts) - self.mean) / self.scale
        waves = np.sqrt(2 / len(self.shift)) * np.cos(np.clip(x, -8, 8) @ self.turn + self.shift)
        return np.column_stack([waves, np.ones(len(x))])

    def score(self, counts: list[np.ndarray]) -> np.ndarray:
        """Probability of the good label, 0 to 1."""
        return np.interp(self.cosines(counts) @ self.weights, self.known, self.share)


def isotonic(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising curve closest to the bin means total / count: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for t, n in zip(total, count, strict=True):
        pools.append([t, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t2, n2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + t2, pools[-1][1] + n2, pools[-1][2] + k2]
    return np.concatenate([np.full(int(k), t / n) for t, n, k in pools]) if pools else np.zeros(0)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(c).to_numpy() for c in stats.COUNTS]


def _summed(training: DataFrame, width: int, rows_of) -> np.ndarray:
    """Sum over all partitions of a matrix that each builds from its own rows."""
    def part(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = rows_of(batch)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "sums"])

    def add(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": own["line"][:1], "sums": [np.sum(np.stack(own["sums"]), axis=0)]})

    kind = "line long, sums array<double>"
    found = training.mapInArrow(part, kind).groupBy("line").applyInPandas(add, kind).collect()
    out = np.zeros((width + 2, width))
    for row in found:
        out[row["line"], :len(row["sums"])] = row["sums"]
    return out


def fit(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", cosines: int = COSINES,
        ridge: float = 1e-3, seed: int = 7) -> Classifier:
    """The classifier for all labelled rows of ``counts``.

    Rows without a label don't count. With no labelled row every score is 0.5; with one label only, its share.
    """
    kept = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    training = counts.select(key, *stats.COUNTS).join(kept, key).drop(key)
    size = len(stats.FEATURES)

    def moments(batch):
        x = stats.features(_columns(batch))
        return np.stack([np.full(size, float(len(x))), x.sum(0), (x * x).sum(0)])

    n, one, two = _summed(training, size, moments)[:3]
    n = np.maximum(n, 1)
    mean = one / n
    random = np.random.RandomState(seed)
    blank = Classifier(mean, np.sqrt(np.maximum(two / n - mean ** 2, 0)) + 1e-3,
                       random.normal(0, size ** -0.5, (size, cosines)), random.uniform(0, 2 * np.pi, cosines),
                       np.zeros(cosines + 1), np.zeros(1), np.full(1, 0.5))

    def equations(batch):
        z, y = blank.cosines(_columns(batch)), batch.column("_label").to_numpy()
        return np.vstack([z.T @ z, z.T @ y, np.full(z.shape[1], float(len(y)))])

    sums = _summed(training, cosines + 1, equations)
    if not sums[-1, 0]:
        return blank
    weights = np.linalg.solve(sums[:-2] + ridge * sums[-1, 0] * np.eye(cosines + 1), sums[-2])

    def binned(batch):
        raw = blank.cosines(_columns(batch)) @ weights
        place = np.clip(((raw + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)
        return np.stack([np.bincount(place, batch.column("_label").to_numpy(), BINS),
                         np.bincount(place, minlength=BINS).astype(float)])

    total, count = _summed(training, BINS, binned)[:2]
    used = count > 0
    return Classifier(blank.mean, blank.scale, blank.turn, blank.shift, weights,
                      ((np.arange(BINS) + 0.5) * 2 / BINS - 0.5)[used], isotonic(total[used], count[used]))


def held_out(key: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row belongs to the fold that is kept from training, by a checksum of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def score(counts: DataFrame, model: Classifier, key: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` for every row of counts; empty texts are scored too."""
    schema = T.StructType([counts.schema[key], T.StructField("score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(model.score(_columns(batch)))], schema.names)

    scored = counts.select(key, *stats.COUNTS).mapInArrow(run, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: Classifier, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score reaches the threshold."""
    return keep_texts(docs, text, lambda data, bounds: model.score(stats.count(data, bounds)) >= threshold)
