"""Forecast of final exam marks from what is known before the exam.

A linear regression on the midterm, the student's homework and quiz means and the attendance in the course. Every value is
a whole number (marks and means in tenths, attendance in thousandths), so the sums behind the regression are exact and the
same data always give the same forecast, however they are partitioned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions.scoring import PASS_MARK
from gradebook.operators.keys import PAIR
from gradebook.plans.grading import with_coursework_means
from gradebook.session import materialize
from gradebook.sources.tables import Tables

SIGNALS = ["midterm", "homework", "quizzes", "attendance"]
# A missing signal counts as 0 and sets a column of its own, which takes the place of its usual value.
FEATURES = [*SIGNALS, "no_homework", "no_quizzes", "no_attendance", "one"]
HELD_OUT = 5


def exam_signals(ds: Tables) -> DataFrame:
    """Grades that have a midterm, with the features of the forecast."""
    shares = ds.attendance.where("sessions_total > 0").groupBy(*PAIR).agg(
        F.max(F.least(F.floor(F.col("sessions_attended") * 1000 / F.col("sessions_total")), F.lit(1000))).alias("attendance"))
    graded = ds.grades.where(F.col("midterm").isNotNull()).select("grade_id", *PAIR, "midterm", "final")
    rows = with_coursework_means(graded, ds).join(shares, PAIR, "left")
    known = {"midterm": F.col("midterm") * 10, "homework": F.round(F.col("homework_mean") * 10),
             "quizzes": F.round(F.col("quiz_mean") * 10), "attendance": F.col("attendance")}
    return rows.select("grade_id", *PAIR, F.col("midterm").alias("mark"), "final", F.lit(1).cast("long").alias("one"),
                       *(F.coalesce(value.cast("long"), F.lit(0)).alias(name) for name, value in known.items()),
                       *(known[name].isNull().cast("long").alias(f"no_{name}") for name in SIGNALS[1:]))


def fit_weights(rows: DataFrame) -> np.ndarray:
    """Weights of :data:`FEATURES` by least squares over ``rows``, which need a final mark. Without rows the midterm is
    the forecast."""
    columns = [*FEATURES, "final"]
    cells = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = rows.agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in cells)).first()
    if not sums["one*one"]:
        return np.array([0.1] + [0.0] * (len(FEATURES) - 1))
    matrix = np.zeros((len(columns), len(columns)))
    for a, b in cells:
        i, j = columns.index(a), columns.index(b)
        matrix[i, j] = matrix[j, i] = sums[f"{a}*{b}"]
    # Columns are brought to one scale first. The least-norm solution also covers signals that are always or never missing.
    scale = np.sqrt(np.maximum(np.diag(matrix)[:-1], 1))
    return np.linalg.lstsq(matrix[:-1, :-1] / np.outer(scale, scale), matrix[:-1, -1] / scale, rcond=1e-10)[0] / scale


def _held_out() -> Column:
    return F.pmod("grade_id", F.lit(HELD_OUT)) == 0


def final_mark_forecast(ds: Tables) -> DataFrame:
    """Forecast final marks of the held-out grades and of those still without a final.

    Every fifth grade id is held out: its final mark is never used, which leaves a fair check of the forecast's error.
    """
    rows = materialize(exam_signals(ds))
    weights = fit_weights(rows.where(~_held_out() & F.col("final").isNotNull()))
    guess = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))
    asked = rows.where(_held_out() | F.col("final").isNull()).withColumn(
        "predicted_final", F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), guess)), 6))
    return asked.select("grade_id", *PAIR, F.col("final").isNull().alias("pending"), "predicted_final",
                        (0.4 * F.col("mark") + 0.6 * F.col("predicted_final") < PASS_MARK).alias("at_risk"))
