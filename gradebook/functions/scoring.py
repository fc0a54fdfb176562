"""Grading policies.

Three rule sets turn midterm and final marks into a score and a status:

* ``basic``: score ``0.4*midterm + 0.6*final``; ``Gecti`` at 50 or more,
  otherwise ``Kaldi`` (a null score fails).
* ``exam``: the same score; ``Kaldi!`` when the final is below 40 or the score
  below 50, otherwise ``Gecti!`` (a null score passes unless the final is low).
* ``coursework``: ``0.3*midterm + 0.5*final + H + Q/2*0.2`` with H and Q the
  student's mean homework and quiz marks (0 when absent), so the score can
  reach 190; the status only looks at ``0.3*midterm + 0.5*final + 10``.
  ``normalized=True`` gives homework and quiz the shared weight 0.2 instead.

The weighted score is exact: it is carried as an integer count of tenths.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels written by the grading rules.
PASS, FAIL = "Gecti", "Kaldi"
EXAM_PASS, EXAM_FAIL = "Gecti!", "Kaldi!"
# Labels of the name-level pass/fail report.
REPORT_PASS, REPORT_FAIL = "Geçti", "Kaldı"
# Labels of the enrollment transcript.
TRANSCRIPT_PASS, TRANSCRIPT_FAIL, TRANSCRIPT_PENDING = "GECTI", "KALDI", "NOT GIRILMEDI"

PASS_MARK = 50
EXAM_FINAL_MIN = 40


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def score_tenths(midterm="midterm", final="final") -> Column:
    """``0.4*midterm + 0.6*final`` in tenths of a point, as a bigint; null if a mark is null."""
    return _c(midterm).cast("long") * 4 + _c(final).cast("long") * 6


def tenths_to_score(tenths: Column) -> Column:
    """Tenths of a point as ``decimal(4,1)``."""
    return (tenths.cast("decimal(20,0)") / F.lit(Decimal(10))).try_cast("decimal(4,1)")


def weighted_score(midterm="midterm", final="final") -> Column:
    """The exact weighted score ``0.4*midterm + 0.6*final`` as ``decimal(4,1)``."""
    return tenths_to_score(score_tenths(midterm, final))


def basic_status(tenths: Column, pass_label: str = PASS, fail_label: str = FAIL) -> Column:
    return F.when(tenths >= PASS_MARK * 10, F.lit(pass_label)).otherwise(F.lit(fail_label))


def exam_status(tenths: Column, final="final", pass_label: str = EXAM_PASS,
                fail_label: str = EXAM_FAIL) -> Column:
    fails = (_c(final).isNotNull() & (_c(final) < EXAM_FINAL_MIN)) | (
        tenths.isNotNull() & (tenths < PASS_MARK * 10))
    return F.when(fails, F.lit(fail_label)).otherwise(F.lit(pass_label))


def coursework_base(midterm="midterm", final="final") -> Column:
    """``0.3*midterm + 0.5*final`` exactly, as a decimal."""
    tenths = _c(midterm).cast("long") * 3 + _c(final).cast("long") * 5
    return tenths.cast("decimal(20,0)") / F.lit(Decimal(10))


def coursework_score(homework_mean: Column, quiz_mean: Column, midterm="midterm", final="final",
                     normalized: bool = False) -> Column:
    """Coursework score as a double; means are 0 when null."""
    h = F.coalesce(homework_mean.cast("double"), F.lit(0.0))
    q = F.coalesce(quiz_mean.cast("double"), F.lit(0.0))
    base = coursework_base(midterm, final).cast("double")
    if normalized:
        return base + (F.lit(0.2) * (h + q)) / 2
    return base + h + (q / 2) * F.lit(0.2)


def coursework_status(score: Column, midterm="midterm", final="final", normalized: bool = False,
                      pass_label: str = PASS, fail_label: str = FAIL) -> Column:
    if normalized:
        passed = score >= PASS_MARK
    else:
        passed = (_c(midterm).cast("long") * 3 + _c(final).cast("long") * 5 + 100) >= PASS_MARK * 10
    return F.when(passed, F.lit(pass_label)).otherwise(F.lit(fail_label))


def marks_in_range(midterm="midterm", final="final") -> Column:
    """True when each mark is null or within 0-100."""
    m, f = _c(midterm), _c(final)
    return (m.isNull() | m.between(0, 100)) & (f.isNull() | f.between(0, 100))
