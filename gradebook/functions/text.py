"""Text formatting for audit values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column) -> Column:
    """A double printed with at most six significant digits, without trailing
    fractional zeros or a bare decimal point (``86.00000000000001`` → ``86``,
    ``63.4`` → ``63.4``). Null stays null."""
    raw = F.format_string("%.6g", value.cast("double"))
    stripped = F.regexp_replace(F.regexp_replace(raw, "0+$", ""), "\\.$", "")
    plain = F.when(raw.contains(".") & ~raw.contains("e"), stripped).otherwise(raw)
    return F.when(value.isNotNull(), plain)


def marks_text(midterm: Column, final: Column, score: Column) -> Column:
    """``Vize: <midterm>- Final: <final>- Ortalama: <score>``; null if any part is null."""
    return F.concat(
        F.lit("Vize: "), midterm.cast("string"),
        F.lit("- Final: "), final.cast("string"),
        F.lit("- Ortalama: "), number_text(score),
    )
