"""Ordered buckets of about equal size over the values of a number column."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COARSE = 128


def value_buckets(df: DataFrame, column: str, buckets: int) -> Column:
    """A bucket number that rises with ``column``; null has bucket -1.

    Up to 128 approximate quantiles cut the values first, so values that cluster don't crowd one bucket; each cut is
    then divided evenly. The bounds are literals: every use of the column sees the same buckets.
    """
    coarse = min(buckets, COARSE)
    value = F.col(column).cast("double")
    found = df.agg(F.percentile_approx(value, [i / coarse for i in range(1, coarse)] or [0.5], 10_000).alias("cuts"),
                   F.min(value).alias("low"), F.max(value).alias("high")).first()
    if found["low"] is None:
        return F.lit(-1)
    inner = sorted(set(found["cuts"])) if coarse > 1 else []
    inner = inner[bisect_left(inner, found["low"] + 1e-9):]
    bounds = [found["low"], *inner, found["high"] + 1.0]
    fine = -(-buckets // (len(bounds) - 1))

    def place(first: int, last: int) -> Column:
        if last - first == 1:
            low, width = bounds[first], bounds[last] - bounds[first]
            step = F.floor((value - F.lit(low)) / F.lit(width) * fine).cast("int")
            return F.lit(first * fine) + F.greatest(F.lit(0), F.least(step, F.lit(fine - 1)))
        middle = (first + last) // 2
        return F.when(value < F.lit(bounds[middle]), place(first, middle)).otherwise(place(middle, last))

    return F.when(value.isNull(), F.lit(-1)).otherwise(place(0, len(bounds) - 1))
