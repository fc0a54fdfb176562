"""Running totals over an ordered history, with long histories split over tasks.

A window over a key puts all its rows in one task. Here the order is cut into buckets: rows are combined within their
bucket first, and the few rows that sum up earlier buckets are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, key: str, order: list[Column], bucket: Column, highest: dict[str, str],
            count: str | None = None) -> DataFrame:
    """Add columns that look back over the rows of the same key up to and including the row itself.

    ``highest`` maps new columns to those whose maximum they hold (nulls are skipped), and ``count`` names a column for
    the number of rows. ``bucket`` must never fall along ``order``, and ``key`` must not be null.
    """
    tagged = df.withColumn("_bucket", bucket)
    own = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_rows"), *(
        F.max(source).alias(f"_top_{name}") for name, source in highest.items()))
    before = sums.select(key, "_bucket", F.sum("_rows").over(earlier).alias("_before"), *(
        F.max(f"_top_{name}").over(earlier).alias(f"_top_{name}") for name in highest))
    # Maxima stay in arrays: array_max skips nulls and compares rows of several columns, too.
    columns = {name: F.array_max(F.array(F.col(f"_top_{name}"), F.max(source).over(own))) for name, source in highest.items()}
    if count:
        columns[count] = F.coalesce("_before", F.lit(0)) + F.row_number().over(own)
    return (tagged.join(before, [key, "_bucket"]).withColumns(columns)
            .drop("_bucket", "_before", *(f"_top_{name}" for name in highest)))
