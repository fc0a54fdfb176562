"""Dense, order-preserving id assignment without a single-task window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
alone leaves gaps. Here rows are cut into ordered buckets by the value of the
leading order column (ranges of about equal row counts, from its quantiles),
numbered with ``row_number`` inside each bucket, and shifted by the row counts
of the earlier buckets. Bucketing depends only on the values, so the counting
pass and the numbering pass always agree, however often either is recomputed.
The offsets table has one row per bucket, so broadcasting it is bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.operators.ranges import value_buckets


def assign_dense_ids(df: DataFrame, order_by: list[str], id_col: str, start: Column | int = 0,
                     buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... following ``order_by`` ascending
    (nulls first).

    ``order_by`` should identify a row, so reruns give the same numbering.
    ``buckets`` defaults to four per shuffle partition.
    """
    spark = df.sparkSession
    nb = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = start if isinstance(start, Column) else F.lit(start)
    tagged = df.withColumn("_bucket", value_buckets(df, order_by[0], nb))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = tagged.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, base + F.col("_offset") + F.col("_pos"))
            .drop("_bucket", "_pos", "_offset"))


def max_id(df: DataFrame, id_col: str) -> Column:
    """The largest ``id_col`` as a lazy scalar subquery, 0 for an empty table."""
    return df.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
