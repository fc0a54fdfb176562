"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node it is linked to, for every node of ``links`` (columns ``a`` and ``b``).

    In each pass a node takes the smallest group among its neighbours, and then that group's own group, so long chains
    take few passes.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("group_id")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group_id").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("group_id").alias("before"), F.least("group_id", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("group_id").alias("further"))
        moved = materialize(moved.join(target, "next").select("node", "before", F.least("next", "further").alias("group_id")))
        labels = moved.drop("before")
        if moved.where("group_id <> before").isEmpty():
            return labels
