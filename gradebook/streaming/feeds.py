"""Streaming readers and batch-keyed sinks shared by the feed jobs.

Every ``foreachBatch`` sink writes into ``batch_id=<n>`` partitions with
dynamic partition overwrite and reads earlier state only from partitions
``batch_id < n``. A retried batch therefore replaces its own output and never
sees it as prior state, which makes each batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.schema import SCHEMAS
from gradebook.sources.files import is_written

# Micro-batches up to this many rows are broadcast into lookups of the
# stored tables; larger batches are joined with a shuffle. At two 8-byte ids
# per key, the broadcast keys stay under about 8 MB before hashing.
BROADCAST_BATCH_ROWS = 500_000


def read_feed_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a feed's Parquet files from ``path`` (a folder or glob).

    The file source takes new files oldest first by modification time, so a
    feed must land its files in sequence order; rows keep their order within
    a file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def has_batches(spark: SparkSession, path: str) -> bool:
    """True once :func:`write_batch` has stored the columns of ``path``; a stop before that leaves an unreadable folder."""
    return is_written(spark, f"{path}/batch_id=-1")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing an earlier attempt.

    The first write also stores an empty partition -1 that holds the columns, so
    the folder can be read even while no batch has produced a row.
    """
    columns = f"{path}/batch_id=-1"
    if not has_batches(df.sparkSession, path):
        df.limit(0).write.mode("overwrite").parquet(columns)
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None if nothing was written."""
    if not has_batches(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every batch's rows, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def keys_in_batch(lookup: DataFrame, batch_keys: DataFrame, on: list[str], batch_rows: int) -> DataFrame:
    """The rows of a large lookup whose keys occur in the micro-batch.

    The batch's distinct keys are broadcast when the batch is small, so the
    lookup is filtered where it is scanned instead of being shuffled.
    """
    keys = batch_keys.select(*on).distinct()
    if batch_rows <= BROADCAST_BATCH_ROWS:
        keys = F.broadcast(keys)
    return lookup.join(keys, on, "left_semi")
