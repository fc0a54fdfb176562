"""Whether a folder exists, and whether a write to it was finished."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_written(spark: SparkSession, path: str) -> bool:
    """True once Spark has committed a write to ``path``; a folder that an interrupted write left behind is not written."""
    return path_exists(spark, f"{path}/_SUCCESS")
