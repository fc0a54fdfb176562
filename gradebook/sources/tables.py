"""Reading the academic tables with their declared schemas.

Every reader passes the declared :data:`gradebook.schema.SCHEMAS` entry, so
Spark never infers or merges schemas from file footers and column pruning
reaches the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gradebook.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if the stored types differ from the declared ones.

    Only the Parquet footers are read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    With ``strict=True`` the stored column types are checked first and a
    mismatch raises instead of being cast or read as nulls.
    """
    path = table_path(root, name)
    if strict:
        check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """A bundle of the academic tables, read lazily on first use.

    Tables come either from a folder (``Tables.at``) or from DataFrames given
    directly (``Tables.of``); a table given neither way is empty with its
    declared schema, so jobs run on partial bundles in tests.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, root=self.root, frames=merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frame = self._frames.get(name)
        if frame is None:
            if self.root is not None:
                frame = read_table(self.spark, self.root, name)
            else:
                frame = self.spark.createDataFrame([], SCHEMAS[name])
            self._frames[name] = frame
        return frame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
