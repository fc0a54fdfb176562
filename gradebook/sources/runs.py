"""Tables that one run publishes together.

A run writes each of its tables into a folder of its own and adds a single record once all are there. Readers follow the
records only, so they see either all tables of a run or none. A run that was stopped is started again under the same id:
it works from the same earlier run as before, keeps the tables it had finished and writes the others anew.

Only one run may be under way at a time; a run refuses to publish if another was published since it began.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gradebook.sources.files import is_written, path_exists

RECORD = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("number", T.LongType()),
                       T.StructField("after", T.StringType())])


class RunStore:
    """The published runs under ``path``: ``published`` holds the records, ``runs/<id>`` the tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def published(self) -> list[str]:
        """Ids of the published runs, earliest first. There is one small record for each run."""
        folder = f"{self.path}/published"
        if not path_exists(self.spark, folder):
            return []
        rows = self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(folder).orderBy("number").collect()
        return [row["run_id"] for row in rows]

    def _folder(self, run_id: str, table: str) -> str:
        return f"{self.path}/runs/{run_id}/{table}"

    def _record(self, path: str, run_id: str, number: int, after: str | None) -> None:
        row = self.spark.createDataFrame([(run_id, number, after)], RECORD)
        row.coalesce(1).write.mode("overwrite").parquet(path)

    def begin(self, run_id: str) -> str | None:
        """Start or resume a run; returns the id of the run whose tables it works from, None for the first one."""
        begun = self._folder(run_id, "begun")
        if not is_written(self.spark, begun):
            runs = self.published()
            self._record(begun, run_id, len(runs), runs[-1] if runs else None)
        return self.spark.read.schema(RECORD).parquet(begun).first()["after"]

    def save(self, run_id: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The run's stored table, built and written only if an earlier attempt hasn't finished it."""
        path = self._folder(run_id, table)
        if not is_written(self.spark, path):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, run_id: str) -> None:
        """Make all tables of the run visible at once."""
        runs, after = self.published(), self.begin(run_id)
        if run_id in runs:
            return
        if after != (runs[-1] if runs else None):
            raise RuntimeError(f"run {run_id} works from {after}, but {runs[-1]} was published since")
        self._record(f"{self.path}/published/{run_id}", run_id, len(runs), after)

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """A table as the given run left it, by default the latest published one."""
        return self.spark.read.parquet(self._folder(run_id or self.published()[-1], table))

    def read_log(self, table: str) -> DataFrame:
        """The rows that all published runs have added to a log."""
        return self.spark.read.parquet(*(self._folder(run_id, table) for run_id in self.published()))
