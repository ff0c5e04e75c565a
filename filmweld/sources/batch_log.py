"""Atomic, exactly-once batch appends across multiple Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmweld.sources import filesystem
from filmweld.sources.tables import read_folders, write_table


class _Commit(NamedTuple):
    """A commit log entry for batches ``[start, stop)``, with their min and max week, if any."""

    start: int
    stop: int
    span: list[int]

    def covers(self, week: int) -> bool:
        return bool(self.span) and self.span[0] <= week <= self.span[1]


class BatchLog:
    """A single-writer commit log for tables stored as ``<table>/batch=<number>`` under one directory.

    A batch is committed once it is listed in ``_commits.json``. Readers ignore uncommitted data from an
    interrupted run, and the next run overwrites it using the same batch ID.

    If the rows have a ``week`` column, the log also records each batch's min and max week, so reads by
    week can skip unrelated directories. Consecutive batches with the same week range share one entry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schemas = {
            table: StructType.fromDDL(schema) for table, schema in schemas.items()
        }
        self._record = f"{folder}/_commits.json"
        entries = (
            filesystem.read_json(spark, self._record)
            if filesystem.exists(spark, self._record)
            else []
        )
        self._commits = [_Commit(*entry) for entry in entries]

    def next_batch(self) -> int:
        return self._commits[-1].stop if self._commits else 0

    def is_committed(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def write(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one table's rows for an uncommitted batch and read them back."""
        df = df.select(*self.schemas[table].names)
        # Sort by week so that readers can skip row groups using Parquet statistics.
        df = df.sortWithinPartitions("week") if "week" in df.columns else df
        return write_table(df, self._path(table, batch_id))

    def commit(self, batch_id: int, weeks: Collection[int] = ()) -> None:
        week_range = [min(weeks), max(weeks)] if weeks else []
        prior_commits, start = self._commits, batch_id
        if prior_commits and (prior_commits[-1].stop, prior_commits[-1].span) == (
            batch_id,
            week_range,
        ):
            prior_commits, start = prior_commits[:-1], prior_commits[-1].start
        commits = [*prior_commits, _Commit(start, batch_id + 1, week_range)]
        filesystem.write_json(self.spark, self._record, commits)
        self._commits = commits

    def read(self, table: str) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._scan(table, self._commits)

    def read_weeks(self, table: str, weeks: Collection[int]) -> DataFrame:
        """Read the committed rows for the given weeks."""
        commits = [commit for commit in self._commits if any(map(commit.covers, weeks))]
        return self._scan(table, commits).filter(F.col("week").isin(list(weeks)))

    def _scan(self, table: str, commits: list[_Commit]) -> DataFrame:
        paths = [
            self._path(table, batch_id)
            for commit in commits
            for batch_id in range(commit.start, commit.stop)
        ]
        return read_folders(self.spark, paths, self.schemas[table])

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.folder}/{table}/batch={batch_id}"
