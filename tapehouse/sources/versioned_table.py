"""Merge-on-read upserts on plain Parquet: writes append row versions, and reads select the latest version per key.

Nothing is overwritten or deleted. The cost of an upsert depends only on its own rows, however old the data they update.
An interrupted upsert never leaves partial rows and can be completed by retrying it.
"""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse.functions import aliased_columns
from tapehouse.operators.joins import get_latest_records
from tapehouse.sources.tables import read_table_or_empty

# The ``written_at`` value for rows from a table's initial load.
CREATED = 0

VERSIONS_PER_TASK_SETTING = "spark.tapehouse.versionsPerTask"
VERSIONS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class VersionedTable:
    """A table with one current row per ``keys``.

    The current version has the greatest ``newest_by`` (nulls rank lowest), with ties broken by latest write time.
    ``partition_by`` maps each partition column to an expression over the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)

    def versions(self) -> DataFrame:
        """Return all row versions, with their partition columns and ``written_at`` in nanoseconds."""
        partition_ddl = "".join(f", {name} STRING" for name in self.partition_by)
        return read_table_or_empty(
            self.spark, self.path, f"{self.schema}, written_at BIGINT{partition_ddl}"
        )

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the current rows. ``predicate`` may reference key and partition columns and is pushed down to the scan."""
        return self.current(self.versions().filter(predicate))

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version per key. ``versions_df`` must include every version of the keys it contains."""
        order_columns = [*self.newest_by, "written_at"]
        repartitioned_df = self._share_out(versions_df.drop(*self.partition_by))
        return get_latest_records(repartitioned_df, self.keys, by=order_columns).select(
            self._columns()
        )

    def upsert(self, df: DataFrame, num_rows: int = 0) -> None:
        """Insert the rows of ``df``, superseding existing rows with the same key. ``df`` must be unique by key.

        Given an approximate ``num_rows``, a large write is sampled and range-partitioned into tasks of bounded size.
        """
        self._write(df, num_rows, "append", time.time_ns())

    def create(self, df: DataFrame, num_rows: int = 0) -> None:
        """Write the initial rows like ``upsert``, but fail if the path exists. Sets ``written_at`` to ``CREATED``."""
        self._write(df, num_rows, "error", CREATED)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _n_tasks(self, num_versions: int) -> int | None:
        """Return the task count for sorting ``num_versions`` rows, or None to let Spark choose if they fit in one task.

        Spark sizes partitions by compressed bytes, a poor estimate of sort memory. The session's shuffle partition count
        is also unsuitable: above 200 partitions, each task buffers all of its shuffle output in memory.
        """
        versions_per_task = int(
            self.spark.conf.get(VERSIONS_PER_TASK_SETTING, str(VERSIONS_PER_TASK))
        )
        if num_versions <= versions_per_task:
            return None
        return max(
            math.ceil(num_versions / versions_per_task),
            self.spark.sparkContext.defaultParallelism,
        )

    def _share_out(self, versions_df: DataFrame) -> DataFrame:
        """Repartition by key, scaling the partition count with the number of versions.

        Selecting the latest versions sorts all rows in a task. Before the shuffle, that would be a whole input split of
        highly compressed files, and would eliminate few rows because a key has only one version per write.
        """
        if num_tasks := self._n_tasks(versions_df.count()):
            return versions_df.repartition(num_tasks, *self.keys)
        return versions_df.repartition(*self.keys)

    def _write(self, df: DataFrame, num_rows: int, mode: str, written_at: int) -> None:
        versions_df = df.select(
            *self._columns(),
            *aliased_columns(written_at=f"{written_at}L", **self.partition_by),
        )
        sort_columns = [*self.partition_by, *self.keys]
        # Both strategies write few files per partition, but rebalancing cannot split one task's output for one partition.
        if num_tasks := self._n_tasks(num_rows):
            clustered_df = versions_df.repartitionByRange(num_tasks, *sort_columns)
        else:
            clustered_df = versions_df.hint("rebalance", *self.partition_by)
        clustered_df.sortWithinPartitions(*sort_columns).write.mode(mode).partitionBy(
            *self.partition_by
        ).parquet(self.path)
