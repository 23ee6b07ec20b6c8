"""Helpers for staging intermediate tables and broadcasting values between the steps of an operator."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tapehouse.session import configured
from tapehouse.sources.folders import open_file_system
from tapehouse.sources.scratch import materialize, write_and_read

_STAGING_WRITE_CONF = {
    # The upstream shuffle files are as large as the corpus and are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# At this limit, the broadcast hash table is about 100 MB.
_MAX_BROADCAST_IDS = 1 << 22


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss."""
    with configured(df.sparkSession, _STAGING_WRITE_CONF):
        return materialize(df, label)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``stage``, but write to ``path`` so that the table outlives the ``temporary_copies`` it is derived from."""
    with configured(df.sparkSession, _STAGING_WRITE_CONF):
        return write_and_read(df, path, partition_by)


def read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield record batches from the Parquet directory at a ``Folder.uri``, for use inside a task.

    Yields nothing if the directory does not exist.
    """
    filesystem, path = open_file_system(uri)
    for file_info in filesystem.get_file_info(FileSelector(path, allow_not_found=True)):
        if file_info.extension == "parquet":
            with ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                yield from parquet_file.iter_batches(use_threads=False)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def estimate_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return a partition count that keeps partitions within about ``partition_size`` and leaves no core idle."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / partition_size),
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a small per-row overhead so that empty texts also count."""
    return docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    ).first()[0]


def filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``selected_df``. Texts are shuffled only if there are too many ids to broadcast."""
    ids_df = selected_df.select("doc_id")
    join_strategy = (
        "broadcast" if ids_df.count() <= _MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return docs.join(ids_df.hint(join_strategy), "doc_id", "left_semi")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
