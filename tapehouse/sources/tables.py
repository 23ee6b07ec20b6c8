"""I/O helpers for the input tables in a data directory (``NAME.parquet``) and for tables maintained by jobs."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sources.folders import HadoopPath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. All existing files form the first micro-batch."""
    # The file source requires a directory or a glob; the braces turn a single file path into a glob.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_table_or_empty(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_dirs: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table that a job appends to, optionally limited to ``partition_dirs``. Missing paths are treated as empty."""
    requested_paths = (
        [path]
        if partition_dirs is None
        else [f"{path}/{name}" for name in partition_dirs]
    )
    existing_paths = [
        candidate
        for candidate in requested_paths
        if HadoopPath(spark, candidate).exists()
    ]
    if not existing_paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_paths)


def append_without_duplicates(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append to a table under a random attempt ID, so that a failed job's output is not committed as duplicates.

    A failed job leaves the files of its completed tasks behind. The next job with the same attempt ID, which by default
    all jobs share, would commit them along with its own.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(path)
