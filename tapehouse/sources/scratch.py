"""Scratch storage in the cluster's shared checkpoint directory."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources.folders import HadoopPath

_temp_dirs: ContextVar[list[HadoopPath]] = ContextVar("copies")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. An application's paths share one parent directory."""
    app_dir = f"{_get_scratch_root(spark).rstrip('/')}/tapehouse-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*df.columns) if partition_by else written_df


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, registered for cleanup by the enclosing ``temporary_copies`` block, if any."""
    path = new_scratch_path(spark, label)
    if (temp_dirs := _temp_dirs.get(None)) is not None:
        temp_dirs.append(HadoopPath(spark, path))
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage to compute it once and truncate its lineage. The data survives executor loss."""
    return write_and_read(df, new_temp_path(df.sparkSession, label))


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete only the temporary directories created inside this block."""
    temp_dirs: list[HadoopPath] = []
    token = _temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def quarantine(df: DataFrame, label: str) -> DataFrame:
    """Save rows that need manual review and log their location."""
    path = new_scratch_path(df.sparkSession, label)
    logging.getLogger(__name__).info("Writing %s to %s", label, path)
    return write_and_read(df, path)
