"""Landing directories where socket clients write messages, and helpers to replay recorded data through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapehouse.sources import scratch
from tapehouse.streaming.batches import StreamConfig

StreamingJob = Callable[[DataFrame, StreamConfig], StreamingQuery]

# Keep row groups small: parsing is the bottleneck, and a row group is the smallest unit of work for a task.
_ROW_GROUP_BYTES = 4 << 20


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the Parquet or JSON Lines files arriving in ``folder`` as a stream."""
    return spark.readStream.schema(schema).format(file_format).load(folder)


def land(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``rows`` to a landing directory as a socket client would, and return a stream over that directory."""
    rows.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        folder
    )
    return read_landing_stream(rows.sparkSession, folder, rows.schema)


def split_recording(
    recording_df: DataFrame, order_col: str, num_parts: int
) -> list[DataFrame]:
    """Split a recording into parts of roughly equal size by ``order_col``, which must be numeric and non-null."""
    quantiles_sql = ", ".join(
        f"{part}D / {num_parts}" for part in range(1, num_parts + 1)
    )
    cutoffs = (
        recording_df.selectExpr(
            f"percentile_approx({order_col}, array({quantiles_sql}), 100)"
        ).first()[0]
        or [0] * num_parts
    )
    lower_bounds = ["true", *(f"{order_col} > {cutoff}" for cutoff in cutoffs[:-1])]
    upper_bounds = [*(f"{order_col} <= {cutoff}" for cutoff in cutoffs[:-1]), "true"]
    return [
        recording_df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def run_until_caught_up(stream_df: DataFrame, job: StreamingJob) -> StreamConfig:
    """Run a job from a new checkpoint until it has processed all available input."""
    config = StreamConfig(scratch.new_scratch_path(stream_df.sparkSession, "stream"))
    job(stream_df, config).awaitTermination()
    return config


def replay(
    recording_df: DataFrame, order_col: str, job: StreamingJob, num_runs: int = 2
) -> None:
    """Write a recording to a landing directory in ``num_runs`` consecutive parts, running the job to completion on each.

    Every run after the first resumes from the checkpoint, simulating recovery from an outage.
    """
    spark = recording_df.sparkSession
    landing_dir = scratch.new_scratch_path(spark, "landed")
    config = StreamConfig(scratch.new_scratch_path(spark, "stream"))
    for part_df in split_recording(recording_df, order_col, num_runs):
        job(land(part_df, landing_dir), config).awaitTermination()
