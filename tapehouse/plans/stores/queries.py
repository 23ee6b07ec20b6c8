"""Plans for importing, exporting, auditing, merging and publishing candle history."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import aliased_columns
from tapehouse.jobs import upkeep
from tapehouse.operators import replies, universe
from tapehouse.sources import candle_csv, scratch
from tapehouse.sources.tables import read_table


def archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export candles as one tar.gz per symbol and return a manifest built by reading the files back."""
    return upkeep.export_archives(
        read_table(spark, data_dir, "stored_candles"),
        scratch.new_scratch_path(spark, "archives"),
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export candles as one uncompressed, time-sorted CSV per symbol and return the rows read back."""
    output_dir = scratch.new_scratch_path(spark, "csv")
    candle_csv.write_plain_csv(
        read_table(spark, data_dir, "stored_candles"), output_dir
    )
    return candle_csv.read_plain_csv(spark, output_dir)
