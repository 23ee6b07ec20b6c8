"""Readers that load raw broker files into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import aliased_columns, quoted
from tapehouse.schemas import TABLE_SCHEMAS


def read_master_files(spark: SparkSession, path: str, segment: str) -> DataFrame:
    """Read downloaded instrument lists for segment ``CM`` or ``FO`` into the ``symbol_masters`` schema.

    ``file_id`` combines the modification time in milliseconds with a path hash that breaks ties between files.
    """
    mtime_col = "_metadata.file_modification_time"
    file_id_expr = f"shiftleft(unix_millis({mtime_col}), 20) + pmod(xxhash64(_metadata.file_path), {1 << 20})"
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        *aliased_columns(
            file_id=file_id_expr,
            segment=quoted(segment),
            fetched_at=mtime_col,
            body="value",
        )
    )


def read_client_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the broker client's log files into the ``api_log`` schema."""
    return spark.read.text(path).select(
        *aliased_columns(line_id="monotonically_increasing_id()", log_line="value")
    )


def read_error_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of code, message and description, with a header row, into the ``error_catalog`` schema."""
    return spark.read.csv(
        path,
        schema=TABLE_SCHEMAS["error_catalog"],
        header=True,
        multiLine=True,
        escape='"',
    )
