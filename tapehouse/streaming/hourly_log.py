"""A log of a stream's ingested rows, partitioned by hour so that a micro-batch reads only the time ranges it needs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse.functions import clock, aliased_columns
from tapehouse.session import configured
from tapehouse.sources.folders import HadoopPath
from tapehouse.sources.tables import read_table_or_empty

_WRITE_CONF = {
    # Spark's default, INT96, has no min/max statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Filters with more ranges than this are collapsed into a single enclosing range.
_MAX_RANGES = 32


class HourSpan(NamedTuple):
    """An inclusive range of epoch microseconds to read from an ``hour`` partition."""

    hour: str
    first: int
    last: int


def format_hour_partition(ts_col: str) -> str:
    """Return a SQL expression for the date and hour in exchange time, such as ``2025-03-06T09``."""
    return f"replace(left({clock.format_exchange_time(ts_col)}, 13), ' ', 'T')"


def get_hour_spans(df: DataFrame, ts_col: str, seconds: int = 0) -> list[HourSpan]:
    """Return one span for each hour in which a row's period of ``seconds`` starts.

    The collected result is bounded by the number of hours covered, not the number of rows.
    """
    bounds = aliased_columns(
        first=f"min(unix_micros({ts_col}))",
        last=f"max(unix_micros({ts_col})) + {max(seconds * 10**6 - 1, 0)}",
    )
    return sorted(
        HourSpan(*row)
        for row in df.groupBy(*aliased_columns(hour=format_hour_partition(ts_col)))
        .agg(*bounds)
        .collect()
    )


@dataclass(frozen=True)
class HourlyLog:
    """An append-only log of rows tagged with their ``batch_id``, partitioned by hour and sorted by ``time``.

    A retried micro-batch appends duplicates, which readers must ignore.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows."""
        entries_df = df.select(
            *self.schema.names,
            *aliased_columns(
                batch_id=f"{batch_id}L", hour=format_hour_partition(self.time)
            ),
        )
        clustered_df = entries_df.hint("rebalance", "hour").sortWithinPartitions(
            "hour", self.time
        )
        with configured(df.sparkSession, _WRITE_CONF):
            clustered_df.write.mode("append").partitionBy("hour").parquet(self.path)

    def hours(self) -> list[str]:
        """Return the existing hour partition values in sorted order."""
        dir_names = HadoopPath(self.spark, self.path).names()
        return sorted(
            name.removeprefix("hour=") for name in dir_names if name.startswith("hour=")
        )

    def read(self, hours: list[str] | None = None) -> DataFrame:
        """Read the whole log, or only the given ``hours`` without listing the other partitions."""
        partition_dirs = None if hours is None else [f"hour={hour}" for hour in hours]
        schema = f"{self.schema.toNullable().toDDL()}, batch_id BIGINT, hour STRING"
        return read_table_or_empty(self.spark, self.path, schema, partition_dirs).drop(
            "hour"
        )

    def within(self, spans: list[HourSpan]) -> DataFrame:
        """Read the rows in one or more spans, pushing their bounds down to the scan."""
        ranges = (
            spans
            if len(spans) <= _MAX_RANGES
            else [spans[0]._replace(last=spans[-1].last)]
        )
        predicates = (
            f"{self.time} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
            for _, low, high in ranges
        )
        return self.read([span.hour for span in spans]).filter(" OR ".join(predicates))
