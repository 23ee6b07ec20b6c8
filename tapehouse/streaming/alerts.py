"""Streaming jobs that compare each message with earlier messages for the same symbol."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions import aliased_columns
from tapehouse.operators import feed, feed_health, quotes
from tapehouse.operators.feed import ORDER, POSITION
from tapehouse.operators.joins import lookup_join, get_latest_records
from tapehouse.sources.scratch import materialize
from tapehouse.sources.tables import read_table_or_empty
from tapehouse.streaming.batches import MicroBatch, StreamConfig, for_each_batch
from tapehouse.streaming.hourly_log import HourlyLog
from tapehouse.streaming.message_table import MessageTable, RevisableTable
from tapehouse.streaming.ordered import OrderedJob, Step

_SYMBOL_DATE_KEYS = ("symbol", "trade_date")
_MESSAGE_SCHEMA = "epoch BIGINT, seq BIGINT, symbol STRING"


@dataclass(frozen=True)
class DailyAlertMonitor(OrderedJob):
    """Generates ``alerts`` from the observations per symbol and date. A late message causes its date to be reprocessed.

    ``condense`` reduces the observations so far to a single summary row. That row is saved as state
    and prepended to the next batch, where ``detect`` treats it like any other observation.
    """

    alerts: RevisableTable
    observe: Callable[[DataFrame], DataFrame]
    detect: Callable[[DataFrame, int], DataFrame]
    condense: Callable[[DataFrame], DataFrame]

    keys = _SYMBOL_DATE_KEYS

    def _observe(self, batch: MicroBatch) -> DataFrame:
        return materialize(self.observe(batch.rows), "observations")

    def _advance(self, step: Step, config: StreamConfig) -> DataFrame:
        alerts_df = self.detect(feed.deduplicate_messages(step.rows), step.batch.n_rows)
        self.alerts.write(alerts_df.filter("NOT is_front"), step.batch, step.redone)
        return self.condense(step.rows)

    def _rewind(
        self, late_batch: MicroBatch, log: HourlyLog, config: StreamConfig
    ) -> tuple[DataFrame, DataFrame]:
        hours = [
            hour
            for hour in log.hours()
            if hour.startswith(tuple(map(str, late_batch.dates)))
        ]
        late_keys_df = late_batch.rows.select(*self.keys).distinct()
        return late_batch.rows.limit(0), lookup_join(
            log.read(hours), late_keys_df, self.keys, "left_semi"
        )


def silence_watch(spark: SparkSession, target: str) -> DailyAlertMonitor:
    """Create a monitor that alerts on each message arriving after a gap of more than five minutes."""
    schema = f"{_MESSAGE_SCHEMA}, silent_from TIMESTAMP, recv_ts TIMESTAMP, silent_seconds DOUBLE"
    alerts_table = RevisableTable(spark, target, schema)
    return DailyAlertMonitor(
        alerts_table,
        feed_health.signs_of_life,
        feed_health.silences,
        feed_health.last_signs_of_life,
    )


def circuit_watch(spark: SparkSession, target: str) -> DailyAlertMonitor:
    """Create a monitor that alerts on each quote whose price reaches or leaves a daily circuit limit."""
    return DailyAlertMonitor(
        RevisableTable(
            spark,
            target,
            f"{_MESSAGE_SCHEMA}, recv_ts TIMESTAMP, ltp DOUBLE, old_state STRING, new_state STRING",
        ),
        feed_health.circuit_states,
        feed_health.circuit_changes,
        lambda states_df: get_latest_records(states_df, _SYMBOL_DATE_KEYS, by=ORDER),
    )


class DeliveredQuotes:
    """Stores delivered quotes alongside the detected threshold crossings.

    A late file can contain an earlier crossing. Reads use each symbol's earliest crossing, retracting quotes delivered
    after it. A symbol therefore has at most one ``stopped`` quote and none after it, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._passed = MessageTable(
            spark, path, f"{_MESSAGE_SCHEMA}, recv_ts TIMESTAMP, ltp DOUBLE"
        )
        self._crossings_path = f"{path}/_crossings/positions"

    def read(self) -> DataFrame:
        """Return the delivered quotes that have not been retracted, with a ``stopped`` flag."""
        return quotes.take_until_crossing(self._passed.read(), self.stops())

    def retracted(self) -> DataFrame:
        """Return the quotes that were delivered before an earlier crossing was detected."""
        delivered_df = self._passed.read()
        return (
            lookup_join(delivered_df, self.stops(), ["symbol"], "inner")
            .filter(f"{POSITION} > stop")
            .select(delivered_df.columns)
        )

    def stops(self) -> DataFrame:
        """Return each stopped ``symbol`` with ``stop``, the position of its earliest crossing."""
        schema = "symbol STRING, stop STRUCT<epoch: BIGINT, seq: BIGINT>"
        crossings_df = read_table_or_empty(
            self._passed.spark, self._crossings_path, schema
        )
        return crossings_df.groupBy("symbol").agg(*aliased_columns(stop="min(stop)"))

    def add(self, batch: MicroBatch, crossings_df: DataFrame) -> None:
        """Append a batch's crossings before its quotes, so that readers never see a quote past a crossing."""
        if not crossings_df.isEmpty():
            crossings_df.write.mode("append").parquet(self._crossings_path)
        self._passed.append(quotes.take_until_crossing(batch.rows, crossings_df), batch)


class ThresholdUnsubscriber:
    """Delivers each symbol's quotes up to and including its first one above the symbol's threshold."""

    def __init__(self, rules: DataFrame, target: str):
        self._limits = quotes.min_thresholds(rules)
        self.delivered = DeliveredQuotes(rules.sparkSession, target)

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start filtering a message stream, using the ordering defined by ``feed.with_epoch``."""
        return for_each_batch(feed.with_epoch(messages_df), config, self._deliver)

    def _deliver(self, batch: MicroBatch) -> None:
        before_stop_df = quotes.take_until_crossing(
            feed.quotes(batch.rows), self.delivered.stops()
        ).drop("stopped")
        active_quotes_df = materialize(
            feed.deduplicate_messages(before_stop_df), "quotes"
        )
        crossings_df = materialize(
            quotes.first_crossings(active_quotes_df, self._limits), "crossings"
        )
        self.delivered.add(MicroBatch(active_quotes_df, batch.number), crossings_df)
