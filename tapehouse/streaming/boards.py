"""Streaming jobs that maintain keyed tables. The tables can be read at any time, and input may arrive out of order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators import feed, feed_health, quotes, replies
from tapehouse.operators.joins import lookup_join
from tapehouse.schemas import CANDLE_SCHEMA, TICK_FIELDS, to_ddl
from tapehouse.sources.candle_table import CandleTable
from tapehouse.sources.scratch import materialize
from tapehouse.sources.versioned_table import VersionedTable
from tapehouse.streaming.batches import MicroBatch, StreamConfig, for_each_batch
from tapehouse.streaming.hourly_log import HourlyLog, get_hour_spans
from tapehouse.streaming.memory import Memory


def create_date_partitioned_table(
    spark: SparkSession, target: str, schema: str, keys: list[str]
) -> VersionedTable:
    """Return a versioned table partitioned by ``day``, the exchange date of its last key column."""
    return VersionedTable(
        spark,
        target,
        schema,
        keys,
        partition_by={"day": f"string({clock.trade_date(keys[-1])})"},
    )


class LatestQuoteSink:
    """Maintains the latest quote for each symbol in ``table``."""

    def __init__(self, spark: SparkSession, target: str):
        fields_ddl = to_ddl(
            {name: TICK_FIELDS[name] for name in ("ltp", *quotes.BOARD_FIELDS)}
        )
        self.table = Memory(
            spark,
            target,
            f"symbol STRING, seq BIGINT, recv_ts TIMESTAMP, {fields_ddl}",
            ["symbol"],
        )

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start consuming a message stream. Spark's state store is sufficient, as the state is one row per symbol."""
        return config.start(quotes.board(messages_df), self._show, mode="update")

    def _show(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.update(materialize(updates_df, "quotes"), batch_id)


class RateMonitor:
    """Tracks feed traffic per minute. Every delivered message is counted, regardless of its timestamp."""

    _COUNTS = ("n_messages", "n_quotes", "n_depth", "n_control", "n_broken", "n_bytes")

    def __init__(self, spark: SparkSession, target: str):
        schema = f"batch_id BIGINT, minute_ts TIMESTAMP, {to_ddl(dict.fromkeys(self._COUNTS, 'BIGINT'))}"
        self._per_batch = create_date_partitioned_table(
            spark, target, schema, ["batch_id", "minute_ts"]
        )

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start consuming a message stream."""
        return config.start(messages_df, self._count)

    def read(self) -> DataFrame:
        """Return the total counts per ``minute_ts``."""
        sums = aliased_columns(**{name: f"sum({name})" for name in self._COUNTS})
        return self._per_batch.read().groupBy("minute_ts").agg(*sums)

    def _count(self, messages_df: DataFrame, batch_id: int) -> None:
        self._per_batch.upsert(
            feed_health.message_rates(messages_df).select(
                "*", *aliased_columns(batch_id=f"{batch_id}L")
            )
        )


def upsert_replies(
    stream_df: DataFrame, table: CandleTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert the one-minute bars from each incoming broker response."""
    return config.start(
        stream_df,
        lambda df, batch_id: table.upsert(
            materialize(replies.extract_latest_bars(df), "bars")
        ),
    )


@dataclass(frozen=True)
class WindowedAggregator:
    """Maintains time-window aggregates that stay exact for arbitrarily late messages.

    The rows that ``observe`` extracts from the feed are logged by ``ts``. Windows start at ``start_column`` and last
    ``minutes``. Each micro-batch recomputes the windows affected by its new messages and reads only those time ranges
    from the log, so its cost does not grow over the day. ``aggregate`` must ignore duplicates.
    """

    table: VersionedTable
    observe: Callable[[DataFrame], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    start_column: str
    minutes: int

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start consuming a message stream."""
        return for_each_batch(
            feed.with_epoch(messages_df),
            config,
            lambda batch: self._update(batch, config.path("log")),
        )

    def _around(
        self, observations_df: DataFrame, min_offset: int, max_offset: int
    ) -> DataFrame:
        """Return ``symbol, minute`` for every minute from ``min_offset`` to ``max_offset`` relative to an observation."""
        minutes_df = observations_df.select(
            "symbol", *aliased_columns(minute=clock.period_start("ts", clock.MINUTE))
        ).distinct()
        offsets_df = minutes_df.selectExpr(
            "*", f"explode(sequence({min_offset}, {max_offset})) AS step"
        )
        return offsets_df.select(
            "symbol",
            *aliased_columns(
                minute=clock.add_seconds("minute", f"step * {clock.MINUTE}")
            ),
        )

    def _update(self, batch: MicroBatch, log_path: str) -> None:
        observations_df = materialize(self.observe(batch.rows), "observations")
        max_offset = self.minutes - 1
        if not (
            spans := get_hour_spans(
                self._around(observations_df, -max_offset, max_offset),
                "minute",
                clock.MINUTE,
            )
        ):
            return
        log = HourlyLog(
            observations_df.sparkSession, log_path, observations_df.schema, "ts"
        )
        history_df = (
            log.within(spans).filter(f"batch_id < {batch.number}").drop("batch_id")
        )
        new_df = observations_df.join(history_df, list(feed.ORDER), "left_anti")

        by_minute_df = history_df.select(
            "*", *aliased_columns(minute=clock.period_start("ts", clock.MINUTE))
        )
        nearby_df = lookup_join(
            by_minute_df,
            self._around(new_df, -max_offset, max_offset),
            ["symbol", "minute"],
            "left_semi",
        ).drop("minute")
        affected_df = self._around(new_df, -max_offset, 0).withColumnRenamed(
            "minute", self.start_column
        )
        self.table.upsert(
            self.aggregate(new_df.unionByName(nearby_df)).join(
                affected_df, affected_df.columns, "left_semi"
            )
        )
        log.add(new_df, batch.number)


def minute_candles(spark: SparkSession, target: str) -> WindowedAggregator:
    """Create an aggregator for one-minute bars by trade time. The in-progress bar is stored and updated as trades arrive."""
    table = create_date_partitioned_table(
        spark, target, f"{CANDLE_SCHEMA}, n_trades BIGINT", ["symbol", "ts"]
    )
    return WindowedAggregator(
        table, quotes.trade_reports, quotes.minute_candles, "ts", minutes=1
    )


def price_swings(
    spark: SparkSession, target: str, minutes: int = 5, basis_points: int = 50
) -> WindowedAggregator:
    """Create an aggregator for windows with a price range of at least ``basis_points``.

    Ranges only widen, so results are never retracted.
    """
    schema = "symbol STRING, period_start TIMESTAMP, low DOUBLE, high DOUBLE, n_quotes BIGINT"
    table = create_date_partitioned_table(
        spark, target, schema, ["symbol", "period_start"]
    )
    detect_swings = partial(
        quotes.price_swings, minutes=minutes, basis_points=basis_points
    )
    return WindowedAggregator(
        table, quotes.price_points, detect_swings, "period_start", minutes
    )
