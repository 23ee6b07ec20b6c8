"""Streams that decode, filter or partition messages and write each one exactly once.

They do not depend on message order, so the input may be batched and replayed arbitrarily.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.operators import accounts, feed, universe
from tapehouse.schemas import TABLE_SCHEMAS, TICK_FIELDS, to_ddl
from tapehouse.sources.scratch import materialize
from tapehouse.streaming.batches import MicroBatch, StreamConfig, for_each_batch
from tapehouse.streaming.message_table import MessageTable


@dataclass(frozen=True)
class AppendSink:
    """Applies ``select`` to each micro-batch and appends the result to ``table``, at most one row per message."""

    table: MessageTable
    select: Callable[[DataFrame], DataFrame]

    def start(self, messages: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that transforms and deduplicates ``messages`` and appends them to the table."""
        return for_each_batch(
            messages,
            config,
            lambda batch: self.table.append(
                feed.deduplicate_messages(self.select(batch.rows)), batch
            ),
        )


def create_raw_message_table(spark: SparkSession, path: str) -> MessageTable:
    """Create a table of raw messages, partitioned by ``trail``."""
    return MessageTable(
        spark,
        path,
        "epoch BIGINT, seq BIGINT, trail STRING, recv_ts TIMESTAMP, symbol STRING, message STRING",
        "trail",
    )


def raw_trails(spark: SparkSession, target: str) -> AppendSink:
    """Create a sink that stores every routed message unchanged, partitioned into equity, index and futures trails."""
    return AppendSink(create_raw_message_table(spark, target), feed.trails)


def lite_feed(spark: SparkSession, target: str) -> AppendSink:
    """Create a sink that reduces the feed to symbol, timestamp and last traded price."""
    return AppendSink(
        MessageTable(
            spark, target, "seq BIGINT, symbol STRING, recv_ts TIMESTAMP, ltp DOUBLE"
        ),
        feed.priced_quotes,
    )


def subscribed_feed(masters: DataFrame, target: str) -> AppendSink:
    """Create a sink that filters the feed to the subscribed channels of listed symbols."""
    subscriptions = materialize(
        feed.subscriptions(universe.listed(masters)), "subscriptions"
    )
    schema = "seq BIGINT, recv_ts TIMESTAMP, symbol STRING, kind STRING, channel STRING, message STRING"
    return AppendSink(
        MessageTable(masters.sparkSession, target, schema),
        lambda df: feed.subscribed_messages(df, subscriptions),
    )


def create_account_channel_sink(
    spark: SparkSession, target: str, channels: str = accounts.ALL_CHANNELS
) -> AppendSink:
    """Create a sink for order socket events on the comma-separated ``channels``, partitioned by ``book``."""
    schema = (
        "seq BIGINT, book STRING, account_id BIGINT, recv_ts TIMESTAMP, payload STRING"
    )
    return AppendSink(
        MessageTable(spark, target, schema, "book"),
        lambda df: accounts.route_events(df, channels),
    )


class FeedDecoder:
    """Writes parsed messages to ``decoded`` as typed wide rows, and null or malformed messages to ``rejected``."""

    def __init__(self, spark: SparkSession, target: str, rejects_target: str):
        envelope_schema = "seq BIGINT, recv_ts TIMESTAMP, symbol STRING, type STRING, key_names ARRAY<STRING>"
        self.decoded = MessageTable(
            spark, target, f"{envelope_schema}, {to_ddl(TICK_FIELDS)}"
        )
        self.rejected = MessageTable(
            spark, rejects_target, TABLE_SCHEMAS["feed_messages"]
        )

    def start(self, messages: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start decoding a stream with the columns ``seq, recv_ts, message``."""

        def process_batch(batch: MicroBatch) -> None:
            self.decoded.append(
                feed.parse_messages(feed.deduplicate_messages(batch.rows)), batch
            )
            self.rejected.append(
                feed.deduplicate_messages(feed.broken_messages(batch.rows)), batch
            )

        return for_each_batch(messages, config, process_batch)
