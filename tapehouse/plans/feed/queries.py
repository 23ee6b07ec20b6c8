"""Batch routing, merging, lookups and health metrics for the recorded feed."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import feed, feed_health, quotes, universe
from tapehouse.sources.tables import read_table


def feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's routing and deduplication outcome for both captures."""
    return feed.deduplicate_messages(
        feed.route_messages(read_table(spark, data_dir, "feed_messages"))
    )


def quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest quotes as of each quote request's timestamp."""
    return quotes.lookup_requested_quotes(
        read_table(spark, data_dir, "quote_requests"),
        read_table(spark, data_dir, "feed_messages"),
    )


def depth_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest five-level order book, with the day's prices and volume."""
    return quotes.depth_snapshot(read_table(spark, data_dir, "feed_messages"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize replayed messages and those received out of exchange order, per symbol and day."""
    return feed_health.late_messages(read_table(spark, data_dir, "feed_messages"))


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail exchange-to-capture latency per 15-minute window."""
    return feed_health.latency_quantiles(read_table(spark, data_dir, "feed_messages"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscriptions with no messages and messages with no matching subscription."""
    subscriptions_df = feed.subscriptions(
        universe.listed(read_table(spark, data_dir, "symbol_masters"))
    )
    return feed_health.subscription_coverage(
        read_table(spark, data_dir, "feed_messages"), subscriptions_df
    )
