"""Plans that run a streaming job over all available input and return its output table.

Jobs that must recover from an outage are replayed in two runs, with a restart in between. The recorded feed's sequence
number never resets, so messages are ordered by ``seq`` alone.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import clock, aliased_columns, quoted
from tapehouse.operators import feed
from tapehouse.sources.scratch import materialize, new_scratch_path
from tapehouse.sources.tables import read_table, stream_table
from tapehouse.streaming import alerts, boards, books, landing, relays
from tapehouse.streaming.batches import StreamConfig
from tapehouse.streaming.live_pnl import LivePnl


def _run_feed_job(
    spark: SparkSession, data_dir: str, job: landing.StreamingJob
) -> None:
    landing.run_until_caught_up(
        feed.by_count(stream_table(spark, data_dir, "feed_messages")), job
    )


def _replay_feed(spark: SparkSession, data_dir: str, job: landing.StreamingJob) -> None:
    landing.replay(
        read_table(spark, data_dir, "feed_messages"),
        "seq",
        lambda df, config: job(feed.by_count(df), config),
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed columns, recording each message's keys and quarantining malformed messages."""
    job = relays.FeedDecoder(
        spark,
        new_scratch_path(spark, "decoded"),
        new_scratch_path(spark, "broken-messages"),
    )
    _run_feed_job(spark, data_dir, job.start)
    return job.decoded.read()


def feed_subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to subscribed symbols and channels."""
    job = relays.subscribed_feed(
        read_table(spark, data_dir, "symbol_masters"),
        new_scratch_path(spark, "subscribed-feed"),
    )
    _run_feed_job(spark, data_dir, job.start)
    return job.table.read()


def lite_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the feed to symbol, timestamp and last price."""
    job = relays.lite_feed(spark, new_scratch_path(spark, "lite-ticks"))
    _run_feed_job(spark, data_dir, job.start)
    return job.table.read()


def raw_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every routed message, unmodified, from the raw equity, index and futures logs."""
    job = relays.raw_trails(spark, new_scratch_path(spark, "trails"))
    _replay_feed(spark, data_dir, job.start)
    return job.table.read().drop("epoch")


def unsubscribe_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quotes up to the first price that exceeds its threshold."""
    job = alerts.ThresholdUnsubscriber(
        read_table(spark, data_dir, "unsubscribe_rules"),
        new_scratch_path(spark, "quotes"),
    )
    _replay_feed(spark, data_dir, job.start)
    return job.delivered.read().drop("epoch")


def unsubscribe_after_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote the threshold filter emits when the feed's last date arrives before all earlier dates.

    The final status is ``delivered``, ``stopped`` (triggered the unsubscribe) or ``retracted`` (by a late-arriving breach).
    """
    job = alerts.ThresholdUnsubscriber(
        read_table(spark, data_dir, "unsubscribe_rules"),
        new_scratch_path(spark, "quotes"),
    )
    messages_df = read_table(spark, data_dir, "feed_messages")
    day_expr = f"unix_date({clock.trade_date('recv_ts')})"
    last_day = messages_df.selectExpr(f"coalesce(max({day_expr}), 0)").first()[0]
    landing_dir = new_scratch_path(spark, "landed")
    config = StreamConfig(new_scratch_path(spark, "stream"))
    for predicate in (f"{day_expr} = {last_day}", f"{day_expr} < {last_day}"):
        job.start(
            feed.by_count(landing.land(messages_df.filter(predicate), landing_dir)),
            config,
        ).awaitTermination()

    quote_columns = ("seq", "symbol", "recv_ts", "ltp")
    delivered_df = job.delivered.read().select(
        *quote_columns, *aliased_columns(status="if(stopped, 'stopped', 'delivered')")
    )
    return delivered_df.union(
        job.delivered.retracted().select(
            *quote_columns, *aliased_columns(status="'retracted'")
        )
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than five minutes in each symbol's messages."""
    job = alerts.silence_watch(spark, new_scratch_path(spark, "silences"))
    _run_feed_job(spark, data_dir, job.start)
    return job.alerts.read().drop("epoch").withColumnRenamed("recv_ts", "silent_until")


def circuit_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes where a price hit or moved off its daily upper or lower circuit limit."""
    job = alerts.circuit_watch(spark, new_scratch_path(spark, "circuit-alerts"))
    _run_feed_job(spark, data_dir, job.start)
    return job.alerts.read().drop("epoch")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol."""
    job = boards.LatestQuoteSink(spark, new_scratch_path(spark, "quote-board"))
    _run_feed_job(spark, data_dir, job.start)
    return job.table.read()


def live_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into one-minute bars by trade time."""
    job = boards.minute_candles(spark, new_scratch_path(spark, "minute-candles"))
    _replay_feed(spark, data_dir, job.start)
    return job.table.read()


def live_price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows, sliding every minute, with a price range of at least 0.5%."""
    job = boards.price_swings(spark, new_scratch_path(spark, "price-swings"))
    _run_feed_job(spark, data_dir, job.start)
    return job.table.read()


def live_feed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per minute and message type, to monitor throughput and the malformed message rate."""
    job = boards.RateMonitor(spark, new_scratch_path(spark, "feed-rates"))
    _run_feed_job(spark, data_dir, job.start)
    return job.read()


def account_event_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order socket events written to the orders, trades, positions and general outputs."""
    job = relays.create_account_channel_sink(
        spark, new_scratch_path(spark, "account-events")
    )
    landing.replay(read_table(spark, data_dir, "account_events"), "seq", job.start)
    return job.table.read()


def account_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current orders, trades and positions."""
    config = landing.run_until_caught_up(
        stream_table(spark, data_dir, "account_events"), books.keep_books
    )
    return books.AccountBooks(spark, config.checkpoint).read()


def live_account_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exposure, cumulative P&L and drawdown after every minute with a tick or trade."""
    job = LivePnl(spark, new_scratch_path(spark, "valuations"))
    config = StreamConfig(new_scratch_path(spark, "stream"))
    event_splits = landing.split_recording(
        read_table(spark, data_dir, "account_events"), "seq", 2
    )
    tick_splits = landing.split_recording(
        read_table(spark, data_dir, "captured_ticks"), "tick_id", 2
    )
    landing_dirs = new_scratch_path(spark, "landed-events"), new_scratch_path(
        spark, "landed-ticks"
    )
    for split_dfs in zip(event_splits, tick_splits):
        job.start(
            *map(landing.land, split_dfs, landing_dirs), config
        ).awaitTermination()
    return job.read()
