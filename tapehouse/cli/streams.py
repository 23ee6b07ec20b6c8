"""Commands that stream messages from a landing directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tapehouse.cli.options import (
    DATABASE_OPTIONS,
    MASTER_OPTIONS,
    PERIOD_OPTION,
    CommandRegistry,
    open_database,
    option,
    read_input,
    read_masters,
    required_option,
)
from tapehouse.operators import accounts, feed
from tapehouse.schemas import CONNECTED_FEED_SCHEMA, TABLE_SCHEMAS
from tapehouse.sources.candle_table import CandleTable
from tapehouse.streaming import alerts, boards, books, capture, landing, relays
from tapehouse.streaming.batches import StreamConfig
from tapehouse.streaming.live_pnl import LivePnl

COMMANDS = CommandRegistry()

_CHECKPOINT_OPTION = required_option(
    "--checkpoint", "folder in which the stream keeps its progress"
)
_RUN_OPTIONS = (
    option(
        "--format",
        "format of the landed files",
        choices=("parquet", "json"),
        default="parquet",
    ),
    _CHECKPOINT_OPTION,
    option(
        "--interval",
        "how often to look for input, such as '30 seconds'; without it, stop once caught up",
    ),
)
_STREAM_OPTIONS = (
    required_option("--source", "folder into which the messages land"),
    *_RUN_OPTIONS,
)
_FEED_ORDERINGS = {
    "arrival": (TABLE_SCHEMAS["feed_messages"], feed.by_arrival),
    "count": (TABLE_SCHEMAS["feed_messages"], feed.by_count),
    "connection": (CONNECTED_FEED_SCHEMA, feed.by_connection),
}
_FEED_OPTIONS = (
    *_STREAM_OPTIONS,
    option(
        "--order",
        "by recv_ts, by seq alone, or by connection_id and counter",
        choices=_FEED_ORDERINGS,
        default="arrival",
    ),
)
_TARGET_OPTION = required_option("--target", "table to write")

_FEED_OUTPUTS = {
    "trails": relays.raw_trails,
    "lite-ticks": relays.lite_feed,
    "quote-board": boards.LatestQuoteSink,
    "minute-candles": boards.minute_candles,
    "price-swings": boards.price_swings,
    "rates": boards.RateMonitor,
    "silences": alerts.silence_watch,
    "circuit-alerts": alerts.circuit_watch,
}


def _run_stream(
    spark: SparkSession, args: Namespace, job: landing.StreamingJob, schema: str
) -> None:
    stream = landing.read_landing_stream(spark, args.source, schema, args.format)
    job(stream, StreamConfig(args.checkpoint, args.interval)).awaitTermination()


def _run_feed_stream(
    spark: SparkSession, args: Namespace, job: landing.StreamingJob
) -> None:
    schema, apply_ordering = _FEED_ORDERINGS[args.order]
    _run_stream(
        spark,
        args,
        lambda messages, config: job(apply_ordering(messages), config),
        schema,
    )


@COMMANDS.taking(*MASTER_OPTIONS, *_FEED_OPTIONS, _TARGET_OPTION)
def capture_equities(spark: SparkSession, args: Namespace) -> None:
    """Merge quote and depth messages for listed equities into a wide tick table."""
    _run_feed_stream(
        spark, args, capture.EquityCapture(read_masters(spark, args), args.target).start
    )


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_FEED_OPTIONS,
    required_option("--index-target", "table of index ticks"),
    required_option("--futures-target", "table of futures ticks"),
    required_option("--trails", "table of the raw messages"),
)
def capture_index_futures(spark: SparkSession, args: Namespace) -> None:
    """Capture ticks for listed indices and futures in separate tables, and store their raw messages."""
    job = capture.IndexFuturesCapture(
        read_masters(spark, args), args.index_target, args.futures_target, args.trails
    )
    _run_feed_stream(spark, args, job.start)


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_FEED_OPTIONS,
    required_option("--target", "folder for the tables ticks and index_ticks"),
)
def capture_feed(spark: SparkSession, args: Namespace) -> None:
    """Capture ticks for listed equities, futures and indices in a single stream."""
    _run_feed_stream(
        spark, args, capture.FeedCapture(read_masters(spark, args), args.target).start
    )


@COMMANDS.taking(*MASTER_OPTIONS, *_FEED_OPTIONS, *DATABASE_OPTIONS)
def capture_to_database(spark: SparkSession, args: Namespace) -> None:
    """Stream ticks for listed equities, futures and indices directly into a relational database."""
    _run_feed_stream(
        spark,
        args,
        capture.DatabaseCapture(
            read_masters(spark, args), open_database(spark, args)
        ).start,
    )


@COMMANDS.taking(
    *_STREAM_OPTIONS,
    _TARGET_OPTION,
    option(
        "--channels", "comma list of channels to keep", default=accounts.ALL_CHANNELS
    ),
)
def capture_accounts(spark: SparkSession, args: Namespace) -> None:
    """Split the order socket stream into orders, trades, positions and general events."""
    _run_stream(
        spark,
        args,
        relays.create_account_channel_sink(spark, args.target, args.channels).start,
        TABLE_SCHEMAS["account_events"],
    )


@COMMANDS.taking(*_STREAM_OPTIONS)
def keep_account_books(spark: SparkSession, args: Namespace) -> None:
    """Maintain each account's current orders, trades and positions as checkpointed state."""
    _run_stream(spark, args, books.keep_books, TABLE_SCHEMAS["account_events"])


@COMMANDS.taking(
    _CHECKPOINT_OPTION,
    required_option("--account", "whose book to print", type=int),
    required_option("--channel", "which book", choices=accounts.KEYED_CHANNELS),
    option("--id", "print only this order, trade or position"),
    option("--rows", "how many entries to print", type=int, default=50),
)
def show_account_book(spark: SparkSession, args: Namespace) -> None:
    """Print the latest entries of a book maintained by keep-account-books, even while that stream is running."""
    entries = books.AccountBooks(spark, args.checkpoint).find(
        args.account, args.channel, args.id
    )
    entries.orderBy(entries["seq"].desc()).show(args.rows, truncate=False)


@COMMANDS.taking(
    required_option("--events", "folder into which the order socket's events land"),
    required_option("--ticks", "folder into which ticks land"),
    *_RUN_OPTIONS,
    _TARGET_OPTION,
)
def value_accounts(spark: SparkSession, args: Namespace) -> None:
    """Compute each account's exposure, cumulative P&L and drawdown per minute."""
    events = landing.read_landing_stream(
        spark, args.events, TABLE_SCHEMAS["account_events"], args.format
    )
    ticks = landing.read_landing_stream(
        spark, args.ticks, TABLE_SCHEMAS["captured_ticks"], args.format
    )
    LivePnl(spark, args.target).start(
        events, ticks, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


@COMMANDS.taking(
    option("output", "what to make of the feed", choices=_FEED_OUTPUTS),
    *_FEED_OPTIONS,
    _TARGET_OPTION,
)
def follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream raw messages, lite ticks, latest quotes, minute candles, message rates or alerts from the feed to a table."""
    _run_feed_stream(spark, args, _FEED_OUTPUTS[args.output](spark, args.target).start)


@COMMANDS.taking(
    *_FEED_OPTIONS,
    _TARGET_OPTION,
    required_option("--rejects", "table of null and broken messages"),
)
def decode_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse the raw feed into typed columns."""
    _run_feed_stream(
        spark, args, relays.FeedDecoder(spark, args.target, args.rejects).start
    )


@COMMANDS.taking(*MASTER_OPTIONS, *_FEED_OPTIONS, _TARGET_OPTION)
def filter_feed(spark: SparkSession, args: Namespace) -> None:
    """Filter the feed to the subscribed symbols and channels."""
    _run_feed_stream(
        spark,
        args,
        relays.subscribed_feed(read_masters(spark, args), args.target).start,
    )


@COMMANDS.taking(
    required_option("--rules", "Parquet table of thresholds"),
    *_FEED_OPTIONS,
    _TARGET_OPTION,
)
def unsubscribe_above(spark: SparkSession, args: Namespace) -> None:
    """Forward each symbol's quotes until its price exceeds its threshold."""
    rules = read_input(spark, args.rules, "unsubscribe_rules")
    _run_feed_stream(
        spark, args, alerts.ThresholdUnsubscriber(rules, args.target).start
    )


@COMMANDS.taking(
    *_STREAM_OPTIONS, required_option("--table", "candle table"), PERIOD_OPTION
)
def upsert_replies(spark: SparkSession, args: Namespace) -> None:
    """Upsert broker responses into the candle table as they arrive."""
    table = CandleTable(spark, args.table, args.period)
    _run_stream(
        spark,
        args,
        lambda stream, config: boards.upsert_replies(stream, table, config),
        TABLE_SCHEMAS["history_responses"],
    )
