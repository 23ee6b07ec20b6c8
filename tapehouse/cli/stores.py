"""Commands that move stored history between archives, files, the candle table and a database."""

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
from tapehouse.jobs import publish as publishing
from tapehouse.jobs import upkeep
from tapehouse.operators import universe
from tapehouse.sources import archives, candle_csv
from tapehouse.sources.archives import Archives
from tapehouse.sources.candle_table import CandleTable
from tapehouse.streaming import capture

COMMANDS = CommandRegistry()

_ARCHIVES_OPTION = required_option(
    "--archives", "folder that holds equity/ and options/"
)
_TABLE_OPTION = required_option("--table", "candle table")


@COMMANDS.taking(
    *MASTER_OPTIONS,
    _ARCHIVES_OPTION,
    required_option("--report", "new table for the findings"),
)
def audit_archives(spark: SparkSession, args: Namespace) -> None:
    """Report missing or corrupt archives."""
    symbols = universe.listed(read_masters(spark, args), *archives.FOLDER_OF_KIND)
    archives.audit(Archives.in_folder(spark, args.archives), symbols).write.parquet(
        args.report
    )


@COMMANDS.taking(
    _ARCHIVES_OPTION,
    required_option("--target", "new Parquet table"),
    required_option("--report", "new table of unreadable files"),
)
def import_archives(spark: SparkSession, args: Namespace) -> None:
    """Load all readable archives into one Parquet table."""
    upkeep.import_archives(
        Archives.in_folder(spark, args.archives), args.target, args.report
    )


@COMMANDS.taking(
    required_option("--candles", "Parquet table with one row per symbol and time"),
    _TABLE_OPTION,
    PERIOD_OPTION,
)
def upsert_candles(spark: SparkSession, args: Namespace) -> None:
    """Upsert bars into the candle table, creating it if it does not exist."""
    CandleTable(spark, args.table, args.period).upsert(
        read_input(spark, args.candles, "stored_candles")
    )


@COMMANDS.taking(
    _TABLE_OPTION,
    required_option("--target", "new candle table"),
    PERIOD_OPTION,
    option(
        "--drop-reply-ids",
        "let any later reply overwrite the bars, however it is numbered",
        action="store_true",
    ),
)
def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Write a new candle table with only the current version of each bar."""
    CandleTable(spark, args.table).compact_into(
        args.target, args.period, keep_reply_ids=not args.drop_reply_ids
    )


@COMMANDS.taking(
    required_option("--ticks", "table of a stopped capture"),
    required_option("--target", "new tick table"),
)
def compact_capture(spark: SparkSession, args: Namespace) -> None:
    """Compact captured ticks into a new table with fewer files, sorted by symbol and excluding retracted ticks."""
    capture.stored_tick_table(spark, args.ticks).compact_into(args.target)


@COMMANDS.taking(_TABLE_OPTION, _ARCHIVES_OPTION)
def export_archives(spark: SparkSession, args: Namespace) -> None:
    """Export the candle table as one tar.gz per symbol."""
    archives.write(
        CandleTable(spark, args.table).read(), args.archives, archives.EQUITY
    )


@COMMANDS.taking(_TABLE_OPTION, required_option("--folder", "where the files go"))
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the candle table as one CSV per symbol."""
    candle_csv.write_plain_csv(CandleTable(spark, args.table).read(), args.folder)


@COMMANDS.taking(
    *DATABASE_OPTIONS,
    option("--table", "candle table to upsert"),
    option("--ticks", "Parquet table of equity and futures ticks to append"),
    option("--index-ticks", "Parquet table of index ticks to append"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish candles and ticks to a relational database."""
    database = open_database(spark, args)
    if args.table:
        publishing.candles_in(database).upsert(CandleTable(spark, args.table).read())
    if args.ticks:
        publishing.ticks_in(database).insert_missing(
            capture.read_ticks(spark, args.ticks)
        )
    if args.index_ticks:
        publishing.index_ticks_in(database).insert_missing(
            capture.read_ticks(spark, args.index_ticks)
        )
