"""Commands that fetch historical data from the broker."""

import pkgutil
from argparse import Namespace
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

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
from tapehouse.functions.clock import IST
from tapehouse.jobs import fetch, refresh
from tapehouse.jobs.journal import BackOff, Journal
from tapehouse.jobs.loading import Loader
from tapehouse.jobs.reload import OptionReload
from tapehouse.operators import requests
from tapehouse.schemas import REQUEST_SCHEMA, REQUEST_COLUMNS
from tapehouse.sources.broker import LiveBroker, RecordedCalls, RecordedHistory
from tapehouse.sources.candle_table import CandleTable

COMMANDS = CommandRegistry()

_BROKER_OPTIONS = (
    option("--connect", "MODULE:FUNCTION that opens a connection to the broker"),
    option(
        "--recording",
        "Parquet table of recorded replies, to use in place of the broker",
    ),
    option(
        "--max-in-flight",
        "calls to the broker at one time",
        type=int,
        default=LiveBroker.max_in_flight,
    ),
    option(
        "--pause",
        "seconds to wait after each request",
        type=float,
        default=LiveBroker.pause_seconds,
    ),
    required_option("--error-log", "table to which failed requests are appended"),
)
_NOW_OPTION = option(
    "--now",
    "end of the history to fetch, in ISO format; by default the present",
    type=datetime.fromisoformat,
)
_RESUME_OPTION = option(
    "--resume",
    "where a known symbol resumes",
    choices=[mode.value for mode in requests.Resume],
    default="last-bar",
)
_JOURNAL_OPTION = option(
    "--journal",
    "folder of the journal of calls for these targets; by default beside the error log",
)
_REQUIRED_JOURNAL_OPTION = required_option(
    "--journal", "folder of the journal of calls for this target"
)
_MINUTE_REQUESTS_OPTION = option(
    "--requests", "Parquet table of one-minute requests to add to the journal"
)
_ARCHIVES_OPTION = required_option(
    "--archives", "folder whose option archives to replace"
)


def _create_broker(
    spark: SparkSession, args: Namespace, stand_in: type = RecordedHistory
):
    if bool(args.connect) == bool(args.recording):
        raise SystemExit("Give either --connect or --recording.")
    if args.connect:
        return LiveBroker(
            pkgutil.resolve_name(args.connect), args.max_in_flight, args.pause
        )
    return stand_in(read_input(spark, args.recording, "history_responses"))


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_BROKER_OPTIONS,
    _NOW_OPTION,
    option("--table", "candle table to refresh"),
    PERIOD_OPTION,
    option("--archives", "folder whose equity archives to refresh"),
    option(
        "--years",
        "history for a new symbol; by default 3 with a table and 10 without",
        type=int,
    ),
    _RESUME_OPTION,
    _JOURNAL_OPTION,
)
def refresh_equities(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh listed equities in a candle table, their archives or both."""
    default_schedule = requests.EQUITY_TABLE if args.table else requests.EQUITY_ARCHIVES
    refresh.refresh_equities(
        read_masters(spark, args),
        _create_broker(spark, args),
        args.now or datetime.now(IST),
        replace(
            default_schedule,
            years=args.years or default_schedule.years,
            resume=requests.Resume(args.resume),
        ),
        error_log=args.error_log,
        journal=args.journal,
        table=CandleTable(spark, args.table, args.period) if args.table else None,
        archive_root=args.archives,
    )


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_BROKER_OPTIONS,
    required_option("--table", "candle table to repair"),
    PERIOD_OPTION,
)
def repair_holes(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing trading days within each listed equity's history."""
    table = CandleTable(spark, args.table, args.period)
    gaps = refresh.repair_holes(
        read_masters(spark, args),
        _create_broker(spark, args),
        error_log=args.error_log,
        table=table,
    )
    gaps.groupBy().sum("n_sessions", "sessions_filled", "bars_added").show()


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_BROKER_OPTIONS,
    _NOW_OPTION,
    _ARCHIVES_OPTION,
    option(
        "--years", "history to load", type=int, default=requests.OPTION_ARCHIVES.years
    ),
    _JOURNAL_OPTION,
)
def reload_options(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each listed option's archive as soon as all its chunks are fetched. Rerun to resume an interrupted load."""
    refresh.reload_options(
        read_masters(spark, args),
        _create_broker(spark, args),
        args.now or datetime.now(IST),
        replace(requests.OPTION_ARCHIVES, years=args.years),
        error_log=args.error_log,
        archive_root=args.archives,
        journal=args.journal,
    )


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_BROKER_OPTIONS,
    required_option("--folder", "where the raw replies are kept"),
    option(
        "--today",
        "the day after the last one to fetch; by default today",
        type=date.fromisoformat,
    ),
    option("--years", "history to load", type=int, default=10),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Fetch the history of listed equities in date chunks and store the raw responses as JSON."""
    masters = read_masters(spark, args)
    today = args.today or datetime.now(IST).date()
    chunks = fetch.backfill_by_dates(
        masters,
        _create_broker(spark, args),
        today,
        folder=args.folder,
        error_log=args.error_log,
        years=args.years,
    )
    chunks.groupBy("status").count().show()


@COMMANDS.taking(
    *_BROKER_OPTIONS,
    required_option(
        "--requests",
        "Parquet table of requests, such as the error log of an earlier run",
    ),
    required_option("--target", "table to which successful replies are appended"),
)
def fetch_requests(spark: SparkSession, args: Namespace) -> None:
    """Send a table of history requests to the broker."""
    requests_df = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    results = fetch.fetch_requests(
        requests_df,
        _create_broker(spark, args, RecordedCalls),
        target=args.target,
        error_log=args.error_log,
    )
    results.groupBy("status").count().show()


@COMMANDS.taking(
    *MASTER_OPTIONS,
    *_BROKER_OPTIONS,
    *DATABASE_OPTIONS,
    _NOW_OPTION,
    _RESUME_OPTION,
    _JOURNAL_OPTION,
    option(
        "--years",
        "history for a new symbol",
        type=int,
        default=requests.EQUITY_TABLE.years,
    ),
    option(
        "--resolutions",
        "KIND=RESOLUTION for each kind of symbol",
        nargs="+",
        default=["equity=1", "future=D"],
    ),
)
def refresh_database(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the bars of listed symbols directly in a relational database."""
    base_schedule = requests.Schedule(args.years, requests.Resume(args.resume))
    kind_resolutions = (entry.split("=") for entry in args.resolutions)
    refresh.refresh_database(
        read_masters(spark, args),
        _create_broker(spark, args),
        args.now or datetime.now(IST),
        {
            kind: replace(base_schedule, resolution=resolution)
            for kind, resolution in kind_resolutions
        },
        database=open_database(spark, args),
        error_log=args.error_log,
        journal=args.journal,
    )


def _read_minute_requests(spark: SparkSession, args: Namespace) -> DataFrame | None:
    requests_df = (
        spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
        if args.requests
        else None
    )
    if (
        requests_df is not None
        and not requests_df.filter("resolution != '1'").isEmpty()
    ):
        raise SystemExit("The candle table and the archives hold one-minute bars only.")
    return requests_df


@COMMANDS.taking(
    *_BROKER_OPTIONS,
    _MINUTE_REQUESTS_OPTION,
    _REQUIRED_JOURNAL_OPTION,
    required_option("--table", "candle table to fill"),
    PERIOD_OPTION,
    option(
        "--patient",
        "rest requests that keep failing, and retire those that others cover",
        action="store_true",
    ),
)
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load the requested history into the candle table. Rerun to resume an interrupted load or retry failed requests."""
    table = CandleTable(spark, args.table, args.period)
    broker = _create_broker(spark, args, RecordedCalls)
    journal = Journal(spark, args.journal)
    backoff = BackOff() if args.patient else None
    Loader(broker, journal, table.upsert, args.error_log, backoff).run(
        _read_minute_requests(spark, args)
    )
    if args.patient:
        journal.retire_covered()
    journal.read().groupBy("finished", "superseded").count().show()


@COMMANDS.taking(
    *_BROKER_OPTIONS,
    _MINUTE_REQUESTS_OPTION,
    _REQUIRED_JOURNAL_OPTION,
    _ARCHIVES_OPTION,
)
def load_options(spark: SparkSession, args: Namespace) -> None:
    """Overwrite option archives from a table of requests. If none is given, resume the journal's pending requests."""
    broker = _create_broker(spark, args, RecordedCalls)
    reload_job = OptionReload(
        broker, Journal(spark, args.journal), args.archives, args.error_log
    )
    reload_job.run(_read_minute_requests(spark, args))
    reload_job.status().groupBy("status").count().show()


@COMMANDS.taking(
    _REQUIRED_JOURNAL_OPTION,
    option("--rows", "how many requests to print", type=int, default=50),
)
def show_backlog(spark: SparkSession, args: Namespace) -> None:
    """Print a journal's pending requests, ordered by descending failure count."""
    backlog = (
        Journal(spark, args.journal)
        .open_requests()
        .select(*REQUEST_COLUMNS, "n_failures", "last_run")
    )
    backlog.orderBy(backlog["n_failures"].desc(), *REQUEST_COLUMNS).show(
        args.rows, truncate=False
    )


@COMMANDS.taking(
    _REQUIRED_JOURNAL_OPTION,
    required_option("--target", "new journal, to be given to the job from now on"),
)
def compact_journal(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted journal, dropping superseded requests and the staged bars of completed options."""
    refresh.compact_journal(Journal(spark, args.journal), args.target)
