"""Command registration and shared CLI options."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sources import downloads
from tapehouse.sources.candle_table import PERIODS
from tapehouse.sources.database import Database

Command = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]


def option(flag: str, text: str, **kwargs) -> Option:
    """Define a CLI argument with help ``text``; ``kwargs`` are passed to ``add_argument``."""
    return flag, {
        "help": text + (" (default: %(default)s)" if "default" in kwargs else ""),
        **kwargs,
    }


def required_option(flag: str, text: str, **kwargs) -> Option:
    """Define a required CLI argument."""
    return option(flag, text, required=True, **kwargs)


class CommandRegistry:
    """Registry of a module's commands. Each function's name becomes the subcommand and its docstring the help text."""

    def __init__(self):
        self._commands: list[tuple[Command, tuple[Option, ...]]] = []

    def taking(self, *options: Option) -> Callable[[Command], Command]:
        """Return a decorator that registers a command with the given options."""

        def register(command: Command) -> Command:
            self._commands.append((command, options))
            return command

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for command, options in self._commands:
            help_text = inspect.getdoc(command)
            parser = subparsers.add_parser(
                command.__name__.replace("_", "-"),
                help=help_text,
                description=help_text,
            )
            parser.set_defaults(run=command)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


MASTER_OPTIONS = (
    option("--masters", "Parquet table of symbol masters"),
    option("--cash-master", "downloaded JSON master file or files of the cash segment"),
    option(
        "--derivatives-master",
        "downloaded JSON master file or files of the derivatives segment",
    ),
)
PERIOD_OPTION = option(
    "--period",
    "time span of one folder of the candle table",
    choices=PERIODS,
    default="day",
)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet table using the schema of the named input table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_masters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and union all symbol masters specified through ``MASTER_OPTIONS``."""
    segment_paths = {"CM": args.cash_master, "FO": args.derivatives_master}
    dfs = [
        downloads.read_master_files(spark, path, segment)
        for segment, path in segment_paths.items()
        if path
    ]
    if args.masters:
        dfs.append(read_input(spark, args.masters, "symbol_masters"))
    if not dfs:
        raise SystemExit("Give --masters, --cash-master or --derivatives-master.")
    return reduce(DataFrame.unionByName, dfs)


DATABASE_OPTIONS = (
    required_option("--url", "JDBC URL of the database"),
    option(
        "--connections",
        "connections to open at one time",
        type=int,
        default=Database.connections,
    ),
)


def open_database(spark: SparkSession, args: Namespace) -> Database:
    """Return the database configured through ``DATABASE_OPTIONS``."""
    return Database(spark, args.url, connections=args.connections)
