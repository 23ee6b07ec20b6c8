"""Command that runs a predefined query plan."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tapehouse.cli.options import CommandRegistry, option, required_option
from tapehouse.plans.catalog import discover_plans

COMMANDS = CommandRegistry()

_PLANS = discover_plans()


@COMMANDS.taking(
    option("name", "one of: %(choices)s", choices=sorted(_PLANS), metavar="NAME"),
    required_option("--data", "folder of the input tables"),
    option(
        "--target",
        "new Parquet table for the result; without it the first rows are shown",
    ),
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query plan against a data directory."""
    result = _PLANS[args.name](spark, args.data)
    if args.target:
        result.write.parquet(args.target)
    else:
        result.show(truncate=False)
