"""Command-line interface: ``python -m tapehouse COMMAND --help``."""

import argparse
import logging
from collections.abc import Sequence

from tapehouse.cli import history, reports, stores, streams
from tapehouse.session import get_spark_session
from tapehouse.sources import scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tapehouse", description="Exchange market data on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (history, stores, streams, reports):
        module.COMMANDS.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    with scratch.temporary_copies():
        args.run(get_spark_session(args.master), args)
