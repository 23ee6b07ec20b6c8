"""Plans for symbol listings, ticker parsing and per-symbol storage."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import universe
from tapehouse.sources import scratch
from tapehouse.sources.tables import read_table


def master_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tickers from each repaired master file in file order, quarantining unreadable files."""
    masters_df = read_table(spark, data_dir, "symbol_masters")
    scratch.quarantine(universe.unreadable_masters(masters_df), "unreadable-masters")
    return universe.scan_masters(masters_df)


def symbol_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed equities, indices, futures and options with their processing order."""
    listed_df = universe.listed(read_table(spark, data_dir, "symbol_masters"))
    return universe.assign_processing_order(listed_df)


def universe_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five symbols of each instrument type, as a smoke test before a long run."""
    return universe.first_n_per_kind(
        universe.listed(read_table(spark, data_dir, "symbol_masters"))
    )


def option_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listed option tickers into underlying, expiry, strike and option type, flagging unparseable ones."""
    return universe.parse_option_tickers(
        universe.listed(read_table(spark, data_dir, "symbol_masters"), "option")
    )


def storage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ticker's file and table names, flagging collisions with other tickers."""
    return universe.storage_names(
        universe.scan_masters(read_table(spark, data_dir, "symbol_masters"))
    )
