"""Plans for tick table maintenance and market microstructure analysis."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.jobs import upkeep
from tapehouse.operators import feed_health, microstructure
from tapehouse.sources import scratch
from tapehouse.sources.tables import read_table


def tick_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ticks with consecutive duplicates removed and new IDs assigned."""
    compacted_df = upkeep.compact_ticks(
        read_table(spark, data_dir, "captured_ticks"),
        scratch.new_scratch_path(spark, "ticks"),
    )
    return compacted_df.select(
        "tick_id", "symbol", "id", "recv_ts", "trade_date", "ltp", "n_copies"
    )


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ticks with an invalid price, volume or order book and return their validation errors."""
    quarantine_path = scratch.new_scratch_path(spark, "quarantined-ticks")
    quarantined_df = upkeep.quarantine_ticks(
        read_table(spark, data_dir, "captured_ticks"), quarantine_path
    )
    return quarantined_df.select("tick_id", "symbol", "faults")


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols per 15-minute window and cumulatively per day, to detect dropped subscriptions."""
    ticks_df = read_table(spark, data_dir, "captured_ticks").select("symbol", "recv_ts")
    index_ticks_df = read_table(spark, data_dir, "index_ticks").select(
        "symbol", "recv_ts"
    )
    return feed_health.estimate_active_symbols(ticks_df.union(index_ticks_df))


def spread_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted spread, order book depth and bid share per symbol and day."""
    return microstructure.spread_and_depth(
        read_table(spark, data_dir, "captured_ticks")
    )


def signed_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer-initiated and seller-initiated volume per symbol and five-minute window."""
    return microstructure.signed_order_flow(
        read_table(spark, data_dir, "captured_ticks")
    )


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each futures tick's basis against the latest price of its underlying."""
    ticks_df = read_table(spark, data_dir, "captured_ticks")
    return microstructure.futures_basis(
        ticks_df, read_table(spark, data_dir, "index_ticks")
    )


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intraday beta of each equity and future to the benchmark index."""
    ticks_df = read_table(spark, data_dir, "captured_ticks")
    return microstructure.index_beta(
        ticks_df, read_table(spark, data_dir, "index_ticks")
    )
