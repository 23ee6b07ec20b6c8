"""Plans for candle resampling, data quality checks and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.jobs import upkeep
from tapehouse.operators import backtest, candles, indicators
from tapehouse.sources import scratch
from tapehouse.sources.tables import read_table


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute bars into daily bars."""
    return candles.daily_bars(read_table(spark, data_dir, "stored_candles"))


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to 5-, 15- and 60-minute, weekly and monthly intervals."""
    return candles.resample(read_table(spark, data_dir, "stored_candles"))


def candle_localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's position in its symbol's history and its timestamp in each storage format."""
    return candles.localize(read_table(spark, data_dir, "stored_candles"))


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid bars to a clean table and return the validation errors of the quarantined bars."""
    output_path = scratch.new_scratch_path(spark, "validated-candles")
    return upkeep.validate_candles(
        read_table(spark, data_dir, "stored_candles"), output_path
    ).select("symbol", "ts", "faults")


def aligned_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to a common 15-minute grid, forward-filling the close."""
    return candles.align_to_grid(read_table(spark, data_dir, "stored_candles"))


def split_adjusted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust bars for stock splits inferred from overnight price gaps."""
    return candles.adjust_for_splits(read_table(spark, data_dir, "stored_candles"))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the session's cumulative volume and volume-weighted average price (VWAP) to each bar."""
    return indicators.session_vwap(read_table(spark, data_dir, "stored_candles"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical intraday volume distribution."""
    return indicators.volume_profile(read_table(spark, data_dir, "stored_candles"))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar moving average with bands at two standard deviations."""
    return indicators.bollinger_bands(read_table(spark, data_dir, "stored_candles"))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line over each symbol's full history."""
    return indicators.macd(read_table(spark, data_dir, "stored_candles"))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR)."""
    return indicators.wilder_rsi_atr(read_table(spark, data_dir, "stored_candles"))


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, rolling volatility and drawdown."""
    return indicators.returns_and_volatility(
        read_table(spark, data_dir, "stored_candles")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers, losers and most traded symbols."""
    return indicators.top_movers(read_table(spark, data_dir, "stored_candles"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the advance-decline line."""
    return indicators.market_breadth(read_table(spark, data_dir, "stored_candles"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies on each symbol's split-adjusted one-minute bars."""
    candles_df = read_table(spark, data_dir, "stored_candles")
    return backtest.backtest_crossover_grid(
        candles.adjust_for_splits(candles_df), n_rows=candles_df.count()
    )
