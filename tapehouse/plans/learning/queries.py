"""Plans for return correlation, clustering, factor analysis, segmentation, forecasting and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import bad_ticks, factors, liquidity, next_move, volume_forecast
from tapehouse.operators import correlation
from tapehouse.sources.tables import read_table


def _read_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.build_return_series(
        read_table(spark, data_dir, "stored_candles")
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five most correlated peers by daily return."""
    return correlation.correlated_peers(_read_return_series(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated returns."""
    return correlation.correlation_clusters(_read_return_series(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the top three common factors of daily returns."""
    return factors.compute_factor_loadings(_read_return_series(spark, data_dir))


def liquidity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity segments by activity, spread and depth."""
    return liquidity.segment_symbols(read_table(spark, data_dir, "captured_ticks"))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next mid-price move is up for the last day's ticks."""
    return next_move.score_last_day(read_table(spark, data_dir, "captured_ticks"))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's actual volume for the last ten trading days, with forecasts based on earlier days."""
    return volume_forecast.forecast_last_days(
        read_table(spark, data_dir, "stored_candles")
    )


def bad_tick_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score, relative to its symbol's baseline, for each tick that passes rule-based validation."""
    return bad_ticks.detect(
        read_table(spark, data_dir, "captured_ticks"),
        read_table(spark, data_dir, "index_ticks"),
    )
