"""Plans that build option chains, implied volatilities and continuous futures from fetched bars."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import tickers
from tapehouse.models import surface, surface_trial
from tapehouse.operators import derivatives, replies, straddles, universe
from tapehouse.sources.tables import read_table


def _load_option_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.extract_latest_bars(
        read_table(spark, data_dir, "history_responses").filter(
            tickers.is_option("symbol")
        )
    )


def option_chain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily option chain, pairing the call and put at each strike."""
    return derivatives.daily_chain(_load_option_bars(spark, data_dir))


def option_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied volatility of each equity option's last trade per day."""
    trades_df = derivatives.last_trades_with_spot(
        _load_option_bars(spark, data_dir),
        read_table(spark, data_dir, "stored_candles"),
    )
    implied_vol_df = derivatives.with_implied_volatility(trades_df)
    return implied_vol_df.select(
        "symbol", "trade_date", "ts", "price", "spot", "years", "status", "implied_vol"
    )


def volatility_surface_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility surface per underlying and day, then price held-out trades and every option at the close."""
    candle_dfs = (
        read_table(spark, data_dir, name)
        for name in ("stored_candles", "index_candles")
    )
    spots_df = surface_trial.spot_prices(*candle_dfs)
    listed_df = universe.listed(read_table(spark, data_dir, "symbol_masters"), "option")
    return surface_trial.price_out_of_sample(
        surface_trial.trades(_load_option_bars(spark, data_dir), spots_df),
        listed_df,
        spots_df,
    )


def option_ladder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all active equity and index options at the close, traded or not, using an arbitrage-free surface."""
    candle_dfs = (
        read_table(spark, data_dir, name)
        for name in ("stored_candles", "index_candles")
    )
    listed_df = universe.listed(read_table(spark, data_dir, "symbol_masters"), "option")
    return surface.price_live_options(
        _load_option_bars(spark, data_dir),
        surface.underlying_bars(*candle_dfs),
        listed_df,
    )


def option_straddle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily at-the-money short straddles for three entry times and three stop-loss levels."""
    candle_dfs = (
        read_table(spark, data_dir, name)
        for name in ("stored_candles", "index_candles")
    )
    return straddles.backtest_short_straddles(
        _load_option_bars(spark, data_dir), straddles.entry_spots(*candle_dfs)
    )


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one back-adjusted continuous daily series per underlying from monthly futures contracts."""
    daily_bars_df = replies.extract_latest_bars(
        read_table(spark, data_dir, "history_responses"), resolution="D"
    )
    return derivatives.continuous_futures(daily_bars_df)
