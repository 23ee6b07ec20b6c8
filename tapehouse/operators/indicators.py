"""Technical indicators and market statistics computed from valid bars."""

from pyspark.sql import DataFrame

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators.candles import DAILY_WINDOW, daily_bars, filter_valid_bars
from tapehouse.operators.smoothing import ema_warmup_rows, with_exponential_averages
from tapehouse.operators.timeline import Timeline

SESSIONS_PER_YEAR = 252


def session_vwap(candles: DataFrame) -> DataFrame:
    """Return each bar's cumulative volume and volume-weighted typical price since the start of its date."""
    bars = filter_valid_bars(candles).selectExpr(
        "symbol",
        "trade_date",
        "ts",
        "volume",
        "(high + low + close) / 3 * volume AS turnover",
    )
    # Window partitions stay small: a symbol has only a few hundred bars a day.
    day_window = (
        "OVER (PARTITION BY symbol, trade_date ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = bars.select(
        "*",
        *aliased_columns(
            day_volume=f"sum(volume) {day_window}",
            day_turnover=f"sum(turnover) {day_window}",
        ),
    )
    return running_totals.selectExpr(
        "symbol", "ts", "day_volume", "try_divide(day_turnover, day_volume) AS vwap"
    )


def volume_profile(candles: DataFrame) -> DataFrame:
    """Return the mean and median share of each symbol's daily volume per quarter hour of the session."""
    slot_volumes = ", ".join(
        f"sum(if(slot = {slot}, volume, 0))"
        for slot in range(clock.SESSION_QUARTER_HOURS)
    )
    return (
        filter_valid_bars(candles)
        .filter(clock.in_session("ts"))
        .select(
            "*", *aliased_columns(slot=clock.session_slot("ts", clock.QUARTER_HOUR))
        )
        .groupBy("symbol", "trade_date")
        .agg(
            *aliased_columns(day_volume="sum(volume)", volumes=f"array({slot_volumes})")
        )
        .filter("day_volume > 0")
        .selectExpr("symbol", "day_volume", "posexplode(volumes) AS (slot, volume)")
        .groupBy("symbol", "slot")
        .agg(
            *aliased_columns(
                n_days="count(*)",
                mean_share="avg(volume / day_volume)",
                median_share="median(volume / day_volume)",
            )
        )
    )


def _close_price_blocks(candles: DataFrame, n_lookback: int) -> DataFrame:
    closes = filter_valid_bars(candles).select("symbol", "ts", "close")
    return Timeline.of(
        closes, ["symbol"], ["ts"], n_rows=candles.count()
    ).blocks_with_history(n_lookback)


def bollinger_bands(
    candles: DataFrame, n_bars: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Return the ``n_bars`` moving average of the close with upper and lower bands; null until the window is full."""
    window_spec = "PARTITION BY symbol, block ORDER BY ts"
    rolling_window = f"OVER ({window_spec} ROWS {n_bars - 1} PRECEDING)"
    bands = aliased_columns(
        upper_band="middle_band + width", lower_band="middle_band - width"
    )
    return (
        _close_price_blocks(candles, n_bars - 1)
        .select(
            "*",
            *aliased_columns(
                middle_band=f"if(row_number() OVER ({window_spec}) >= {n_bars}, avg(close) {rolling_window}, NULL)",
                width=f"{deviations}D * stddev_pop(close) {rolling_window}",
            ),
        )
        .filter("NOT is_history")
        .select("symbol", "ts", "close", "middle_band", *bands)
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Return the fast and slow EMAs of the close, the MACD and the signal line over each symbol's full history.

    Long histories are smoothed in blocks, each with enough warm-up bars that older ones have negligible weight.
    """
    fast_alpha, slow_alpha, signal_alpha = alphas = [
        2 / (span + 1) for span in (fast, slow, signal)
    ]
    # The EMA is linear, so the EMA of the difference equals the difference of the EMAs.
    smoothed = with_exponential_averages(
        _close_price_blocks(candles, ema_warmup_rows(min(alphas))),
        ["symbol", "block"],
        "ts",
        ema_fast=("close", fast_alpha),
        ema_slow=("close", slow_alpha),
        signal_fast=("ema_fast", signal_alpha),
        signal_slow=("ema_slow", signal_alpha),
    )
    return smoothed.filter("NOT is_history").select(
        "symbol",
        "ts",
        "ema_fast",
        "ema_slow",
        *aliased_columns(
            macd="ema_fast - ema_slow", signal_line="signal_fast - signal_slow"
        ),
    )


def wilder_rsi_atr(candles: DataFrame, n_days: int = 14) -> DataFrame:
    """Return the relative strength index and average true range of daily bars, using Wilder's smoothing."""
    metrics = {
        "gain": "greatest(close - previous, 0)",
        "loss": "greatest(previous - close, 0)",
        "true_range": "greatest(high, previous) - least(low, previous)",
    }
    # Seed the smoothing with the simple average of the first ``n_days`` values; earlier rows are null.
    seeded_metrics = {name: f"""CASE
            WHEN day_no > {n_days} THEN {expr}
            WHEN day_no = {n_days} THEN avg(if(day_no > 0, {expr}, NULL)) OVER ({DAILY_WINDOW} ROWS UNBOUNDED PRECEDING)
        END""" for name, expr in metrics.items()}
    daily = (
        daily_bars(candles)
        .select(
            "*",
            *aliased_columns(
                previous=f"lag(close) OVER ({DAILY_WINDOW})",
                day_no=f"row_number() OVER ({DAILY_WINDOW}) - 1",
            ),
        )
        .select("symbol", "trade_date", "close", *aliased_columns(**seeded_metrics))
    )
    smoothed = with_exponential_averages(
        daily,
        ["symbol"],
        "trade_date",
        **{f"mean_{name}": (name, 1 / n_days) for name in metrics},
    )
    rsi = "if(mean_gain + mean_loss = 0, 50, 100 * mean_gain / (mean_gain + mean_loss))"
    return smoothed.select(
        "symbol",
        "trade_date",
        "close",
        *aliased_columns(rsi=rsi, atr="mean_true_range"),
    )


def returns_and_volatility(candles: DataFrame, n_days: int = 20) -> DataFrame:
    """Return daily log returns, annualised volatility over ``n_days``, and drawdown from the highest close to date."""
    rolling_window = f"OVER ({DAILY_WINDOW} ROWS {n_days - 1} PRECEDING)"
    volatility = f"if(count(log_return) {rolling_window} = {n_days}, stddev_samp(log_return) {rolling_window}, NULL)"
    return (
        daily_bars(candles)
        .select(
            "symbol",
            "trade_date",
            "close",
            *aliased_columns(
                log_return=f"ln(close / lag(close) OVER ({DAILY_WINDOW}))"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                volatility=f"{volatility} * sqrt({SESSIONS_PER_YEAR})",
                drawdown=f"1 - close / max(close) OVER ({DAILY_WINDOW} ROWS UNBOUNDED PRECEDING)",
            ),
        )
    )


def top_movers(candles: DataFrame, n: int = 5) -> DataFrame:
    """Return each date's top ``n`` gainers, losers and most traded symbols.

    Spark applies the rank limit in every task before the shuffle, so no partition receives all of a date's symbols.
    """
    leaderboards = "stack(3, 'gainers', price_change, 'losers', -price_change, 'volume', volume) AS (board, score)"
    rank_expr = "row_number() OVER (PARTITION BY trade_date, board ORDER BY score DESC, symbol) AS place"
    return (
        daily_bars(candles)
        .select(
            "*",
            *aliased_columns(
                price_change=f"close / lag(close) OVER ({DAILY_WINDOW}) - 1"
            ),
        )
        .selectExpr("*", leaderboards)
        .filter("score > 0")
        .selectExpr(
            "trade_date",
            "board",
            rank_expr,
            "symbol",
            "close",
            "price_change",
            "volume",
        )
        .filter(f"place <= {n}")
    )


def market_breadth(candles: DataFrame, n_days: int = 20) -> DataFrame:
    """Return daily counts of advances, declines and new ``n_days`` highs and lows, with the advance-decline line."""
    lookback_window = (
        f"OVER ({DAILY_WINDOW} ROWS BETWEEN {n_days} PRECEDING AND 1 PRECEDING)"
    )
    daily = daily_bars(candles).select(
        "trade_date",
        "close",
        *aliased_columns(
            previous=f"lag(close) OVER ({DAILY_WINDOW})",
            seasoned=f"count(*) {lookback_window} = {n_days}",
            ceiling=f"max(close) {lookback_window}",
            floor=f"min(close) {lookback_window}",
        ),
    )
    daily_counts = daily.groupBy("trade_date").agg(
        *aliased_columns(
            n_symbols="count(*)",
            n_up="count_if(close > previous)",
            n_down="count_if(close < previous)",
            n_flat="count_if(close = previous)",
            n_new_highs="count_if(seasoned AND close > ceiling)",
            n_new_lows="count_if(seasoned AND close < floor)",
        )
    )
    # An unpartitioned window is safe here because only one row per date remains.
    return daily_counts.select(
        "*",
        *aliased_columns(
            advance_decline="sum(n_up - n_down) OVER (ORDER BY trade_date)"
        ),
    )
