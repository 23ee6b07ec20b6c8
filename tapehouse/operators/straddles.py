"""Backtest a daily at-the-money short straddle with a stop loss on each leg.

Every step is an aggregation or an equi-join by underlying, date and entry time, so the main index's options are
distributed across tasks without causing skew.
"""

from collections.abc import Callable, Sequence
from datetime import time

from pyspark.sql import DataFrame

from tapehouse.functions import clock, aliased_columns, quoted, tickers
from tapehouse.operators.candles import filter_valid_bars
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.scratch import materialize

ENTRY_TIMES = (time(9, 30), time(11), time(13))
STOP_PERCENTS = (25, 50, 100)

# Price comparison tolerance, in decimal places.
_TOLERANCE_DIGITS = 6
_DAY_RULE_KEYS = ("underlying", "trade_date", "entry_time")


def _explode_entry_times(df: DataFrame, entry_times: Sequence[time]) -> DataFrame:
    entry_structs = (
        f"named_struct('entry_time', '{entry_time:%H:%M}', "
        f"'entry_ts', {clock.timestamp_on_date('trade_date', entry_time.hour * clock.HOUR + entry_time.minute * clock.MINUTE)})"
        for entry_time in entry_times
    )
    return df.selectExpr("*", f"inline(array({', '.join(entry_structs)}))")


def _underlying_closes(
    candles: DataFrame, build_symbol: Callable[[str], str], is_index: bool
) -> DataFrame:
    underlying_expr = (
        f"substring(symbol, 5, length(symbol) - length({build_symbol(quoted(''))}))"
    )
    underlying_bars = filter_valid_bars(
        candles.filter(f"symbol = {build_symbol(underlying_expr)}")
    )
    return underlying_bars.select(
        *aliased_columns(underlying=underlying_expr, is_index=str(is_index)),
        "trade_date",
        "ts",
        "close",
    )


def entry_spots(
    candles: DataFrame,
    index_candles: DataFrame,
    entry_times: Sequence[time] = ENTRY_TIMES,
) -> DataFrame:
    """Return each underlying's ``spot`` price as of one minute before each entry time.

    Uses the latest index close on that day, falling back to the latest equity close.
    """
    closes = _underlying_closes(candles, tickers.equity_symbol, False).union(
        _underlying_closes(index_candles, tickers.index_symbol, True)
    )
    return (
        _explode_entry_times(closes, entry_times)
        .filter(f"ts <= {clock.add_seconds('entry_ts', -clock.MINUTE)}")
        .groupBy(*_DAY_RULE_KEYS, "entry_ts")
        .agg(*aliased_columns(spot="max_by(close, struct(is_index, ts))"))
    )


def _select_legs(bars: DataFrame, spots: DataFrame) -> DataFrame:
    """Select the call and put to sell, by nearest expiry and then by strike closest to the spot.

    Both legs must have traded before the entry time.
    """
    options = (
        bars.groupBy("symbol", "trade_date")
        .agg(*aliased_columns(first_ts="min(ts)"))
        .select(
            "*",
            *aliased_columns(
                **tickers.parse_option_symbol("symbol"),
                stem="left(symbol, length(symbol) - 2)",
            ),
        )
        .select("*", *aliased_columns(expiry=tickers.expiry_date("expiry_code")))
        .filter("expiry >= trade_date")
    )
    pairs = options.groupBy("underlying", "trade_date", "stem", "expiry", "strike").agg(
        *aliased_columns(n_sides="count(*)", both_traded="max(first_ts)")
    )
    sort_key = (
        f"struct(expiry, round(abs(strike - spot), {_TOLERANCE_DIGITS}), stem || 'CE')"
    )
    return (
        lookup_join(
            pairs.filter("n_sides = 2"), spots, ["underlying", "trade_date"], "inner"
        )
        .filter("both_traded < entry_ts")
        .groupBy(*_DAY_RULE_KEYS, "entry_ts")
        .agg(*aliased_columns(stem=f"min_by(stem, {sort_key})"))
        .select(
            *_DAY_RULE_KEYS,
            "entry_ts",
            *aliased_columns(symbol="explode(array(stem || 'CE', stem || 'PE'))"),
        )
    )


def backtest_short_straddles(
    option_bars: DataFrame,
    spots: DataFrame,
    stop_percents: Sequence[int] = STOP_PERCENTS,
) -> DataFrame:
    """Return one row per leg sold for each combination of entry time (from ``entry_spots``) and stop percentage.

    Only valid in-session bars are used, and leg selection uses only bars before the entry. A leg is sold at its first
    open at or after the entry. If a high reaches the stop, the leg is bought back at the stop price, or at that bar's
    open if higher; otherwise it exits at its last close. ``total_pnl`` is the cumulative P&L through the date, per
    underlying, entry time and stop percentage.
    """
    session_bars = filter_valid_bars(option_bars).filter(clock.in_session("ts"))
    bars = materialize(
        session_bars.select("symbol", "trade_date", "ts", "open", "high", "close"),
        "option-bars",
    )
    leg_keys = ["symbol", "trade_date", "entry_time"]
    held_bars = lookup_join(
        bars, _select_legs(bars, spots), ["symbol", "trade_date"], "inner"
    ).filter("ts >= entry_ts")
    held_bars = materialize(held_bars, "held-bars")
    stops = (
        held_bars.groupBy(*leg_keys)
        .agg(*aliased_columns(sell_price="min_by(open, ts)"))
        .select(
            "*",
            *aliased_columns(
                stop_pct=f"explode(array({', '.join(map(str, stop_percents))}))"
            ),
        )
        .select("*", *aliased_columns(stop="sell_price * (1 + stop_pct / 100)"))
    )
    trigger_open_expr = (
        f"min_by(open, ts) FILTER (WHERE high >= stop - 1e-{_TOLERANCE_DIGITS})"
    )
    buy_price_expr = (
        "if(reaching_open IS NULL, last_close, greatest(stop, reaching_open))"
    )
    # Each window partition holds only two rows per date.
    running_window = (
        "OVER (PARTITION BY underlying, entry_time, stop_pct ORDER BY trade_date)"
    )
    leg_columns = [*_DAY_RULE_KEYS, "stop_pct", "symbol", "sell_price"]
    return (
        lookup_join(held_bars, stops, leg_keys, "inner")
        .groupBy(*leg_columns, "stop")
        .agg(
            *aliased_columns(
                reaching_open=trigger_open_expr, last_close="max_by(close, ts)"
            )
        )
        .select(
            *leg_columns,
            *aliased_columns(
                stopped="reaching_open IS NOT NULL", buy_price=buy_price_expr
            ),
        )
        .select(
            "*",
            *aliased_columns(
                pnl="sell_price - buy_price",
                total_pnl=f"sum(sell_price - buy_price) {running_window}",
            ),
        )
    )
