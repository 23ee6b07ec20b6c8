"""One-day value at risk (VaR) of each account's open positions, by historical simulation."""

from pyspark.sql import DataFrame

from tapehouse.functions import book, clock, aliased_columns
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.operators.accounts import valid_trades
from tapehouse.operators.candles import (
    DAILY_WINDOW,
    adjust_for_splits,
    filter_valid_bars,
)
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.scratch import materialize


def mark_positions_to_market(events: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return ``account_id, symbol, value`` per open position, valued at the latest two-sided mid price.

    ``value`` is null if the symbol has no mid price.
    """
    positions = (
        valid_trades(events)
        .groupBy("account_id", "symbol")
        .agg(*aliased_columns(net="sum(side * qty)"))
    )
    mid_prices = (
        ticks.filter(IS_TWO_SIDED_BOOK)
        .groupBy("symbol")
        .agg(*aliased_columns(mid=f"max_by({book.MID_PRICE}, tick_id)"))
    )
    priced_positions = lookup_join(positions.filter("net != 0"), mid_prices, ["symbol"])
    return priced_positions.selectExpr("account_id", "symbol", "net * mid AS value")


def daily_returns(minute_bars: DataFrame, futures_daily_bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns as ``symbol, trade_date, gain``.

    Futures use their daily bars; all other symbols use split-adjusted minute bars.
    """
    is_future = "endswith(symbol, 'FUT')"
    equity_bars = adjust_for_splits(minute_bars.filter(f"NOT {is_future}")).select(
        "symbol", "ts", "close"
    )
    bars = equity_bars.union(
        filter_valid_bars(futures_daily_bars.filter(is_future)).select(
            "symbol", "ts", "close"
        )
    )
    closes = bars.groupBy(
        "symbol", *aliased_columns(trade_date=clock.trade_date("ts"))
    ).agg(*aliased_columns(close="max_by(close, ts)"))
    returns = closes.select(
        "symbol",
        "trade_date",
        *aliased_columns(gain=f"close / lag(close) OVER ({DAILY_WINDOW}) - 1"),
    )
    return returns.filter("gain IS NOT NULL")


def value_at_risk(
    positions: DataFrame, returns: DataFrame, return_period_days: int = 20
) -> DataFrame:
    """Return each account's position summary, historical VaR and expected shortfall.

    The tail is the worst ``1 / return_period_days`` of scenarios, so the default gives 95% VaR. A day is a scenario
    if at least one priced position has a return on it. Both metrics are null if there are no scenarios.
    """
    positions = materialize(positions, "positions")
    losses = (
        lookup_join(positions.filter("value IS NOT NULL"), returns, ["symbol"], "inner")
        .groupBy("account_id", "trade_date")
        .agg(*aliased_columns(loss="-sum(value * gain)"))
    )
    # Each window partition holds only one row per date.
    account_window = "PARTITION BY account_id"
    tail_metrics = (
        losses.select(
            "*",
            *aliased_columns(
                place=f"row_number() OVER ({account_window} ORDER BY loss DESC)",
                n=f"count(*) OVER ({account_window})",
            ),
        )
        .filter(f"(place - 1) * {return_period_days} < n")
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                n_scenarios="max(n)",
                value_at_risk="min(loss)",
                expected_shortfall="avg(loss)",
            )
        )
    )
    position_aggs = aliased_columns(
        n_positions="count(*)",
        n_unpriced="count_if(value IS NULL)",
        net_value="coalesce(sum(value), 0)",
    )
    return (
        positions.groupBy("account_id")
        .agg(*position_aggs)
        .join(tail_metrics, "account_id", "left")
        .fillna({"n_scenarios": 0})
    )
