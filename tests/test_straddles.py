from datetime import time

import pytest

from tapehouse.operators import straddles
from tests.support import assert_rows_equal, make_flat_bar, frame, ist

TRADE_DATE = "2025-03-04"
INDEX_CLOSES = [
    make_flat_bar("NSE:X-INDEX", ist(f"{TRADE_DATE} {bar_time}"), close, 0)
    for bar_time, close in (("09:29", 105), ("09:30", 500))
]


def bar(contract, bar_time, *prices, day=TRADE_DATE):
    """Build an option bar from open, high and close prices, or from a single price used for all three."""
    open_, high, close = prices * 3 if len(prices) == 1 else prices
    return (
        f"NSE:X{contract}",
        ist(f"{day} {bar_time}"),
        open_,
        high,
        min(open_, close),
        close,
        1.0,
    )


def pair(stem, *bar_times, day=TRADE_DATE):
    return [
        bar(stem + side, bar_time, 10, day=day)
        for side in ("CE", "PE")
        for bar_time in bar_times
    ]


def run_backtest(spark, option_bars, shares=(), index_bars=INDEX_CLOSES, stops=(50,)):
    spots_df = straddles.entry_spots(
        *(frame(spark, "stored_candles", rows) for rows in (shares, index_bars)),
        [time(9, 30)],
    )
    return straddles.backtest_short_straddles(
        frame(spark, "stored_candles", option_bars), spots_df, stops
    )


@pytest.mark.parametrize(
    ("others", "stem"),
    [
        (pair("25306900", "09:20", "10:00"), "25306900"),
        (pair("25MAR100", "09:20", "10:00"), "25MAR100"),
        (pair("25MAR500", "09:20", "10:00"), "25MAR110"),
        (pair("25303105", "09:20", "10:00"), "25MAR110"),
        (
            pair("25MAR105", "09:00", "09:30") + [bar("25MAR105CE", "09:20", 10)],
            "25MAR110",
        ),
    ],
    ids=[
        "earlier expiry",
        "equally near",
        "spot known too late",
        "expired",
        "one side traded",
    ],
)
def test_selects_straddle_by_nearest_expiry_and_strike(spark, others, stem):
    legs_df = run_backtest(spark, pair("25MAR110", "09:20", "10:00") + others)
    assert_rows_equal(
        legs_df.select("symbol"), [(f"NSE:X{stem}{side}",) for side in ("CE", "PE")]
    )


def test_stop_loss_fills_at_stop_price_or_worse_open(spark):
    call_bars = [
        bar("25MAR100CE", *bar_args)
        for bar_args in (("09:30", 10, 13, 12), ("11:00", 17, 18, 9), ("15:30", 99))
    ]
    legs_df = run_backtest(
        spark, pair("25MAR100", "09:20") + call_bars, stops=(25, 50, 100)
    )
    expected = [
        (25, 10, True, 12.5, -2.5),
        (50, 10, True, 17, -7),
        (100, 10, False, 9, 1),
    ]
    assert_rows_equal(
        legs_df.select("stop_pct", "sell_price", "stopped", "buy_price", "pnl"),
        expected,
    )


def test_total_pnl_accumulates_over_both_legs_and_dates_with_spot_price(spark):
    days = [TRADE_DATE, "2025-03-05", "2025-03-06"]
    option_bars = [row for day in days for row in pair("25MAR100", "09:20", day=day)]
    for side, close in (("CE", 9), ("PE", 6)):
        option_bars += [
            bar(f"25MAR100{side}", "09:31", 10, 10, close, day=day) for day in days
        ]
    legs_df = run_backtest(
        spark,
        option_bars,
        shares=[make_flat_bar("NSE:X-EQ", ist(f"{days[2]} 09:15"), 100)],
    )
    assert_rows_equal(
        legs_df.selectExpr("day(trade_date)", "pnl", "total_pnl"),
        [(4, 1, 5), (4, 4, 5), (6, 1, 10), (6, 4, 10)],
    )
