"""Hand-computed cases and brute-force checks for the candle, account and derivatives operators."""

import json
import math
import random
from collections import defaultdict, deque
from datetime import date, timedelta

import numpy as np
import pytest

from tapehouse.operators import accounts, candles, correlation, derivatives, indicators
from tapehouse.plans import sql
from tapehouse.plans.feed.queries import feed_latency_quantiles
from tapehouse.plans.ticks.queries import active_symbols_approx
from tapehouse.session import configured
from tests.support import (
    MARKET_OPEN,
    after_open,
    assert_rows_equal,
    make_flat_bar,
    frame,
    ist,
    collect_tuples,
)


def bars(spark, rows):
    return frame(spark, "stored_candles", rows)


def test_localize_handles_session_timezone_dst_gap_and_pre_epoch_timestamps(spark):
    times = {
        "2021-05-27 12:11:25.9": 1622097685,
        "2024-03-10 02:30:00": 1710018000,
        "1969-12-31 23:59:59.5": -19801,
    }
    localized = candles.localize(
        bars(spark, [make_flat_bar("A", ist(text), 1) for text in times])
    )
    expected = [
        (
            seconds,
            f"{text[:10]}T{text[11:19]}.000000+0530",
            ist(text[:16]),
            text[:16],
            date.fromisoformat(text[:10]),
        )
        for text, seconds in times.items()
    ]
    assert_rows_equal(localized.drop("symbol", "ts", "bar_no"), expected)


def test_split_factors_compound_and_thresholds_are_exclusive(spark):
    rows = [
        make_flat_bar("A", MARKET_OPEN + timedelta(days=day), price)
        for day, price in enumerate([2000, 1000, 450, 44])
    ]
    adjusted = candles.adjust_for_splits(bars(spark, rows)).select(
        "close", "volume", "factor"
    )
    assert_rows_equal(
        adjusted, [(100, 20, 20), (100, 10, 10), (45, 10, 10), (44, 1, 1)]
    )


def test_macd_matches_ema_recurrence_across_blocks(spark, tiny_slices):
    closes = np.exp(np.random.default_rng(1).normal(0, 0.01, 25_000).cumsum()).tolist()
    fast = slow = closes[0]
    signal = 0.0
    expected = [("B", MARKET_OPEN, 7, 7, 0, 0)]
    for minute, close in enumerate(closes):
        fast = fast + (close - fast) * 2 / 13
        slow = slow + (close - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        expected.append(("A", after_open(60 * minute), fast, slow, fast - slow, signal))
    rows = [
        make_flat_bar("B", MARKET_OPEN, 7),
        *(
            make_flat_bar("A", after_open(60 * minute), close)
            for minute, close in enumerate(closes)
        ),
    ]
    assert_rows_equal(indicators.macd(bars(spark, rows)), expected, tolerance=1e-12)


def test_wilder_smoothing_starts_on_day_15_across_arrow_batches(spark):
    prices = {"FLAT": [5] * 16, "UP": [*range(1, 16), 1]}
    rows = [
        make_flat_bar(symbol, MARKET_OPEN + timedelta(days=day), price)
        for symbol, closes in prices.items()
        for day, price in enumerate(closes)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = collect_tuples(
            indicators.wilder_rsi_atr(bars(spark, rows)), "symbol", "rsi", "atr"
        )
    warmup_rows = [(symbol, None, None) for symbol in prices for _ in range(14)]
    assert_rows_equal(
        result,
        [
            *warmup_rows,
            ("FLAT", 50, 0),
            ("FLAT", 50, 0),
            ("UP", 100, 1),
            ("UP", 100 * 13 / 27, 27 / 14),
        ],
    )


def make_correlated_bars():
    """Build a chain of correlated symbols, plus identical, constant, early-moving, late-starting and short series."""
    rng = np.random.default_rng(1)
    noise = rng.normal(0, 0.01, (30, 90))
    log_returns = {
        f"CHAIN{rng.integers(1000)}-{n}": noise[n : n + 6].sum(axis=0)
        for n in range(20)
    }
    log_returns |= {
        "TWIN1": noise[27],
        "TWIN2": noise[27],
        "TWIN3": noise[27],
        "STILL": np.zeros(90),
    }
    log_returns |= {
        "EARLY": np.r_[noise[28, :30], np.zeros(60)],
        "LATE": noise[29],
        "SHORT": noise[29],
    }
    start_days = {"LATE": 40, "SHORT": 70}
    return [
        make_flat_bar(symbol, MARKET_OPEN + timedelta(days=day), price)
        for symbol, returns in log_returns.items()
        for day, price in enumerate(np.exp(returns.cumsum()).tolist())
        if day >= start_days.get(symbol, 0)
        and not (symbol.startswith("CHAIN") and rng.random() < 0.05)
    ]


def test_fifo_pnl_matches_queue_based_reference(spark, either_slicing):
    rng = random.Random(1)
    trades = [
        {
            "id": n,
            "symbol": "A",
            "side": rng.choice([1, -1]),
            "qty": rng.randint(1, 9),
            "price": 50 + n,
        }
        for n in range(80)
    ]
    correction = {**trades[0], "qty": 30}
    events = [
        (seq, 1, MARKET_OPEN, "OnTrades", json.dumps(trade))
        for seq, trade in enumerate([*trades, correction, {**trades[1], "qty": 0}])
    ]

    queue, closed_qty, realized_pnl = deque(), 0, 0
    for trade in [correction, *trades[2:]]:
        for _ in range(trade["qty"]):
            if queue and queue[0]["side"] != trade["side"]:
                closed_qty = closed_qty + 1
                realized_pnl = realized_pnl + trade["side"] * (
                    queue.popleft()["price"] - trade["price"]
                )
            else:
                queue.append(trade)
    expected = (
        1,
        "A",
        79,
        closed_qty,
        realized_pnl,
        len(queue) * queue[0]["side"],
        sum(unit["price"] for unit in queue) / len(queue),
    )
    assert_rows_equal(
        accounts.fifo_pnl(frame(spark, "account_events", events + events[:5])),
        [expected],
    )


def test_futures_rolls_back_adjust_earlier_closes(spark):
    prices = {
        "NSE:A24DECFUT": [100, 100],
        "NSE:A25JANFUT": [None, 110, 120],
        "NSE:A25APRFUT": [500, 500, None, 130],
    }
    rows = [
        make_flat_bar(symbol, MARKET_OPEN + timedelta(days=day), price)
        for symbol, closes in prices.items()
        for day, price in enumerate(closes)
        if price
    ]
    series = derivatives.continuous_futures(bars(spark, rows)).select(
        "close", "rolled", "adjusted_close"
    )
    assert_rows_equal(
        series,
        [(100, False, 110), (100, False, 110), (120, True, 120), (130, True, 130)],
    )


def black_scholes_price(side, spot, strike, years, volatility):
    def normal_cdf(x):
        return (1 + math.erf(x / math.sqrt(2))) / 2

    d1 = (math.log(spot / strike) + (0.065 + volatility**2 / 2) * years) / (
        volatility * math.sqrt(years)
    )
    discounted_strike = strike * math.exp(-0.065 * years)
    call_price = spot * normal_cdf(d1) - discounted_strike * normal_cdf(
        d1 - volatility * math.sqrt(years)
    )
    return call_price if side == "CE" else call_price - spot + discounted_strike


def test_implied_volatility_inverts_black_scholes_price(spark):
    trade_ts = after_open(600)
    years = (ist("2025-03-27 15:30") - trade_ts) / timedelta(days=365)
    cases = {
        "NSE:A25MAR100CE": (
            black_scholes_price("CE", 100, 100, years, 0.25),
            100,
            "ok",
            0.25,
        ),
        "NSE:A25MAR120PE": (
            black_scholes_price("PE", 100, 120, years, 3.5),
            100,
            "ok",
            3.5,
        ),
        "NSE:A25MAR50CE": (10, 100, "no_solution", None),
        "NSE:A25MAR90CE": (99, 100, "no_solution", None),
        "NSE:A25FEB100CE": (1, 100, "expired", None),
        "NSE:B25MAR100CE": (1, None, "no_spot", None),
    }
    option_bars = [
        make_flat_bar(symbol, trade_ts, price) for symbol, (price, *_) in cases.items()
    ] + [make_flat_bar("NSE:A25230100CE", trade_ts, 1)]
    equity_bars = [
        make_flat_bar("NSE:A-EQ", after_open(offset), price)
        for offset, price in ((0, 90), (600, 100), (601, 110))
    ]
    equity_bars.append(make_flat_bar("NSE:B-EQ", trade_ts - timedelta(days=1), 100))
    result = derivatives.with_implied_volatility(
        derivatives.last_trades_with_spot(
            bars(spark, option_bars), bars(spark, equity_bars)
        )
    )
    assert_rows_equal(
        result.select("symbol", "price", "spot", "status", "implied_vol"),
        [(symbol, *row) for symbol, row in cases.items()],
    )


def test_latency_quantiles_are_within_rank_error_bounds(spark, data_dir, duck):
    latencies = defaultdict(list)
    for recv_micros, text in duck.sql(
        "SELECT DISTINCT ON (seq) epoch_us(recv_ts), message FROM feed_messages"
    ).fetchall():
        try:
            fields = json.loads(text)
            if fields["type"] in ("sf", "if") and type(fields["exch_feed_time"]) is int:
                latencies[fields["type"], recv_micros // 900_000_000 * 900].append(
                    (recv_micros - fields["exch_feed_time"] * 10**6) / 1000
                )
        except (KeyError, TypeError, ValueError):
            continue
    rows = collect_tuples(feed_latency_quantiles(spark, data_dir))
    assert len(rows) == len(latencies)
    for message_type, window_start, n, *quantiles, max_latency in rows:
        exact = sorted(latencies[message_type, window_start.timestamp()])
        assert (n, max_latency) == (len(exact), exact[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                exact[max(math.floor((probability - 0.005) * n) - 1, 0)]
                <= value
                <= exact[min(math.ceil((probability + 0.005) * n), n - 1)]
            )


def test_approx_active_symbol_counts_are_within_tolerance(spark, data_dir, duck):
    symbols_by_window = defaultdict(list)
    for table in ("captured_ticks", "index_ticks"):
        for symbol, start in duck.sql(
            f"SELECT symbol, epoch_us(recv_ts) // 900000000 * 900 FROM {table}"
        ).fetchall():
            symbols_by_window[start].append(symbol)
    rows = collect_tuples(active_symbols_approx(spark, data_dir))
    assert len(rows) == len(symbols_by_window)
    for start, n_ticks, n_active, n_cumulative in rows:
        start = int(start.timestamp())
        symbols_since_midnight = {
            symbol
            for ts, symbols in symbols_by_window.items()
            if 0 <= start - ts <= (start + 19800) % 86400
            for symbol in symbols
        }
        assert n_ticks == len(symbols_by_window[start])
        assert (n_active, n_cumulative) == pytest.approx(
            (len(set(symbols_by_window[start])), len(symbols_since_midnight)), rel=0.05
        )
