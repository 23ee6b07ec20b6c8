"""Test plans on small tables against hand-computed edge cases: ties, nulls, session boundaries and thresholds."""

import json
import math
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.plans.catalog import discover_plans
from tapehouse.schemas import TABLE_SCHEMAS
from tests.support import (
    NAN,
    MARKET_OPEN,
    after_open,
    assert_rows_equal,
    make_flat_bar,
    ist,
    message,
    reply,
)

PLANS = discover_plans()
TODAY = MARKET_OPEN.date()
EPOCH = int(MARKET_OPEN.timestamp())
DAY = 86400
EQUITY = "NSE:A-EQ"
FUTURE = "NSE:A25MARFUT"
INDEX = "NSE:I-INDEX"
MASTER_ROWS = [
    (1, "CM", MARKET_OPEN, json.dumps({EQUITY: 0, INDEX: 0})),
    (2, "FO", MARKET_OPEN, json.dumps({FUTURE: 0})),
]


@pytest.fixture
def plan(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs the named plan.

    Tables persist between calls within a test, so later calls can reuse them.
    """

    def run_plan(plan_name, **tables):
        for table_name, rows in tables.items():
            schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                tmp_path / f"{table_name}.parquet",
            )
        return PLANS[plan_name](spark, str(tmp_path))

    return run_plan


def make_tick(tick_id, at=None, symbol=EQUITY, **fields):
    return {
        "tick_id": tick_id,
        "symbol": symbol,
        "recv_ts": after_open(tick_id if at is None else at),
        **fields,
    }


def book(bid, ask, bid_size=1, ask_size=1):
    return {
        "bid_price1": bid,
        "ask_price1": ask,
        "bid_size1": bid_size,
        "ask_size1": ask_size,
    }


def make_event(seq, channel, at=0, account=1, **payload):
    return seq, account, after_open(at), channel, json.dumps(payload)


def make_trade(seq, trade_id, at=0, **overrides):
    return make_event(
        seq,
        "OnTrades",
        at,
        **{"id": trade_id, "symbol": EQUITY, "side": 1, "qty": 1, "price": 10}
        | overrides,
    )


def make_daily_bars(symbol, *prices):
    return [
        make_flat_bar(symbol, after_open(day * DAY), price)
        for day, price in enumerate(prices)
    ]


def test_feed_routing_logging_and_subscriptions(plan):
    symbol_types = [
        (EQUITY, "sf"),
        (FUTURE, "dp"),
        (INDEX, None),
        (INDEX, "cn"),
        ("", "sf"),
        (EQUITY, "if"),
        (INDEX, "dp"),
    ]
    messages = [
        message(seq, symbol=symbol, type=msg_type)
        for seq, (symbol, msg_type) in enumerate(symbol_types)
    ] * 2
    assert_rows_equal(
        plan("feed_route", feed_messages=messages).drop("symbol", "type"),
        [
            (0, "market", "market", "market"),
            (1, "depth", "depth", "dp"),
            (2, "drop", "index", None),
            *((seq, "drop", "drop", None) for seq in (3, 4, 5)),
            (6, "depth", "index", "dp"),
        ],
    )
    feed_log_df = plan("raw_feed_log").select("seq", "trail")
    assert_rows_equal(
        feed_log_df, [(0, "equity"), (1, "futures"), (2, "index"), (6, "index")]
    )
    assert_rows_equal(
        plan("feed_subscription_filter", symbol_masters=MASTER_ROWS).select(
            "seq", "kind", "channel"
        ),
        [
            (0, "equity", "SymbolUpdate"),
            (1, "future", "DepthUpdate"),
            (5, "equity", "SymbolUpdate"),
        ],
    )
    assert_rows_equal(
        plan("subscription_coverage").select(
            "symbol", "channel", "n_messages", "finding"
        ),
        [
            (EQUITY, "SymbolUpdate", 2, "delivered"),
            (EQUITY, "DepthUpdate", 0, "silent"),
            (FUTURE, "SymbolUpdate", 0, "silent"),
            (FUTURE, "DepthUpdate", 1, "delivered"),
            (INDEX, "SymbolUpdate", 0, "silent"),
            (INDEX, "DepthUpdate", 1, "unsolicited"),
        ],
    )


def test_quotes_use_arrival_order_without_forward_fill(plan):
    messages = [
        message(1, after_open(5), symbol="A", type="sf", ltp=7, bid_price=6),
        message(2, after_open(3), symbol="A", type="if", ltp=0),
        message(3, symbol="A", type="sf", ltp="9"),
        message(4, symbol="A", type="dp", ltp=9, bid_price1=1, ask_price1=2),
        message(5, symbol="A", type="dp", bid_price1=0, bid_size1=2.5),
    ]
    assert_rows_equal(
        plan("lite_ticks", feed_messages=messages * 2).select("seq", "ltp"),
        [(1, 7), (2, 0)],
    )
    assert_rows_equal(
        plan("latest_quotes").select("seq", "ltp", "bid_price"), [(2, 0, None)]
    )
    requests = [
        (1, after_open(3), " A ,,A,B"),
        (2, after_open(2), "A"),
        (3, MARKET_OPEN, None),
    ]
    lookup_df = plan("quote_lookup", quote_requests=requests)
    assert_rows_equal(
        lookup_df.select("request_id", "symbol", "seq"),
        [(1, "A", 2), (1, "B", None), (2, "A", None)],
    )
    levels_df = plan("depth_snapshot")
    assert levels_df.count() == 10
    priced_levels_df = levels_df.where("price IS NOT NULL")
    assert_rows_equal(
        priced_levels_df.select("side", "seq", "price", "size", "ltp"),
        [("bid", 5, 0, None, None)],
    )


def test_message_is_late_only_if_exchange_time_is_strictly_earlier(plan):
    messages = [
        message(seq, symbol="A", type="sf", exch_feed_time=at)
        for seq, at in enumerate([10, 10, 7, None, 9, 11])
    ]
    assert_rows_equal(
        plan("late_messages", feed_messages=[*messages, messages[2]]),
        [("A", TODAY, 6, 1, 5, 2, 3)],
    )


def test_price_swing_includes_exactly_half_percent_within_five_minutes(plan):
    prices = [
        ("A", 0, 100),
        ("A", 299, 100.5),
        ("B", 0, 100),
        ("B", 1, 100.49),
        ("C", 0, 100),
        ("C", 300, 200),
    ]
    messages = [
        message(seq, after_open(at), symbol=symbol, type="sf", ltp=ltp)
        for seq, (symbol, at, ltp) in enumerate(prices)
    ]
    assert_rows_equal(
        plan("live_price_swings", feed_messages=messages * 2),
        [("A", MARKET_OPEN, 100, 100.5, 2)],
    )


def test_response_code_parsing_is_independent_of_numeric_notation(plan):
    bodies = [
        '{"code":-1.6e1}',
        '{"code":5e1}',
        '{"code":-50.0}',
        '{"code":1.5}',
        '{"code":1e-40}',
    ]
    # The last body is crafted to spoof the end-of-document sentinel.
    responses = [
        reply(i, "A", body)
        for i, body in enumerate([*bodies, '{"s":"ok"},{"_end":24}]}'])
    ]
    assert_rows_equal(
        plan("response_classify", history_responses=responses).select(
            "response_id", "status", "code"
        ),
        [(0, "auth_error", -16), (1, "api_error", 50), (2, "api_error", -50)]
        + [(3, "api_error", None), (4, "api_error", None), (5, "malformed", None)],
    )


def test_candles_at_session_boundaries(plan):
    timestamps = [
        ist(f"2025-03-06 {time}")
        for time in ("09:14", "09:15", "09:30", "15:29", "15:30")
    ]
    candles = [
        ("A", timestamps[0], 5, 5, 5, 5, 0),
        ("A", timestamps[1], 2, 6, 1, 2, 1),
        make_flat_bar("A", timestamps[2], 7, 3),
    ]
    candles += [
        ("A", timestamps[3], 9, 8, 7, 8, 100),
        make_flat_bar("A", timestamps[4], 4, 4),
    ]
    assert_rows_equal(
        plan("daily_candles", stored_candles=candles), [("A", TODAY, 5, 7, 1, 4, 8, 4)]
    )
    assert_rows_equal(
        plan("session_vwap").drop("symbol", "ts"), [(0, None), (1, 3), (4, 6), (8, 5)]
    )
    coarse_periods = [
        ("60", MARKET_OPEN),
        ("W", ist("2025-03-03")),
        ("M", ist("2025-03-01")),
    ]
    assert_rows_equal(
        plan("candle_resample").drop("symbol"),
        [(*period, 2, 7, 1, 7, 4, 2) for period in coarse_periods]
        + [(minutes, *bar[1:], 1) for minutes in ("5", "15") for bar in candles[1:3]],
    )
    assert_rows_equal(
        plan("candle_validation").drop("symbol"),
        [
            (timestamps[0], ["off_session"]),
            (timestamps[3], ["outside_range"]),
            (timestamps[4], ["off_session"]),
        ],
    )
    assert_rows_equal(
        plan("aligned_price_grid").drop("symbol"),
        [(timestamps[2], timestamps[1], 2, False)]
        + [(after_open(900 * i), timestamps[2], 7, i > 2) for i in range(2, 26)],
    )


def test_missing_value_does_not_mask_other_validation_failures(plan):
    faults_df = plan(
        "candle_validation", stored_candles=[("A", after_open(1), NAN, 1, 2, 0, -1)]
    ).select("faults")
    expected_faults = [
        "missing_value",
        "bad_price",
        "high_below_low",
        "outside_range",
        "negative_volume",
        "off_minute",
    ]
    assert_rows_equal(faults_df, [(expected_faults,)])


def test_volume_profile_counts_empty_slots_as_zero(plan):
    volumes = [
        (0, 1),
        (900, 3),
        (DAY + 899, 5),
        (2 * DAY + 900, 2),
        (3 * DAY, 0),
        (-60, 99),
    ]
    profile_df = plan(
        "intraday_volume_profile",
        stored_candles=[make_flat_bar("A", after_open(at), 1, v) for at, v in volumes],
    )
    empty_slots = [(slot, 3, 0, 0) for slot in range(2, 25)]
    assert_rows_equal(
        profile_df.drop("symbol"),
        [(0, 3, 1.25 / 3, 0.25), (1, 3, 1.75 / 3, 0.75), *empty_slots],
    )


def test_twenty_period_rolling_metrics_on_alternating_closes(plan):
    candles = make_daily_bars("A", *[2, 4] * 10, 2, 5)
    bands_df = plan("bollinger_bands", stored_candles=candles).where(
        "middle_band IS NOT NULL AND close < 5"
    )
    assert_rows_equal(bands_df.drop("symbol", "ts"), [(4, 3, 5, 1), (2, 3, 5, 1)])
    volatility_df = (
        plan("daily_returns_volatility")
        .where("volatility IS NOT NULL AND close < 5")
        .drop("symbol", "trade_date")
    )
    assert_rows_equal(
        volatility_df, [(2, -math.log(2), math.log(2) * math.sqrt(20 / 19 * 252), 0.5)]
    )
    new_highs_lows_df = plan("market_breadth").where("n_new_highs + n_new_lows > 0")
    assert_rows_equal(
        new_highs_lows_df, [(TODAY + timedelta(days=21), 1, 1, 0, 0, 1, 0, 1)]
    )


def test_top_movers_breaks_ties_by_symbol(plan):
    candles = (
        [bar for symbol in "FEDCBA" for bar in make_daily_bars(symbol, 1, 2)]
        + make_daily_bars("Y", 2, 1)
        + make_daily_bars("Z", 1, 1)
    )
    movers_df = plan("top_movers", stored_candles=candles).where("board != 'volume'")
    expected = [
        ("gainers", rank, symbol, 1) for rank, symbol in enumerate("ABCDE", 1)
    ] + [("losers", 1, "Y", -0.5)]
    assert_rows_equal(
        movers_df.select("board", "place", "symbol", "price_change"), expected
    )
    assert_rows_equal(
        plan("market_breadth").drop("trade_date"),
        [(8, 0, 0, 0, 0, 0, 0), (8, 6, 1, 1, 0, 0, 5)],
    )


def test_crossover_buys_at_next_open_and_charges_entry_and_exit_costs(
    plan, either_slicing
):
    prices = [100] * 50 + [110, 120, 132, 110, 95, 90, 85, 80, 88]
    candles = [
        make_flat_bar("A", after_open(60 * i), price) for i, price in enumerate(prices)
    ]
    backtest_df = (
        plan("crossover_backtest", stored_candles=candles)
        .where("fast = 5")
        .drop("symbol", "fast")
    )
    expected_with_trade = (50, 1, 7, 88 / 120 * 0.9995**2, 1 - 80 / 132)
    assert_rows_equal(
        backtest_df, [expected_with_trade, (100, 0, 0, 1, 0), (200, 0, 0, 1, 0)]
    )


def test_compaction_removes_only_consecutive_duplicates(plan):
    ticks = [make_tick(i, ltp=ltp) for i, ltp in enumerate([1, 1, None, None, None, 1])]
    compacted_df = plan("tick_history_compact", captured_ticks=ticks).select(
        "tick_id", "id", "n_copies"
    )
    assert_rows_equal(compacted_df, [(0, 1, 2), (2, 2, 3), (5, 3, 1)])


def test_tick_validation_reports_each_failed_rule(plan):
    ticks = [
        make_tick(
            1,
            ltp=5,
            high_price=5,
            low_price=5,
            upper_ckt=0,
            vol_traded_today=9,
            bid_price1=4,
            bid_price2=0,
        ),
        make_tick(2, ltp=NAN, high_price=1, vol_traded_today=8),
        make_tick(3, ltp=6, high_price=5, upper_ckt=5.5, **book(4, 4), ask_price2=4),
        make_tick(4, DAY, ltp=5, vol_traded_today=1),
    ]
    assert_rows_equal(
        plan("tick_validation", captured_ticks=ticks).drop("symbol"),
        [(2, ["bad_ltp", "volume_fell"])]
        + [
            (
                3,
                [
                    "outside_day_range",
                    "outside_limits",
                    "crossed_book",
                    "misordered_book",
                ],
            )
        ],
    )


def test_order_book_is_time_weighted_until_next_tick_of_any_type(plan):
    ticks = [
        make_tick(1, 0, **book(99, 101, 3, 1)),
        make_tick(2, 1),
        make_tick(3, 5, **book(98, 102, 4, 4)),
        make_tick(4, 8, **book(1, 9)),
    ]
    assert_rows_equal(
        plan("spread_depth_summary", captured_ticks=ticks),
        [(EQUITY, TODAY, 3, 4, 350, 7, 0.5625)],
    )


def test_trade_sign_uses_quote_rule_then_falls_back_to_tick_rule(plan):
    updates = [(10, 100, {}), (10, 101, {}), (11, 103, {}), (11, 107, {}), (11, 90, {})]
    updates.append((11, 115, {"bid_price": 11, "ask_price": 12}))
    ticks = [
        make_tick(i, ltp=ltp, vol_traded_today=cum_volume, **quote)
        for i, (ltp, cum_volume, quote) in enumerate(updates)
    ]
    assert_rows_equal(
        plan("signed_order_flow", captured_ticks=ticks),
        [(EQUITY, MARKET_OPEN, 4, 6, 8, 1)],
    )


def test_asof_join_tolerance_is_300_seconds_inclusive(plan):
    ticks = [
        make_tick(1, 0, ltp=9, **book(1, 2)),
        make_tick(2, 0, ltp=10, **book(9, 11)),
    ]
    ticks += [make_tick(3, 300, FUTURE, ltp=12), make_tick(4, 300.001, FUTURE, ltp=12)]
    basis_df = plan("futures_basis", captured_ticks=ticks, index_ticks=[])
    assert_rows_equal(
        basis_df.select("tick_id", "spot_symbol", "basis"),
        [(3, EQUITY, 2), (4, None, None)],
    )
    events = [
        make_trade(1, "a", 300),
        make_trade(2, "b", 301),
        make_trade(3, "a", 900, side=-1, price=9.9),
    ]
    slippage_df = plan("trade_slippage", account_events=events).select(
        "trade_id", "mid", "slippage_bps"
    )
    assert_rows_equal(slippage_df, [("a", 10, 100), ("b", None, None)])


def test_beta_requires_ten_overlapping_periods(plan):
    levels = [1 + 0.01 * (i % 3) for i in range(11)]
    index_ticks = [
        make_tick(i, 900 * i, INDEX, ltp=level) for i, level in enumerate(levels)
    ]
    ticks = [make_tick(i, 900 * i, ltp=level**-2) for i, level in enumerate(levels)]
    ticks += [
        make_tick(20 + i, 900 * i, FUTURE, ltp=level)
        for i, level in enumerate(levels[:10])
    ]
    assert_rows_equal(
        plan("index_beta", captured_ticks=ticks, index_ticks=index_ticks),
        [(EQUITY, INDEX, 10, -2, -1)],
    )


def test_reconciles_orders_and_positions_against_trades(plan):
    events = [
        make_event(1, "OnOrders", id=7, filledQty=4, status="done"),
        make_event(2, "OnOrders", id="8"),
        make_trade(3, "a", orderId="7", qty=9),
        make_trade(4, "a", orderId="7", qty=1),
        make_trade(5, "b", orderId=7, qty=3, price=14),
        make_trade(6, "c", orderId=9, symbol="B", side=-1),
        make_event(7, "OnPositions", id="p", symbol=EQUITY, netQty=4),
        make_event(8, "OnPositions", id="q", symbol="C", netQty=2),
    ]
    assert_rows_equal(
        plan("order_fill_reconcile", account_events=events).drop(
            "account_id", "order_status"
        ),
        [
            ("7", 4, 2, 4, 13, "matched"),
            ("8", None, 0, 0, None, "mismatch"),
            ("9", None, 1, 1, 10, "unknown_order"),
        ],
    )
    assert_rows_equal(
        plan("position_reconcile").drop("account_id", "product"),
        [
            (EQUITY, 4, 4, "matched"),
            ("B", None, -1, "unreported"),
            ("C", 2, 0, "mismatch"),
        ],
    )


def test_value_at_risk_uses_two_tail_losses_for_21_scenarios(plan):
    events = [make_trade(1, "a", qty=10), make_trade(2, "b", symbol="B")]
    events += [make_trade(3, "c", symbol="C"), make_trade(4, "d", symbol="C", side=-1)]
    value_at_risk_df = plan(
        "account_value_at_risk",
        account_events=[*events, make_trade(5, "a", account=2, symbol="B")],
        captured_ticks=[make_tick(1, **book(9, 11)), make_tick(2, **book(5, 5))],
        stored_candles=make_daily_bars(EQUITY, 100, 90, *[72] * 20),
        history_responses=[],
    )
    assert_rows_equal(
        value_at_risk_df, [(1, 2, 1, 100, 21, 10, 15), (2, 1, 1, 0, 0, None, None)]
    )


def test_option_chain_deduplicates_to_latest_version_before_validation(plan):
    bars_by_contract = {
        "10CE": [[EPOCH, 2, 2, 2, 2, 4], [EPOCH + 60, 3, 3, 3, 3, 9]],
        "20PE": [[EPOCH, 5, 5, 5, 5, 6]],
    }
    responses = [
        reply(i, f"NSE:A25MAR{contract}", bars)
        for i, (contract, bars) in enumerate(bars_by_contract.items())
    ]
    responses.append(reply(9, "NSE:A25MAR10CE", [[EPOCH + 60, 3, 3, 3, None, 9]]))
    chain_df = plan("option_chain_daily", history_responses=responses).drop(
        "underlying", "expiry_code", "trade_date"
    )
    assert_rows_equal(chain_df, [(10, 2, 4, None, 0, 1.5), (20, None, 0, 5, 6, 1.5)])
