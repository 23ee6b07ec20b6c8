"""Check that streaming jobs produce the same output regardless of batching, replays, interruptions and restarts."""

import json
import random
import re
import time

import pytest

from tapehouse.operators import accounts, feed
from tapehouse.plans import sql
from tapehouse.sources.tables import read_table
from tapehouse.streaming import alerts, boards, relays
from tapehouse.streaming.batches import StreamConfig
from tapehouse.streaming.hourly_log import HourlyLog
from tests import plain_fusion
from tests.made_up_socket import FakeSocket
from tests.plain_fusion import EQUITY
from tests.support import (
    MARKET_OPEN,
    after_open,
    assert_rows_equal,
    get_executed_plan,
    frame,
    masters,
    message,
)

SECONDS_PER_DAY = 86400
OPEN_EPOCH = int(MARKET_OPEN.timestamp())


def assert_ticks_match_reference(table, rows, symbol, suffix):
    expected_ticks = [
        tick
        for tick in plain_fusion.fuse_ticks(rows, suffix)
        if tick["symbol"] == symbol
    ]
    assert expected_ticks
    actual_df = table.read().drop("epoch")
    assert_rows_equal(
        actual_df, plain_fusion.ticks_to_rows(expected_ticks, actual_df.columns)
    )


def test_feed_gap_is_measured_from_max_timestamp_seen_that_day(spark, tmp_path):
    offsets = [0, 300, 900, 100, 1000, 1300.5, SECONDS_PER_DAY]
    rows = [
        message(seq, after_open(offset), symbol="A", type="dp")
        for seq, offset in enumerate(offsets)
    ]
    job = alerts.silence_watch(spark, str(tmp_path / "out"))
    FakeSocket(spark, tmp_path, job.start, order=feed.by_count).deliver(
        rows[:4], rows[2:]
    )
    assert_rows_equal(
        job.alerts.read().select("seq", "silent_seconds"), [(2, 600), (5, 300.5)]
    )


def test_circuit_limit_alerts_only_on_state_change_and_resets_daily(spark, tmp_path):
    ticks = [(0, 100), (1, 110), (2, 111), (3, 90), (SECONDS_PER_DAY, 90)]
    common_fields = {"symbol": "A", "type": "sf", "lower_ckt": 90, "upper_ckt": 110}
    rows = [
        message(seq, after_open(offset), ltp=ltp, **common_fields)
        for seq, (offset, ltp) in enumerate(ticks)
    ]
    job = alerts.circuit_watch(spark, str(tmp_path / "out"))
    FakeSocket(spark, tmp_path, job.start).deliver(rows[:2], [rows[0], *rows[2:]])
    transitions_df = job.alerts.read().select("seq", "old_state", "new_state")
    assert_rows_equal(
        transitions_df,
        [(1, "inside", "upper"), (3, "upper", "lower"), (4, "inside", "lower")],
    )


def test_unsubscribed_symbol_stays_unsubscribed_across_batches(spark, tmp_path):
    rules_df = frame(
        spark,
        "unsubscribe_rules",
        [(1, "A", 700), (2, "A", 610), (3, "B", None), (4, "B", float("-inf"))],
    )
    ticks = [
        ("A", 609),
        ("A", None),
        ("A", 610),
        ("A", 611),
        ("A", 612),
        ("B", 999),
        ("A", 605),
        ("B", 1),
    ]
    rows = [
        message(seq, symbol=symbol, type="sf", ltp=ltp)
        for seq, (symbol, ltp) in enumerate(ticks)
    ]
    job = alerts.ThresholdUnsubscriber(rules_df, str(tmp_path / "out"))
    FakeSocket(spark, tmp_path, job.start).deliver(rows[:5], rows[3:])
    assert_rows_equal(
        job.delivered.read().select("seq", "stopped"),
        [(seq, seq == 3) for seq in (0, 1, 2, 3, 5, 7)],
    )


def test_minute_bars_deduplicate_trades_and_include_late_arrivals(spark, tmp_path):
    def make_trade(seq, recv_offset, trade_offset, ltp, cumulative_volume):
        fields = {
            "last_traded_time": OPEN_EPOCH + trade_offset,
            "vol_traded_today": cumulative_volume,
            "last_traded_qty": 5,
        }
        return message(
            seq, after_open(recv_offset), symbol="A", type="sf", ltp=ltp, **fields
        )

    job = boards.minute_candles(spark, str(tmp_path / "out"))
    socket = FakeSocket(spark, tmp_path, job.start)
    socket.deliver([make_trade(1, 30, 30, 10, 5), make_trade(2, 590, 590, 20, 10)])
    assert job.table.read().count() == 2
    socket.deliver(
        [
            make_trade(3, 600, 30, 99, 5),
            make_trade(4, 610, 10, 8, None),
            make_trade(5, 621, 20, 1, 7),
        ]
    )
    assert_rows_equal(
        job.table.read(),
        [
            ("A", MARKET_OPEN, 8, 10, 8, 10, 10, 2),
            ("A", after_open(540), 20, 20, 20, 20, 5, 1),
        ],
    )


def test_running_decoder_ingests_new_files_and_quarantines_malformed_messages(
    spark, tmp_path
):
    job = relays.FeedDecoder(
        spark, str(tmp_path / "decoded"), str(tmp_path / "rejected")
    )
    socket = FakeSocket(spark, tmp_path, job.start)
    socket.run = StreamConfig(socket.run.checkpoint, interval="200 milliseconds")
    valid_message = message(1, symbol="A", ltp=None, extra={"ch": 1})
    socket.land([valid_message])
    query = socket.start()
    try:
        query.processAllAvailable()
        # The truncated JSON is synthetic test data.
        socket.land(
            [valid_message, (2, MARKET_OPEN, '{"ltp": 1'), (3, MARKET_OPEN, None)]
        )
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.decoded.read().select("seq", "key_names", "ltp", "ch"),
        [(1, ["extra", "ltp", "symbol"], None, None)],
    )
    assert_rows_equal(job.rejected.read().select("seq"), [(2,), (3,)])


def test_restart_ignores_uncommitted_output_of_failed_job(spark, tmp_path):
    job = relays.lite_feed(spark, str(tmp_path / "out"))
    orphaned_task_dir = (
        tmp_path
        / "out"
        / "_temporary"
        / "0"
        / "task_1"
        / f"trade_date={MARKET_OPEN.date()}"
    )
    frame(spark, job.table.schema, [(0, "A", MARKET_OPEN, 5.0)]).write.parquet(
        str(orphaned_task_dir)
    )
    FakeSocket(spark, tmp_path, job.start).deliver(
        [message(0, symbol="A", type="sf", ltp=5)]
    )
    assert_rows_equal(job.table.read(), [(0, "A", MARKET_OPEN, 5)])


def make_event(seq, channel, payload, account=1):
    return (
        seq,
        account,
        after_open(seq),
        channel,
        json.dumps(payload) if isinstance(payload, dict) else payload,
    )


def test_account_sink_keeps_only_subscribed_channels_in_separate_partitions(
    spark, tmp_path
):
    rows = [
        make_event(seq, channel, None)
        for seq, channel in enumerate(
            ["OnOrders", "OnTrades", "OnGeneral", "onorders", None]
        )
    ]
    job = relays.create_account_channel_sink(
        spark, str(tmp_path / "out"), "OnOrders, OnGeneral"
    )
    FakeSocket(spark, tmp_path, job.start, "account_events").deliver(rows[2:], rows)
    assert_rows_equal(
        job.table.read().select("seq", "book"), [(0, "orders"), (2, "general")]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "book=orders")).count() == 1
    with pytest.raises(ValueError, match="OnNews"):
        accounts.route_events(frame(spark, "account_events", []), "OnOrders,OnNews")


def test_rate_monitor_counts_each_delivery_once_regardless_of_timestamp(
    spark, tmp_path
):
    job = boards.RateMonitor(spark, str(tmp_path / "rates"))
    socket = FakeSocket(spark, tmp_path, job.start)
    socket.deliver(
        [
            (1, MARKET_OPEN, '{"type":"cn"}'),
            (2, after_open(30 * SECONDS_PER_DAY), None),
        ],
        [(3, MARKET_OPEN, '{"type":"dp"}')],
    )
    socket.deliver([(seq, after_open(59), '{"type":"sf"}') for seq in range(4, 103)])
    socket.repeat_last_batch()
    assert_rows_equal(
        job.read(),
        [
            (MARKET_OPEN, 101, 99, 1, 1, 0, 1313),
            (after_open(30 * SECONDS_PER_DAY), 1, 0, 0, 0, 1, 0),
        ],
    )


def make_trade_message(minute, ltp=1, seq=None):
    fields = {
        "type": "sf",
        "ltp": ltp,
        "last_traded_time": OPEN_EPOCH + 60 * minute,
        "vol_traded_today": ltp,
    }
    return message(
        minute if seq is None else seq,
        after_open(60 * minute),
        symbol="AB"[minute % 2],
        **fields,
    )


def test_batch_with_replayed_and_new_trade_writes_only_new_bar(spark, tmp_path):
    rows = [make_trade_message(minute) for minute in range(200)]
    job = boards.minute_candles(spark, str(tmp_path / "out"))
    FakeSocket(spark, tmp_path, job.start).deliver(rows[:-1], [rows[0], rows[-1]])
    assert job.table.read().count() == job.table.versions().count() == 200


@pytest.mark.parametrize(
    ("make_job", "n_read", "n_revised"),
    [(boards.minute_candles, 2, 2), (boards.price_swings, 14, 10)],
)
def test_micro_batch_scans_only_affected_time_ranges(
    spark, tmp_path, monkeypatch, make_job, n_read, n_revised
):
    job = make_job(spark, str(tmp_path / "out"))
    scans = []
    original_within = HourlyLog.within
    socket = FakeSocket(spark, tmp_path, job.start)
    socket.deliver([make_trade_message(minute) for minute in range(375)])
    monkeypatch.setattr(
        HourlyLog,
        "within",
        lambda *args: scans.append(original_within(*args)) or scans[-1],
    )
    socket.deliver(
        [
            make_trade_message(44, ltp=2, seq=400),
            make_trade_message(374, ltp=2, seq=401),
        ]
    )
    socket.repeat_last_batch()

    scanned_hours = {
        re.search(r"hour=2025-03-06T(\d\d)", path)[1] for path in scans[0].inputFiles()
    }
    assert (
        scanned_hours == ({"09", "15"} if job.minutes == 1 else {"09", "10", "15"})
        and scans[0].count() == n_read
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,", get_executed_plan(scans[0])
    )
    assert job.table.read().filter("low = 1 AND high = 2").count() == n_revised
