"""Tests that ordered streams converge to the batch result despite late files and sequence number resets."""

import json
import random
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tapehouse.operators import feed
from tapehouse.streaming import alerts, boards
from tests import plain_fusion
from tests.made_up_socket import FakeSocket
from tests.plain_fusion import EQUITY, INDEX
from tests.support import after_open, assert_rows_equal, frame, masters, message

SECONDS_PER_DAY = 86400
OTHER_EQUITY = "NSE:B-EQ"


def reference_ticks(rows, symbols, columns):
    ticks = [
        tick
        for suffix in ("-EQ", "FUT", "-INDEX")
        for tick in plain_fusion.fuse_ticks(rows, suffix)
    ]
    return plain_fusion.ticks_to_rows(
        [tick for tick in ticks if tick["symbol"] in symbols], columns
    )


def make_complete_quotes(symbol):
    """Build nine quotes, ten minutes apart, that each form a complete tick and change the circuit state."""
    fields = {
        "symbol": symbol,
        "type": "sf",
        "bid_price1": 1,
        "prev_close_price": 1,
        "ch": 0,
        "chp": 0,
    }
    fields |= {"lower_ckt": 90, "upper_ckt": 110}
    return [
        message(seq, after_open(600 * seq), ltp=(100, 110, 90)[seq % 3], **fields)
        for seq in range(1, 10)
    ]


def test_late_message_filling_a_gap_retracts_silence_alert(spark, tmp_path):
    rows = [
        message(seq, after_open(offset), symbol="A", type="dp")
        for seq, offset in enumerate(
            [0, 200, 400, SECONDS_PER_DAY, SECONDS_PER_DAY + 400]
        )
    ]
    job = alerts.silence_watch(spark, str(tmp_path / "out"))
    socket = FakeSocket(spark, tmp_path, job.start)
    socket.deliver([rows[0], *rows[2:]])
    assert_rows_equal(job.alerts.read().select("seq"), [(2,), (4,)])
    socket.deliver([rows[1]])
    assert_rows_equal(job.alerts.read().select("seq"), [(4,)])


def make_quote_depth_messages(n_messages):
    """Interleave messages for two equities, each sending quote and depth pairs that merge into one tick."""
    payloads = ({"type": "sf", "ltp": 1}, {"type": "dp", "bid_price1": 1})
    return [
        message(seq, symbol=(EQUITY, OTHER_EQUITY)[seq % 2], **payloads[seq // 2 % 2])
        for seq in range(n_messages)
    ]


def quote(seq, ltp, recv_ts=None, symbol="A"):
    return message(seq, recv_ts, symbol=symbol, type="sf", ltp=ltp)


def make_unsubscriber(spark, tmp_path):
    return alerts.ThresholdUnsubscriber(
        frame(spark, "unsubscribe_rules", [(1, "A", 100)]), str(tmp_path / "out")
    )


@pytest.mark.parametrize("order", ["".join(order) for order in permutations("012")])
def test_symbol_is_unsubscribed_once_for_any_file_arrival_order(spark, tmp_path, order):
    files = [
        [quote(1, 99)],
        [quote(4, 101), quote(5, 99)],
        [quote(7, 99), quote(8, 102), quote(9, 500, symbol="B")],
    ]
    job = make_unsubscriber(spark, tmp_path)
    FakeSocket(spark, tmp_path, job.start).deliver(
        *(files[int(index)] for index in order)
    )
    assert_rows_equal(
        job.delivered.read().select("seq", "stopped"),
        [(1, False), (4, True), (9, False)],
    )
    assert_rows_equal(
        job.delivered.retracted().select("seq"),
        [(7,), (8,)] if order.index("2") < order.index("1") else [],
    )


@pytest.mark.parametrize("together", [True, False])
def test_sequence_reset_keeps_symbol_unsubscribed_and_updates_latest_quote(
    spark, tmp_path, together
):
    daily_batches = [
        [quote(50, 99), quote(51, 101)],
        [quote(seq, 100 + seq, after_open(SECONDS_PER_DAY + seq)) for seq in (0, 2)],
    ]
    unsubscriber = make_unsubscriber(spark, tmp_path)
    quote_sink = boards.LatestQuoteSink(spark, str(tmp_path / "board"))
    for index, job in enumerate((unsubscriber, quote_sink)):
        FakeSocket(spark, tmp_path / str(index), job.start).deliver(
            *([sum(daily_batches, [])] if together else daily_batches)
        )
    assert_rows_equal(
        unsubscriber.delivered.read().select("seq", "stopped"),
        [(50, False), (51, True)],
    )
    assert_rows_equal(quote_sink.table.read().select("seq", "ltp"), [(2, 102)])
