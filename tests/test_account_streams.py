"""Tests for the account books and live P&L streams built from order socket events."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from tapehouse.streaming import landing
from tapehouse.streaming.batches import StreamConfig
from tapehouse.streaming.books import AccountBooks, keep_books
from tapehouse.streaming.live_pnl import LivePnl
from tests.made_up_socket import FakeSocket, delete_last_commit
from tests.support import after_open, assert_rows_equal, frame

HOUR, DAY = 3600, 86400


def make_event(seq, channel, payload, account=1, at=None):
    return (
        seq,
        account,
        after_open(seq if at is None else at),
        channel,
        json.dumps(payload),
    )


@pytest.fixture
def socket(spark, tmp_path):
    return FakeSocket(spark, tmp_path, keep_books, "account_events")


def test_books_ignore_replayed_stale_event(spark, socket):
    old = make_event(1, "OnOrders", {"id": "7", "status": "open"})
    new = make_event(2, "OnOrders", {"id": 7, "status": "done"})
    other_events = [
        make_event(3, "OnOrders", {"id": 7}, account=2),
        make_event(4, "OnOrders", {"id": None}),
        make_event(5, "OnGeneral", {"id": 7}),
    ]
    books = AccountBooks(spark, socket.run.checkpoint)
    assert books.read().count() == books.find(1, "OnOrders", 7).count() == 0
    socket.deliver([old, new], [old, *other_events])
    assert_rows_equal(
        books.find(1, "OnOrders", 7).select("seq", "payload"), [(2, new[-1])]
    )
    assert (books.read().count(), books.read(batch_id=0).count()) == (2, 1)


def test_entry_updated_on_later_day_is_not_duplicated(spark, socket):
    socket.deliver(
        *(
            [make_event(seq, "OnPositions", {"id": "p"}, at=seq * DAY)]
            for seq in (0, 2, 1)
        )
    )
    assert_rows_equal(
        AccountBooks(spark, socket.run.checkpoint).read().select("id", "seq"),
        [("p", 2)],
    )


def test_lookup_from_another_session_reads_one_partition_while_stream_runs(
    spark, socket
):
    socket.run = StreamConfig(socket.run.checkpoint, interval="200 milliseconds")
    books = AccountBooks(spark.newSession(), socket.run.checkpoint)
    socket.land([make_event(seq, "OnTrades", {"id": seq}) for seq in range(40)])
    query = socket.start()
    try:
        query.processAllAvailable()
        for trade_id in range(0, 40, 9):
            assert_rows_equal(
                books.find(1, "OnTrades", trade_id).select("seq"), [(trade_id,)]
            )
        socket.land([make_event(50, "OnTrades", {"id": 9})])
        while books.last_batch() == 0:
            query.processAllAvailable()
        query.processAllAvailable()
        entry_df = books.find(1, "OnTrades", "9")
        assert_rows_equal(entry_df.select("seq"), [(50,)])
        assert (
            query.isActive
            and entry_df.rdd.getNumPartitions() == 1
            and books.find(1, "OnTrades").count() == 40
        )
    finally:
        query.stop()


def make_trade(seq, at, trade_id, qty, price, account=1, symbol="A"):
    payload = {
        "id": trade_id,
        "symbol": symbol,
        "side": 1 if qty > 0 else -1,
        "qty": abs(qty),
        "price": price,
    }
    return make_event(seq, "OnTrades", payload, account, at)


def make_tick(tick_id, at, mid, symbol="A"):
    top_of_book = {
        "bid_price1": mid - 1,
        "ask_price1": mid + 1,
        "bid_size1": 1,
        "ask_size1": 1,
    }
    return {
        "tick_id": tick_id,
        "symbol": symbol,
        "recv_ts": after_open(at),
        **top_of_book,
    }


def reference_valuations(events, ticks):
    latest_trades = {}
    for seq, account, ts, _, payload in sorted(set(events)):
        fields = json.loads(payload)
        signed_qty = fields["side"] * fields["qty"]
        latest_trades[account, fields["id"]] = (
            ts,
            seq,
            account,
            fields["symbol"],
            signed_qty,
            fields["price"],
        )
    trades = sorted(trade for trade in latest_trades.values() if trade[4])
    mids = sorted(
        (tick["recv_ts"], tick["tick_id"], tick["symbol"], tick["bid_price1"] + 1)
        for tick in ticks
    )
    mids = [row for row in mids if row[3] > 1]
    mark_times = sorted(
        {ts.replace(second=0) + timedelta(minutes=1) for ts, *_ in trades + mids}
    )

    for account in {trade[2] for trade in trades}:
        peak_pnl = 0
        for mark_ts in mark_times:
            positions, prices, cost = Counter(), {}, 0
            for ts, _, trade_account, symbol, signed_qty, price in trades:
                if trade_account == account and ts < mark_ts:
                    positions[symbol], prices[symbol], cost = (
                        positions[symbol] + signed_qty,
                        price,
                        cost + signed_qty * price,
                    )
            if positions:
                prices |= {symbol: mid for ts, _, symbol, mid in mids if ts < mark_ts}
                market_values = [
                    qty * prices[symbol] for symbol, qty in positions.items() if qty
                ]
                pnl = sum(market_values) - cost
                peak_pnl = max(peak_pnl, pnl)
                yield account, mark_ts, len(market_values), sum(
                    map(abs, market_values)
                ), pnl, peak_pnl - pnl


class LivePnlHarness:
    """Lands events and ticks, runs the job, and checks the full output against the reference after each delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.events = []
        self.ticks = []
        self.job = LivePnl(spark, str(folder / "out"))
        self.run = StreamConfig(str(folder / "checkpoint"))

    def deliver(self, events, ticks):
        self.events, self.ticks = self.events + events, self.ticks + ticks
        inputs = {"account_events": events, "captured_ticks": ticks}
        streams = [
            landing.land(frame(self.spark, name, rows), str(self.folder / name))
            for name, rows in inputs.items()
        ]
        self.job.start(*streams, self.run).awaitTermination()
        assert_rows_equal(
            self.job.read(), list(reference_valuations(self.events, self.ticks))
        )


def test_correction_revalues_only_its_account_and_cancelled_trade_retracts_its_mark(
    spark, tmp_path
):
    harness = LivePnlHarness(spark, tmp_path)
    trades = [
        make_trade(1, 10, "a", 10, 100),
        make_trade(2, 20, "a", 1, 100, account=2),
        make_trade(3, 300, "b", -10, 90),
    ]
    harness.deliver(trades, [make_tick(1, 60, 110), make_tick(2, 130, 104)])
    expected = [
        (60, 1, 1000, 0, 0),
        (120, 1, 1100, 100, 0),
        (180, 1, 1040, 40, 60),
        (360, 0, 0, -100, 200),
    ]
    assert_rows_equal(
        harness.job.read().filter("account_id = 1"),
        [(1, after_open(offset), *rest) for offset, *rest in expected],
    )

    harness.deliver([make_trade(4, 140, "a", 10, 101)], [])
    assert (
        spark.read.parquet(str(tmp_path / "out")).filter("account_id = 2").count() == 4
    )
    harness.deliver([make_trade(5, 900, "b", 0, 90)], [])
    assert harness.job.read().count() == 1 + 3


def test_valuations_match_reference_after_every_delivery(spark, tmp_path):
    rng = random.Random(3)
    harness = LivePnlHarness(spark, tmp_path)
    seqs = iter(rng.sample(range(1000), 1000))

    def random_batch(start_hour, end_hour, trade_ids):
        def random_offset():
            return rng.randrange(start_hour * 12, end_hour * 12) * 300 + rng.choice(
                [0, 59]
            )

        trade_args = (
            (
                rng.choice(trade_ids),
                rng.choice([-2, -1, 0, 1, 2]),
                rng.randrange(90, 99),
            )
            for _ in range(25)
        )
        trades = [
            make_trade(
                next(seqs), random_offset(), *args, rng.randrange(3), rng.choice("ABC")
            )
            for args in trade_args
        ]
        return trades, [
            make_tick(
                next(seqs), random_offset(), rng.choice([1, 95, 99]), rng.choice("AB")
            )
            for _ in range(8)
        ]

    harness.deliver(*random_batch(0, 2, range(9)))
    harness.deliver(*random_batch(24, 26, range(9, 18)))
    harness.deliver(*random_batch(0, 27, range(18)))
    delete_last_commit(harness.run)
    harness.deliver(*random_batch(27, 29, range(18, 27)))

    # Log partitions before the latest opening snapshot are not reread as long as messages arrive in order.
    for path in (tmp_path / "checkpoint" / "log").glob("hour=2025-03-06*/*.parquet"):
        path.write_bytes(b"made-up damage")
    harness.deliver(*random_batch(29, 30, range(27, 36)))
