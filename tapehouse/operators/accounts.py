"""Derive orders, trades and positions from the raw order socket events of multiple accounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tapehouse.functions import book, json_objects, aliased_columns, is_in, map_value
from tapehouse.functions.json_objects import IDENTIFIER, TEXT, JsonField, number
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.operators.joins import lookup_join, get_latest_records
from tapehouse.operators.microstructure import with_recent_tick
from tapehouse.operators.timeline import Timeline, total
from tapehouse.sources.scratch import materialize

# Maps each socket channel to its destination book.
BOOK_BY_CHANNEL = {
    "OnOrders": "orders",
    "OnTrades": "trades",
    "OnPositions": "positions",
    "OnGeneral": "general",
}
ALL_CHANNELS = ",".join(BOOK_BY_CHANNEL)
KEYED_CHANNELS = ("OnOrders", "OnTrades", "OnPositions")
VALID_TRADE = "symbol != '' AND side IN (1, -1) AND qty > 0 AND price > 0"

_TRADE_FIELDS = {
    "orderId": IDENTIFIER,
    "symbol": TEXT,
    "productType": TEXT,
    "side": number("INT"),
    "qty": number("BIGINT"),
    "price": number("DOUBLE"),
}


def route_events(events: DataFrame, channels: str = ALL_CHANNELS) -> DataFrame:
    """Filter events to the comma-separated ``channels`` and tag each with its ``book``."""
    requested_channels = [channel.strip() for channel in channels.split(",")]
    if unknown := [
        channel for channel in requested_channels if channel not in BOOK_BY_CHANNEL
    ]:
        raise ValueError(f"Unknown channels {unknown}; choose from {ALL_CHANNELS}.")
    return events.filter(events["channel"].isin(requested_channels)).select(
        "seq",
        *aliased_columns(book=map_value("channel", BOOK_BY_CHANNEL)),
        "account_id",
        "recv_ts",
        "payload",
    )


def _parse_events_with_id(
    events: DataFrame, channels: tuple[str, ...], fields: Mapping[str, JsonField]
) -> DataFrame:
    channel_events = events.filter(is_in("channel", channels))
    return json_objects.with_json_fields(
        channel_events, "payload", {"id": IDENTIFIER, **fields}
    ).filter("id IS NOT NULL")


def get_latest_entries(events: DataFrame) -> DataFrame:
    """Return the latest event for each order, trade and position, with its raw payload."""
    entries = _parse_events_with_id(events, KEYED_CHANNELS, {}).select(
        "account_id", "channel", "id", "seq", "recv_ts", "payload"
    )
    return get_latest_records(entries, ["account_id", "channel", "id"], by=["seq"])


def get_latest_orders(events: DataFrame) -> DataFrame:
    """Return the latest status and filled quantity of each order."""
    orders = _parse_events_with_id(
        events, ("OnOrders",), {"status": TEXT, "filledQty": number("BIGINT")}
    ).selectExpr(
        "account_id",
        "id AS order_id",
        "seq",
        "status AS order_status",
        "filledQty AS filled_qty",
    )
    return get_latest_records(orders, ["account_id", "order_id"], by=["seq"]).drop(
        "seq"
    )


def trade_versions(events: DataFrame) -> DataFrame:
    """Return every trade event that has a ``trade_id``, with the trade fields parsed from its payload."""
    return _parse_events_with_id(
        events, ("OnTrades",), _TRADE_FIELDS
    ).withColumnRenamed("id", "trade_id")


def valid_trades(events: DataFrame) -> DataFrame:
    """Return the latest version of each trade, if valid. Corrections keep the first report's sequence and time."""
    trades = (
        trade_versions(events)
        .groupBy("account_id", "trade_id")
        .agg(
            *aliased_columns(
                first_seq="min(seq)",
                traded_at="min_by(recv_ts, seq)",
                terms="max_by(struct(orderId AS order_id, symbol, productType AS product, side, qty, price), seq)",
            )
        )
    )
    return trades.select(
        "account_id", "trade_id", "first_seq", "traded_at", "terms.*"
    ).filter(VALID_TRADE)


def reconcile_fills(events: DataFrame) -> DataFrame:
    """Reconcile each order's filled quantity against its trades, reporting the result in ``finding``."""
    fills = (
        valid_trades(events)
        .filter("order_id IS NOT NULL")
        .groupBy("account_id", "order_id")
        .agg(
            *aliased_columns(
                n_trades="count(*)",
                traded_qty="sum(qty)",
                mean_price="sum(qty * price) / sum(qty)",
            )
        )
    )
    finding = """CASE
        WHEN is_known IS NULL THEN 'unknown_order' WHEN filled_qty = traded_qty THEN 'matched' ELSE 'mismatch'
    END"""
    return (
        get_latest_orders(events)
        .selectExpr("*", "true AS is_known")
        .join(fills, ["account_id", "order_id"], "full")
        .fillna(0, ["n_trades", "traded_qty"])
        .selectExpr("* EXCEPT (is_known)", f"{finding} AS finding")
    )


def reconcile_positions(events: DataFrame) -> DataFrame:
    """Reconcile broker-reported positions against net traded quantity per account, symbol and product."""
    position_keys = ["account_id", "symbol", "product"]
    reports = _parse_events_with_id(
        events,
        ("OnPositions",),
        {"symbol": TEXT, "productType": TEXT, "netQty": number("BIGINT")},
    )
    reports = reports.selectExpr(
        "account_id",
        "id",
        "seq",
        "symbol",
        "productType AS product",
        "netQty AS reported",
    )
    signed_trades = valid_trades(events).select(
        *position_keys, *aliased_columns(traded="side * qty")
    )
    finding = """CASE
        WHEN reported_qty IS NULL THEN 'unreported' WHEN reported_qty = traded_qty THEN 'matched' ELSE 'mismatch'
    END"""
    return (
        get_latest_records(reports, ["account_id", "id"], by=["seq"])
        .filter("symbol != ''")
        .unionByName(signed_trades, allowMissingColumns=True)
        .groupBy(*position_keys)
        .agg(
            *aliased_columns(
                reported_qty="sum(reported)", traded_qty="coalesce(sum(traded), 0)"
            )
        )
        .select("*", *aliased_columns(finding=finding))
    )


def fifo_pnl(events: DataFrame) -> DataFrame:
    """Compute realized P&L and the open position per account and symbol using FIFO matching.

    Under FIFO, the nth unit bought always matches the nth unit sold, whichever came first. No queue is
    needed, because a running total per side determines how many of a trade's units were closed.
    """
    position_keys = ["account_id", "symbol"]
    trades = materialize(
        valid_trades(events).select(
            *position_keys, "first_seq", "side", "qty", "price"
        ),
        "trades",
    )
    matched_quantities = trades.groupBy(*position_keys).agg(
        *aliased_columns(
            matched="least(sum(if(side = 1, qty, 0)), sum(if(side = -1, qty, 0)))"
        )
    )
    with_running_qty = (
        Timeline.of(trades, [*position_keys, "side"], ["first_seq"])
        .running(units_so_far=total("qty"))
        .rows
    )
    return (
        lookup_join(with_running_qty, matched_quantities, position_keys, "inner")
        .select(
            "*",
            *aliased_columns(
                still_open="least(greatest(units_so_far - matched, 0), qty)"
            ),
        )
        .groupBy(*position_keys)
        .agg(
            *aliased_columns(
                n_trades="count(*)",
                closed_qty="max(matched)",
                realized_pnl="sum(-side * (qty - still_open) * price)",
                open_qty="sum(side * qty)",
                open_price="try_divide(sum(still_open * price), sum(still_open))",
            )
        )
    )


def slippage(events: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each trade's slippage against the mid price as of its first report. Positive values are a cost."""
    trade_columns = ["account_id", "trade_id", "symbol", "side", "qty", "price"]
    trades = valid_trades(events).select(
        *trade_columns, "first_seq", *aliased_columns(recv_ts="traded_at")
    )
    mid_prices = ticks.filter(IS_TWO_SIDED_BOOK).select(
        "symbol", "recv_ts", "tick_id", *aliased_columns(mid=book.MID_PRICE)
    )
    n_rows = events.select("recv_ts").union(ticks.select("recv_ts")).count()
    return with_recent_tick(trades, mid_prices, "symbol", "first_seq", n_rows).select(
        *trade_columns,
        *aliased_columns(
            traded_at="recv_ts",
            mid="match.mid",
            slippage_bps="10000 * side * (price - match.mid) / match.mid",
        ),
    )
