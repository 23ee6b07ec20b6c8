"""Decoding and routing for the raw market feed, a table or stream of ``seq, recv_ts, message``.

These transformations process each message independently, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tapehouse.functions import json_objects, aliased_columns, is_in, map_value
from tapehouse.operators.joins import lookup_join
from tapehouse.schemas import TICK_FIELDS

# Broker message types: data (quote, depth and index) and connection control.
DATA_TYPES = ("sf", "dp", "if")
CONTROL_TYPES = ("cn", "ful", "sub")
# The subscription channel that delivers each type.
CHANNELS = {"sf": "SymbolUpdate", "if": "SymbolUpdate", "dp": "DepthUpdate"}
# Type names as stored in the index and futures tables.
STORED_TYPES = {"sf": "market", "if": "index"}

# Sort key for feed messages: ``seq`` increases within an epoch.
ORDER = ("epoch", "seq")
POSITION = "struct(epoch, seq)"

HAS_SYMBOL = "symbol != ''"
IS_DATA = is_in("type", DATA_TYPES)
IS_QUOTE = is_in("type", ("sf", "if"))
IS_CONTROL = is_in("type", CONTROL_TYPES)
STORED_TYPE = map_value("type", STORED_TYPES, otherwise="type")

IS_EQUITY_MESSAGE = f"(endswith(symbol, '-EQ') AND {is_in('type', ('sf', 'dp'))})"
IS_FUTURES_MESSAGE = f"(endswith(symbol, 'FUT') AND {is_in('type', ('sf', 'dp'))})"
IS_INDEX_MESSAGE = f"(endswith(symbol, '-INDEX') AND NOT {IS_CONTROL})"


def by_count(messages: DataFrame) -> DataFrame:
    """Add a constant ``epoch`` so messages order by ``seq`` alone, ignoring timestamps. ``seq`` must never reset."""
    return messages.selectExpr("*", "0L AS epoch")


def by_arrival(messages: DataFrame) -> DataFrame:
    """Derive ``epoch`` from ``recv_ts``, so that ``seq`` only breaks ties and may reset at any time."""
    return messages.selectExpr("*", "unix_micros(recv_ts) AS epoch")


def by_connection(messages: DataFrame) -> DataFrame:
    """Use the increasing ``connection_id`` as ``epoch`` and the per-connection ``counter`` as ``seq``."""
    return messages.withColumnsRenamed({"connection_id": "epoch", "counter": "seq"})


def with_epoch(messages: DataFrame) -> DataFrame:
    """Ensure messages have the ``epoch, seq`` columns that identify and order them.

    An existing ``epoch`` is kept. Otherwise use ``by_connection`` if there is a ``connection_id``, else ``by_arrival``.
    """
    if "epoch" in messages.columns:
        return messages
    return (
        by_connection(messages)
        if "connection_id" in messages.columns
        else by_arrival(messages)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop replayed messages. Replays are exact duplicates, so it does not matter which row is kept."""
    return messages.distinct()


def json_fields(fields: Iterable[str]) -> dict[str, json_objects.JsonField]:
    """Return the JSON field specs for ``symbol``, ``type`` and the given tick fields."""
    numeric_fields = {name: json_objects.number(TICK_FIELDS[name]) for name in fields}
    return {"symbol": json_objects.TEXT, "type": json_objects.TEXT, **numeric_fields}


def decode(
    feed: DataFrame, fields: Iterable[str] = (), with_keys: bool = False
) -> DataFrame:
    """Add ``is_object``, ``symbol``, ``type`` and the given tick fields; missing or invalid values become null.

    ``with_keys`` adds ``keys``, the message's top-level keys, to distinguish a missing field from a null one.
    """
    decoded = json_objects.with_json_fields(feed, "message", json_fields(fields))
    if not with_keys:
        return decoded
    return decoded.selectExpr(
        "*", "explode(array(if(is_object, json_object_keys(message), NULL))) AS keys"
    )


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each JSON object in the feed into a wide row, including its sorted key names."""
    return (
        decode(feed, TICK_FIELDS, with_keys=True)
        .filter("is_object")
        .selectExpr(
            "seq",
            "recv_ts",
            "symbol",
            "type",
            "sort_array(array_distinct(keys)) AS key_names",
            *TICK_FIELDS,
        )
    )


def broken_messages(feed: DataFrame) -> DataFrame:
    """Return malformed messages: those that are null or not a JSON object."""
    return json_objects.filter_non_objects(feed, "message")


def route_messages(feed: DataFrame) -> DataFrame:
    """Return each message's route in the equity capture and in the index and futures capture."""
    route_by_type = map_value(
        "type", {"sf": "market", "dp": "depth"}, otherwise="'drop'"
    )
    is_routable = f"{HAS_SYMBOL} AND NOT {IS_CONTROL}"
    routed = decode(feed).select(
        "seq",
        "symbol",
        "type",
        *aliased_columns(
            equity_route=f"if({is_routable}, {route_by_type}, 'drop')",
            index_futures_route=f"if({is_routable}, if({IS_INDEX_MESSAGE}, 'index', {route_by_type}), 'drop')",
        ),
    )
    return routed.select(
        "*",
        *aliased_columns(
            routed_type=f"if(index_futures_route = 'drop', NULL, {STORED_TYPE})"
        ),
    )


def filter_captured_messages(decoded: DataFrame) -> DataFrame:
    """Keep the messages that a capture would use, labelled with their instrument category in ``trail``.

    The input must already have ``epoch``, ``symbol`` and ``type``.
    """
    category = f"""CASE
        WHEN {IS_INDEX_MESSAGE} THEN 'index' WHEN {IS_FUTURES_MESSAGE} THEN 'futures' WHEN {IS_EQUITY_MESSAGE} THEN 'equity'
    END"""
    return decoded.select(
        *ORDER, *aliased_columns(trail=category), "recv_ts", "symbol", "message"
    ).filter("trail IS NOT NULL")


def trails(feed: DataFrame) -> DataFrame:
    """Decode raw messages and apply ``filter_captured_messages``."""
    return filter_captured_messages(decode(with_epoch(feed)))


def subscriptions(symbols: DataFrame) -> DataFrame:
    """Return one row per symbol and channel: quotes and depth for equities and futures, quotes for indices."""
    channels = f"""CASE
        WHEN kind IN ('equity', 'future') THEN array('{CHANNELS["sf"]}', '{CHANNELS["dp"]}')
        WHEN kind = 'index' THEN array('{CHANNELS["if"]}')
    END"""
    return symbols.selectExpr("symbol", "kind", f"explode({channels}) AS channel")


def decode_channel_messages(feed: DataFrame) -> DataFrame:
    """Decode the data messages that have a symbol and add their subscription ``channel``."""
    return (
        decode(feed)
        .filter(f"{HAS_SYMBOL} AND {IS_DATA}")
        .select("*", *aliased_columns(channel=map_value("type", CHANNELS)))
    )


def subscribed_messages(feed: DataFrame, subscribed: DataFrame) -> DataFrame:
    """Return the raw messages whose symbol and channel match a row of ``subscriptions``."""
    delivered = lookup_join(
        decode_channel_messages(feed), subscribed, ["symbol", "channel"], "inner"
    )
    return delivered.select("seq", "recv_ts", "symbol", "kind", "channel", "message")


def quotes(feed: DataFrame, *fields: str) -> DataFrame:
    """Return the sort key, ``symbol, recv_ts, ltp`` and ``fields`` of quote and index messages that have a symbol."""
    decoded = decode(feed, ["ltp", *fields]).filter(f"{HAS_SYMBOL} AND {IS_QUOTE}")
    order_columns = [name for name in ORDER if name in feed.columns]
    return decoded.select(*order_columns, "symbol", "recv_ts", "ltp", *fields)


def priced_quotes(feed: DataFrame, *fields: str) -> DataFrame:
    """Return the ``quotes`` that have a last traded price. With no extra fields, this is the lite feed."""
    return quotes(feed, *fields).filter("ltp IS NOT NULL")
