"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")

# Parameters of a history API request, all sent as strings.
REQUEST_COLUMNS = (
    "symbol",
    "resolution",
    "date_format",
    "range_from",
    "range_to",
    "cont_flag",
)

# Fields of the broker's quote, depth and index messages, in tick table column order.
QUOTE_FIELDS = {
    "ltp": "DOUBLE",
    "vol_traded_today": "BIGINT",
    "last_traded_time": "BIGINT",
    "exch_feed_time": "BIGINT",
    "bid_size": "INT",
    "ask_size": "INT",
    "bid_price": "DOUBLE",
    "ask_price": "DOUBLE",
    "last_traded_qty": "INT",
    "tot_buy_qty": "BIGINT",
    "tot_sell_qty": "BIGINT",
    "avg_trade_price": "DOUBLE",
    "low_price": "DOUBLE",
    "high_price": "DOUBLE",
    "lower_ckt": "DOUBLE",
    "upper_ckt": "DOUBLE",
    "open_price": "DOUBLE",
    "prev_close_price": "DOUBLE",
    "ch": "DOUBLE",
    "chp": "DOUBLE",
}
BOOK_SIDES = ("bid", "ask")
BOOK_LEVELS = (1, 2, 3, 4, 5)
DEPTH_FIELDS = {
    f"{side}_{measure}{level}": sql_type
    for measure, sql_type in (("price", "DOUBLE"), ("size", "INT"), ("order", "INT"))
    for side in BOOK_SIDES
    for level in BOOK_LEVELS
}
TICK_FIELDS = QUOTE_FIELDS | DEPTH_FIELDS
INDEX_FIELDS = {
    name: QUOTE_FIELDS[name]
    for name in (
        "ltp",
        "prev_close_price",
        "ch",
        "chp",
        "exch_feed_time",
        "high_price",
        "low_price",
        "open_price",
    )
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


BAR_SCHEMA = "ts TIMESTAMP, " + to_ddl(dict.fromkeys(BAR_VALUE_COLUMNS, "DOUBLE"))
CANDLE_SCHEMA = f"symbol STRING, {BAR_SCHEMA}"
REQUEST_SCHEMA = to_ddl(dict.fromkeys(REQUEST_COLUMNS, "STRING"))
# Feed schema for clients that number their connections and reset the message counter on each one.
CONNECTED_FEED_SCHEMA = (
    "connection_id BIGINT, counter BIGINT, recv_ts TIMESTAMP, message STRING"
)

TABLE_SCHEMAS = {
    "symbol_masters": "file_id BIGINT, segment STRING, fetched_at TIMESTAMP, body STRING",
    "history_responses": f"response_id BIGINT, {REQUEST_SCHEMA}, received_at TIMESTAMP, body STRING",
    "stored_candles": CANDLE_SCHEMA,
    "index_candles": CANDLE_SCHEMA,
    "candle_archives": "path STRING, modified_at TIMESTAMP, content BINARY",
    "feed_messages": "seq BIGINT, recv_ts TIMESTAMP, message STRING",
    "captured_ticks": f"tick_id BIGINT, symbol STRING, recv_ts TIMESTAMP, {to_ddl(TICK_FIELDS)}, type STRING",
    "index_ticks": f"tick_id BIGINT, symbol STRING, recv_ts TIMESTAMP, {to_ddl(INDEX_FIELDS)}, type STRING",
    "quote_requests": "request_id BIGINT, requested_at TIMESTAMP, symbols STRING",
    "unsubscribe_rules": "rule_id BIGINT, symbol STRING, threshold DOUBLE",
    "account_events": "seq BIGINT, account_id BIGINT, recv_ts TIMESTAMP, channel STRING, payload STRING",
    "api_log": "line_id BIGINT, log_line STRING",
    "error_catalog": "code INT, message STRING, description STRING",
}
