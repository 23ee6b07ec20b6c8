"""Parse and classify the broker's raw replies to history requests."""

from pyspark.sql import DataFrame

from tapehouse.functions import clock, json_objects, aliased_columns
from tapehouse.operators.joins import lookup_join, get_latest_records_by_window
from tapehouse.schemas import BAR_VALUE_COLUMNS, REQUEST_COLUMNS

# The broker signals an expired session with this error code, or with this keyword in the message.
AUTH_ERROR_CODE = -16
AUTH_ERROR_WORD = "authenticate"
# Error code for exceeding the per-second, per-minute or per-day rate limit.
RATE_LIMIT_CODE = -353

_ENVELOPE_FIELDS = {
    "s": json_objects.TEXT,
    "code": json_objects.number("INT"),
    "message": json_objects.TEXT,
}

_STATUS_EXPR = f"""CASE
    WHEN NOT is_object THEN 'malformed'
    WHEN s = 'ok' THEN 'ok'
    WHEN code = {AUTH_ERROR_CODE} OR contains(lower(message), '{AUTH_ERROR_WORD}') THEN 'auth_error'
    ELSE 'api_error'
END"""

_IS_WELL_FORMED = f"""coalesce(
    size(entry) = {1 + len(BAR_VALUE_COLUMNS)}
    AND get(entry, 0) BETWEEN {clock.MIN_EPOCH_SECOND} AND {clock.MAX_EPOCH_SECOND}
    AND get(entry, 0) = rint(get(entry, 0)),
    false
)"""


def classify_replies(replies: DataFrame, with_candles: bool = False) -> DataFrame:
    """Add ``status``, ``code`` and ``message``, and optionally the ``candles`` array.

    The status is ``ok``, ``auth_error``, ``api_error``, or ``malformed`` if the body is not a JSON object.
    """
    fields = (
        {**_ENVELOPE_FIELDS, "candles": json_objects.NUMBER_ROWS}
        if with_candles
        else _ENVELOPE_FIELDS
    )
    return json_objects.with_json_fields(replies, "body", fields).selectExpr(
        "* EXCEPT (s, is_object)", f"{_STATUS_EXPR} AS status"
    )


def count_candles(replies: DataFrame) -> DataFrame:
    """Classify replies and add ``n_candles``: the candle count of a successful reply, null otherwise."""
    count_expr = "if(status = 'ok', bigint(coalesce(array_size(candles), 0)), NULL)"
    return classify_replies(replies, with_candles=True).selectExpr(
        "* EXCEPT (candles)", f"{count_expr} AS n_candles"
    )


def _explode_candles(replies: DataFrame) -> DataFrame:
    successful = classify_replies(replies, with_candles=True).filter("status = 'ok'")
    return successful.selectExpr(
        "response_id", "symbol", "resolution", "posexplode(candles) AS (pos, entry)"
    )


def decode(replies: DataFrame) -> DataFrame:
    """Return one typed row per well-formed candle entry: integer epoch seconds followed by five nullable numbers."""
    value_exprs = {
        name: f"get(entry, {index})"
        for index, name in enumerate(BAR_VALUE_COLUMNS, start=1)
    }
    return (
        _explode_candles(replies)
        .filter(_IS_WELL_FORMED)
        .select(
            "response_id",
            "pos",
            "symbol",
            "resolution",
            *aliased_columns(ts="timestamp_seconds(bigint(entry[0]))", **value_exprs),
        )
    )


def malformed_entries(replies: DataFrame) -> DataFrame:
    """Return the entries that ``decode`` skips, with their response ID and array position."""
    return _explode_candles(replies).filter(f"NOT {_IS_WELL_FORMED}")


def extract_latest_bars(replies: DataFrame, resolution: str = "1") -> DataFrame:
    """Decode and deduplicate bars, keeping the last occurrence in the latest reply."""
    bars = decode(replies.filter(replies["resolution"] == resolution)).drop(
        "resolution"
    )
    return get_latest_records_by_window(
        bars, ["symbol", "ts"], by=["response_id", "pos"]
    ).drop("pos")


def filter_failed_replies(replies: DataFrame) -> DataFrame:
    """Return the failed replies with their classification. The rows can be retried as requests unchanged."""
    return (
        classify_replies(replies)
        .filter("status != 'ok'")
        .select(*REQUEST_COLUMNS, "response_id", "status", "code", "message")
    )


def explain_failures(classified_replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the failed replies with their error catalog messages and whether a later retry succeeded."""
    last_successes = (
        classified_replies.filter("status = 'ok'")
        .groupBy(*REQUEST_COLUMNS)
        .agg(*aliased_columns(last_success="max(response_id)"))
    )
    messages_by_code = (
        catalog.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(*aliased_columns(texts="sort_array(collect_set(message))"))
    )
    enriched = lookup_join(
        lookup_join(
            classified_replies.filter("status != 'ok'"), last_successes, REQUEST_COLUMNS
        ),
        messages_by_code,
        ["code"],
    )
    return enriched.select(
        "response_id",
        *REQUEST_COLUMNS,
        "status",
        "code",
        *aliased_columns(
            catalog_messages="coalesce(texts, array())",
            recovered="coalesce(last_success > response_id, false)",
        ),
    )
