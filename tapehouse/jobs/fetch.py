"""Fetch historical data and store the broker's raw responses."""

from datetime import date

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.operators import replies, requests, universe
from tapehouse.schemas import REQUEST_COLUMNS
from tapehouse.sources import reply_files
from tapehouse.sources.broker import ReplySource
from tapehouse.sources.scratch import materialize


def _fetch_and_log_failures(
    requests_df: DataFrame, broker: ReplySource, error_log: str
) -> DataFrame:
    """Return each request with its classified response, and log failed requests in a format that can be retried."""
    outcomes = materialize(
        replies.count_candles(broker.answer(requests_df)), "outcomes"
    )
    failed = outcomes.filter("status != 'ok'").select(
        *REQUEST_COLUMNS,
        "response_id",
        *aliased_columns(status="if(calls = 0, 'unanswered', status)"),
        "code",
        "message"
    )
    failed.write.mode("append").parquet(error_log)
    return outcomes


def fetch_requests(
    requests_df: DataFrame, broker: ReplySource, *, target: str, error_log: str
) -> DataFrame:
    """Run each distinct request, append the successful responses to ``target``, and return each request's outcome."""
    outcomes = _fetch_and_log_failures(
        requests_df.select(*REQUEST_COLUMNS).distinct(), broker, error_log
    )
    outcomes.filter("status = 'ok'").select(
        "response_id", *REQUEST_COLUMNS, "body"
    ).write.mode("append").parquet(target)
    return outcomes.select(
        *REQUEST_COLUMNS, "calls", "response_id", "status", "n_candles"
    )


def backfill_by_dates(
    masters: DataFrame,
    broker: ReplySource,
    today: date,
    *,
    folder: str,
    error_log: str,
    years: int = 10
) -> DataFrame:
    """Backfill every listed equity up to yesterday in date chunks, saving the responses as ``reply_files`` in ``folder``.

    Returns one row per chunk with status ``saved``, ``failed`` or ``unanswered``. Candle counts for saved chunks come
    from reading the files back.
    """
    chunks = requests.dated_requests(universe.listed(masters, "equity"), today, years)
    outcomes = _fetch_and_log_failures(chunks, broker, error_log)
    successful = outcomes.filter("status = 'ok'")
    reply_files.save(successful, folder)

    join_keys = [*REQUEST_COLUMNS, "response_id"]
    saved_counts = replies.count_candles(reply_files.load(successful, folder)).select(
        *join_keys, "n_candles"
    )
    report_columns = aliased_columns(
        range_from="date(range_from)",
        range_to="date(range_to)",
        status="CASE WHEN status = 'ok' THEN 'saved' WHEN calls = 0 THEN 'unanswered' ELSE 'failed' END",
    )
    joined = outcomes.drop("n_candles").join(saved_counts, join_keys, "left")
    return joined.select("symbol", *report_columns, "response_id", "n_candles")
