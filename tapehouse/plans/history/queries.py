"""Plans for history API requests, broker responses and error reporting."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import clock, aliased_columns, quoted
from tapehouse.operators import client_log, replies, universe
from tapehouse.plans import AS_OF
from tapehouse.sources import scratch
from tapehouse.sources.tables import read_table


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each broker response as a success, an authentication error, another error or malformed."""
    classified_df = replies.classify_replies(
        read_table(spark, data_dir, "history_responses")
    )
    return classified_df.select("response_id", "symbol", "status", "code", "message")


def history_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses into typed candle rows, quarantining malformed entries."""
    responses_df = read_table(spark, data_dir, "history_responses")
    scratch.quarantine(replies.malformed_entries(responses_df), "malformed-entries")
    return replies.decode(responses_df)


def failed_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests with their error catalog descriptions, persisting them so they can be retried."""
    classified_df = replies.classify_replies(
        read_table(spark, data_dir, "history_responses")
    )
    report_df = replies.explain_failures(
        classified_df, read_table(spark, data_dir, "error_catalog")
    )
    return scratch.quarantine(report_df, "failed-requests").drop(
        "resolution", "date_format", "cont_flag"
    )


def api_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize client log errors by endpoint, task and message, quarantining lines that are not JSON objects."""
    log_df = read_table(spark, data_dir, "api_log")
    scratch.quarantine(client_log.find_malformed_lines(log_df), "unreadable-log-lines")
    return client_log.summarize(log_df)


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client log errors into outages per endpoint."""
    return client_log.detect_outages(read_table(spark, data_dir, "api_log"))
