"""Tests for request planning, API responses and the client log. Malformed bodies and log lines are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from itertools import groupby

import pytest

from tapehouse.operators import client_log, replies
from tests.support import assert_rows_equal, get_executed_plan, frame, ist, reply

NOW = ist("2024-09-07 05:30")


def make_responses_df(spark, *rows):
    return frame(spark, "history_responses", rows)


def utc_from_epoch(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def test_classifies_response_status(spark):
    expected = {
        '{"s":"ok","code":200,"candles":"junk"}': ("ok", 200, None),
        '{"s":"ok","code":-16}': ("ok", -16, None),
        '{"s":"error","code":-16}': ("auth_error", -16, None),
        '{"message":"Could not AUTHENTICATE"}': (
            "auth_error",
            None,
            "Could not AUTHENTICATE",
        ),
        '{"message":"Authentication failed","code":"-16"}': (
            "api_error",
            None,
            "Authentication failed",
        ),
        '{"s":"OK","message":["authenticate"]}': ("api_error", None, None),
        "{}": ("api_error", None, None),
        **dict.fromkeys([None, "[1]", '{"s":"ok","code":1'], ("malformed", None, None)),
    }
    classified_df = replies.classify_replies(
        make_responses_df(
            spark, *(reply(i, "A", body) for i, body in enumerate(expected))
        )
    )
    assert_rows_equal(
        classified_df.select("body", "status", "code", "message"),
        [(body, *row) for body, row in expected.items()],
    )


def test_malformed_entries_are_skipped_without_dropping_valid_ones(spark):
    malformed = [
        None,
        [],
        [60, 1, 2],
        [60, 1, 2, 3, 4, 5, 6],
        [None, 1, 2, 3, 4, 5],
        [60.5, 1, 2, 3, 4, 5],
        [60, "1", 2, 3, 4, 5],
    ]
    malformed += [[10**18, 1, 2, 3, 4, 5], "text"]
    responses_df = make_responses_df(
        spark,
        reply(1, "A", [*malformed, [120, 1, 2.5, None, 2, 10]]),
        reply(2, "A", {"s": "ok"}),
    )
    assert_rows_equal(
        replies.decode(responses_df),
        [(1, len(malformed), "A", "1", utc_from_epoch(120), 1, 2.5, None, 2, 10)],
    )
    assert_rows_equal(
        replies.malformed_entries(responses_df).select("response_id", "pos"),
        [(1, pos) for pos in range(len(malformed))],
    )
    assert_rows_equal(
        replies.count_candles(responses_df).select("n_candles"),
        [(len(malformed) + 1,), (0,)],
    )


def test_deduplicates_bars_by_latest_response_then_last_entry(spark):
    responses_df = make_responses_df(
        spark,
        reply(2, "A", [[60, 1, 1, 1, 1, 1], [60, 2, 2, 2, None, 2]]),
        reply(1, "A", [[0] * 6, [0] * 6, [60, 3, 3, 3, 3, 3]]),
        reply(3, "A", [[60, 4, 4, 4, 4, 4]], resolution="D"),
    )
    assert_rows_equal(
        replies.extract_latest_bars(responses_df).select("ts", "open", "close"),
        [(utc_from_epoch(0), 0, 0), (utc_from_epoch(60), 2, None)],
    )


def test_decoded_bars_are_sorted_only_after_single_shuffle(spark):
    bars_df = replies.extract_latest_bars(
        make_responses_df(spark, *(reply(n, "A", [[60, *[n] * 5]]) for n in (2, 1)))
    )
    after_shuffle, before_shuffle = get_executed_plan(bars_df).split("Exchange ")
    assert after_shuffle.count("Sort [") == 1 and "Sort" not in before_shuffle
    assert_rows_equal(bars_df.select("close", "response_id"), [(2, 2)])


def test_failures_get_distinct_catalog_messages_and_recovered_flag(spark):
    error_body = {"s": "error", "code": -5}
    responses_df = make_responses_df(
        spark,
        reply(1, "A", error_body),
        reply(2, "A", []),
        reply(3, "A", error_body),
        reply(4, "B", None),
    )
    catalog_df = frame(
        spark,
        "error_catalog",
        [(-5, "b", ""), (-5, "a ", ""), (-5, "b", ""), (-5, None, ""), (None, "x", "")],
    )
    report_df = replies.explain_failures(
        replies.classify_replies(responses_df), catalog_df
    ).select("response_id", "catalog_messages", "recovered")
    assert_rows_equal(
        report_df, [(1, ["a ", "b"], True), (3, ["a ", "b"], False), (4, [], False)]
    )


def log(spark, *lines):
    return frame(
        spark,
        "api_log",
        [
            (line_id, json.dumps(line) if isinstance(line, dict) else line)
            for line_id, line in enumerate(lines)
        ],
    )


def make_error_log_entry(time, error="slow", task=None):
    return {
        "level": "ERROR",
        "timestamp": f"2025-02-10 {time}",
        "taskName": task,
        "message": {"API": "/x", "error": error},
    }


def test_log_summary_counts_lines_with_unparseable_timestamps(spark):
    entries = [
        make_error_log_entry(time)
        for time in (
            "09:30:00,125+0530",
            "03:00:00,000-0200",
            "09:00:00",
            "25:00:00,000+0530",
        )
    ]
    log_df = log(
        spark,
        *entries,
        {"level": "ERROR", "message": "plain"},
        {"level": "error"},
        '{"level": "ERROR"',
        "",
    )
    expected = [
        (
            "/x",
            None,
            "slow",
            4,
            ist("2025-02-10 09:30:00.125"),
            ist("2025-02-10 10:30"),
        ),
        (None, None, None, 1, None, None),
    ]
    assert_rows_equal(client_log.summarize(log_df), expected)
    assert_rows_equal(
        client_log.find_malformed_lines(log_df).select("line_id"), [(6,), (7,)]
    )


def test_outage_continues_across_gap_of_exactly_one_minute(spark, either_slicing):
    error_burst = [
        make_error_log_entry("09:00:00,000+0530", error, task)
        for error, task in (("b", "t1"), ("b", "t1"), ("", "t2"), ("", None))
    ]
    error_burst += [make_error_log_entry("09:01:00,000+0530", None)] * 3
    log_df = log(spark, *error_burst, *[make_error_log_entry("09:02:00,001+0530")] * 4)
    assert_rows_equal(
        client_log.detect_outages(log_df),
        [("/x", ist("2025-02-10 09:00"), ist("2025-02-10 09:01"), 7, 2, "")],
    )
