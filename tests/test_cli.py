import json

import pytest

from tapehouse import cli
from tapehouse.plans import sql
from tapehouse.schemas import CONNECTED_FEED_SCHEMA
from tapehouse.streaming.books import AccountBooks
from tests.support import MARKET_OPEN, assert_rows_equal, frame, reply


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""

    def run_command(command):
        args = cli.build_parser().parse_args(
            command.replace("~", str(tmp_path)).split()
        )
        args.run(spark, args)

    (tmp_path / "cash.json").write_text('"NSE:A-EQ": {},')
    return run_command


def test_runs_plan_by_name(spark, data_dir, tmp_path, run):
    run(f"plan universe_sample --data {data_dir} --target ~/sample")
    assert spark.read.parquet(str(tmp_path / "sample")).columns == [
        "kind",
        "place",
        "symbol",
        "side",
    ]


def test_history_job_requires_exactly_one_broker(run):
    with pytest.raises(SystemExit, match="--connect or --recording"):
        run(
            "backfill --cash-master ~/cash.json --folder ~/replies --error-log ~/errors"
        )


RECORDING_ARGS = "--masters @/symbol_masters.parquet --recording @/history_responses.parquet --error-log ~/errors"
FEED_ARGS = "--source @/{feed_messages.parquet} --checkpoint ~/state"
ACCOUNT_ARGS = "--source @/{account_events.parquet} --checkpoint ~/state"


# Maps each command to a query over the plans' SQL that returns as many rows as the command must write.
WRITE_COMMANDS = {
    f"backfill {RECORDING_ARGS} --today 2025-03-07 --folder ~/out": "({dated_chunk_backfill}) WHERE status = 'saved'",
    "fetch-requests --requests @/history_responses.parquet --recording @/history_responses.parquet "
    "--error-log ~/errors --target ~/out": "({history_fetch_with_retry}) WHERE status = 'ok'",
    f"capture-index-futures --masters @/symbol_masters.parquet {FEED_ARGS} --index-target ~/out "
    "--futures-target ~/futures --trails ~/trails": "({index_futures_tick_capture}) WHERE kind = 'index'",
    f"capture-accounts {ACCOUNT_ARGS} --channels OnTrades --target ~/out": (
        "({account_event_capture}) WHERE book = 'trades'"
    ),
    "value-accounts --events @/{account_events.parquet} --ticks @/{captured_ticks.parquet} --checkpoint ~/state "
    "--target ~/out": "({live_account_pnl})",
    f"follow-feed lite-ticks {FEED_ARGS} --target ~/out": "({lite_ticks})",
    f"decode-feed {FEED_ARGS} --target ~/out --rejects ~/rejects": "({feed_decode})",
    f"filter-feed --masters @/symbol_masters.parquet {FEED_ARGS} --target ~/out": "({feed_subscription_filter})",
    f"unsubscribe-above --rules @/unsubscribe_rules.parquet {FEED_ARGS} --target ~/out": "({unsubscribe_above_threshold})",
    "upsert-replies --source @/{history_responses.parquet} --checkpoint ~/state --table ~/out": (
        "({candle_upsert_stream}) WHERE response_id IS NOT NULL"
    ),
}


def test_capture_feed_merges_messages_across_connections(spark, tmp_path, run):
    quote, depth = (
        {"symbol": "NSE:A-EQ", "type": message_type, key: 5}
        for message_type, key in (("sf", "ltp"), ("dp", "bid_size1"))
    )
    rows = [
        (1, 1, MARKET_OPEN, json.dumps(quote)),
        (2, 1, MARKET_OPEN, json.dumps(depth)),
    ]
    frame(spark, CONNECTED_FEED_SCHEMA, rows).write.parquet(str(tmp_path / "inbox"))
    stream_args = "--source ~/inbox --order connection --checkpoint ~/state"
    run(f"capture-feed --cash-master ~/cash.json {stream_args} --target ~/out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "ticks")).select(
            "epoch", "seq", "ltp"
        ),
        [(2, 1, 5)],
    )


def test_incomplete_reload_appears_in_backlog(spark, tmp_path, run, capsys):
    frame(spark, "history_responses", [reply(1, "NSE:A25MAR10CE", None)]).write.parquet(
        str(tmp_path / "replies")
    )
    run(
        "load-options --requests ~/replies --recording ~/replies --error-log ~/log --journal ~/calls --archives ~/out"
    )
    assert "incomplete" in capsys.readouterr().out
    run("compact-journal --journal ~/calls --target ~/compacted")
    for journal in ("calls", "compacted"):
        run(f"show-backlog --journal ~/{journal}")
        assert "NSE:A25MAR10CE" in capsys.readouterr().out


def test_highest_response_id_takes_precedence_across_commands(spark, tmp_path, run):
    for response_id in (9, 3):
        response_df = frame(
            spark,
            "history_responses",
            [
                reply(
                    response_id,
                    "A",
                    [[int(MARKET_OPEN.timestamp()), *[response_id] * 5]],
                )
            ],
        )
        response_df.write.parquet(str(tmp_path / f"reply{response_id}"))
    run(
        "upsert-replies --source ~/reply9 --checkpoint ~/state --table ~/candles --period day"
    )
    run(
        "load-history --requests ~/reply3 --recording ~/reply3 --error-log ~/log --journal ~/calls --table ~/candles"
    )
    run("compact-table --table ~/candles --target ~/compact --period year")
    run("export-csv --table ~/compact --folder ~/csv")
    assert (tmp_path / "csv" / "A.csv").read_text().splitlines()[1:] == [
        "2025-03-06T09:15:00.000000+0530" + ",9.0" * 5
    ]
