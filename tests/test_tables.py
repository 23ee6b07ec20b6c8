"""Tests for the candle table, database tables and the scratch directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from tapehouse.sources import scratch
from tests.support import MARKET_OPEN, make_flat_bar, frame, collect_tuples


def bars(spark, **prices):
    return frame(
        spark,
        "stored_candles",
        [make_flat_bar(symbol, MARKET_OPEN, price) for symbol, price in prices.items()],
    )


def read_closes_by_symbol(table):
    return dict(sorted(collect_tuples(table.read(), "symbol", "close")))


def with_response_id(df, response_id):
    return df.selectExpr("*", f"{response_id}L AS response_id")


def snapshot_parquet_files(directory):
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("*.parquet")}


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_copies_removes_only_data_materialized_inside_context(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    preexisting_df = scratch.materialize(spark.range(1), "earlier")
    with scratch.temporary_copies():
        temp_df = scratch.materialize(preexisting_df, "copy")
        quarantined_df = scratch.quarantine(preexisting_df, "report")
        assert exists(temp_df)
    assert exists(preexisting_df) and exists(quarantined_df) and not exists(temp_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
