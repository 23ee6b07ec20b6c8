"""Physical plan checks: column pruning, filter and limit pushdown, shuffle counts and JSON parsing."""

import re

import pytest

from tapehouse.operators import microstructure
from tapehouse.plans.catalog import discover_plans
from tapehouse.sources.tables import read_table
from tests.support import get_executed_plan

PLANS = discover_plans()


@pytest.mark.parametrize(
    ("name", "columns"),
    [("index_beta", {"tick_id", "symbol", "recv_ts", "ltp"})],
)
def test_scans_prune_unused_columns(spark, data_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(PLANS[name](spark, data_dir))
    )
    assert {
        column for scan in scans for column in re.findall(r"(\w+)#", scan)
    } == columns


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(resolution,D\)",
        get_executed_plan(PLANS["continuous_futures"](spark, data_dir)),
    )


@pytest.mark.parametrize("name", ["top_movers", "universe_sample", "correlated_peers"])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(PLANS[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_candles",
        "session_vwap",
        "macd_signal",
        "signed_order_flow",
        "spread_depth_summary",
    ],
)
def test_plan_has_single_shuffle(spark, data_dir, name):
    assert get_executed_plan(PLANS[name](spark, data_dir)).count("Exchange ") == 1


@pytest.mark.parametrize("name", ["feed_latency_quantiles", "option_chain_daily"])
def test_json_is_parsed_in_single_plan_node(spark, data_dir, name):
    plan_lines = get_executed_plan(PLANS[name](spark, data_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


@pytest.mark.parametrize("name", ["quote_lookup", "futures_basis", "correlated_peers"])
def test_plan_avoids_cross_joins_nested_loops_and_python_udfs(spark, data_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        get_executed_plan(PLANS[name](spark, data_dir)),
    )


@pytest.mark.parametrize("operator", [microstructure.signed_order_flow])
def test_chained_steps_over_slices_share_one_scan_and_one_shuffle(
    spark, data_dir, tiny_slices, operator
):
    plan_lines = get_executed_plan(
        operator(read_table(spark, data_dir, "captured_ticks"))
    ).splitlines()
    assert sum("FileScan parquet [tick_id" in line for line in plan_lines) == 1
    assert (
        sum(
            "Exchange hashpartitioning" in line and "_slice" in line
            for line in plan_lines
        )
        == 1
    )
