import random
from itertools import groupby

import pytest

from tapehouse.operators import timeline
from tapehouse.operators.components import connected_components
from tapehouse.operators.joins import (
    as_of_join,
    lookup_join,
    get_latest_records,
    range_join,
)
from tapehouse.operators.timeline import SLICE, Timeline
from tapehouse.session import configured
from tests.support import (
    after_open,
    assert_rows_equal,
    get_executed_plan,
    frame,
    collect_tuples,
)

SECONDS_PER_DAY = 86400


def make_skewed_rows():
    """Return rows with one hot key, a null key and a few small keys, including long runs of null values."""
    rng = random.Random(1)
    keys = ["busy"] * 300 + [None] * 60 + ["a", "b", "b", "c"]
    return [
        (
            key,
            7 * i - 500,
            None if 40 < i < 120 or rng.random() < 0.3 else rng.randint(-9, 9),
        )
        for i, key in enumerate(keys)
    ]


def test_running_aggregates_match_python_reference(spark, either_slicing):
    rows, expected = make_skewed_rows(), []
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group, start=1):
            exclusive_prefix, inclusive_prefix = (
                [value for value in values[:end] if value is not None]
                for end in (n, n + 1)
            )
            running = (
                (sum(inclusive_prefix), inclusive_prefix[-1])
                if inclusive_prefix
                else (None, None)
            )
            expected.append(
                (
                    *row,
                    n,
                    *running,
                    max(exclusive_prefix, default=None),
                    values[n - 1],
                    values[n + 1],
                )
            )

    result = Timeline.of(
        frame(spark, "key STRING, at BIGINT, v BIGINT", rows), ["key"], ["at"]
    ).running(
        n=timeline.position(),
        total=timeline.total("v"),
        latest=timeline.latest("v"),
        highest=timeline.max_before("v"),
        before=timeline.lag_value("v"),
        after=timeline.lead_value("v"),
    )
    assert_rows_equal(result.rows, expected)


def test_running_aggregates_handle_slices_emptied_by_filter(spark, tiny_slices):
    source = Timeline.of(
        spark.range(400).selectExpr("'k' AS key", "id"), ["key"], ["id"], costly=True
    )
    filtered = source.running(n=timeline.position()).then(
        lambda df: df.filter("n IN (1, 200, 400)")
    )
    assert_rows_equal(
        filtered.running(after=timeline.lead_value("n")).rows.select("n", "after"),
        [(1, 200), (200, 400), (400, None)],
    )


def test_only_skewed_key_is_split_into_slices(spark):
    skewed_df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    skewed_timeline = Timeline.of(skewed_df, ["key"], ["id"])
    slice_counts = collect_tuples(
        skewed_timeline.sliced.filter(f"{SLICE} IS NOT NULL")
        .groupBy("key", SLICE)
        .count()
    )
    assert {key for key, _, _ in slice_counts} == {-1}
    assert max(size for _, _, size in slice_counts) < 2 * skewed_timeline.slice_rows


def test_blocks_include_lookback_rows(spark, tiny_slices):
    blocks_df = Timeline.of(
        spark.range(200).selectExpr("'k' AS key", "id"), ["key"], ["id"]
    ).blocks_with_history(19)
    rows = sorted(collect_tuples(blocks_df, "block", "id", "is_history"))
    assert [row_id for _, row_id, is_history in rows if not is_history] == list(
        range(200)
    )
    for _, block in groupby(rows, lambda row: row[0]):
        block = list(block)
        row_ids = {row_id for _, row_id, _ in block}
        assert len(row_ids) == len(block)
        assert all(
            row_ids.issuperset(range(max(row_id - 19, 0), row_id))
            for _, row_id, is_history in block
            if not is_history
        )


def test_as_of_join_matches_brute_force(spark, either_slicing):
    rng = random.Random(2)
    facts = [(rng.choice("aaab"), rng.randint(5, 40), i) for i in range(150)]
    probes = [(rng.choice("aabc"), rng.randint(0, 45), i) for i in range(100)]
    joined_df = as_of_join(
        frame(spark, "key STRING, at INT, probe BIGINT", probes),
        frame(spark, "key STRING, at INT, fact BIGINT", facts),
        "key",
        "at",
        probe_id="probe",
        fact_id="fact",
        rank=["at", "fact"],
    )
    expected = [
        (
            probe_id,
            max(
                (
                    (ts, fact_id)
                    for key, ts, fact_id in facts
                    if key == probe_key and ts <= probe_ts
                ),
                default=(0, None),
            )[1],
        )
        for probe_key, probe_ts, probe_id in probes
    ]
    assert_rows_equal(joined_df.select("probe", "match.fact"), expected)


def test_range_join_matches_brute_force(spark):
    rng = random.Random(3)
    bars = [
        (symbol, after_open(day * SECONDS_PER_DAY))
        for symbol in "ab"
        for day in range(60)
    ]
    ranges = [
        (
            rng.choice("abc"),
            *(after_open(rng.randint(-5, 65) * SECONDS_PER_DAY) for _ in range(2)),
        )
        for _ in range(30)
    ]
    joined_df = range_join(
        frame(spark, "symbol STRING, ts TIMESTAMP", bars),
        frame(
            spark,
            "symbol STRING, from_ts TIMESTAMP, to_ts TIMESTAMP",
            [*ranges, ("a", None, None)],
        ),
        bucket_days=7,
    )
    assert_rows_equal(
        joined_df,
        [
            (symbol, ts, start, end)
            for symbol, ts in bars
            for range_symbol, start, end in ranges
            if symbol == range_symbol and start <= ts <= end
        ],
    )


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    df = frame(
        spark,
        "key STRING, version INT, v INT",
        [("a", None, 1), ("a", 2, None), ("a", 1, 3), ("b", None, 4)],
    )
    assert_rows_equal(
        get_latest_records(df, ["key"], by=["version"]),
        [("a", 2, None), ("b", None, 4)],
    )


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, -1, id % 999) AS key", "xxhash64(id) AS v"
    )
    with configured(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").max("v", "count")
        )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains(spark, shuffled):
    chain = list(range(70))
    if shuffled:
        random.Random(4).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 102)]
    assert_rows_equal(
        connected_components(frame(spark, "a INT, b INT", edges)),
        [*((node, 0) for node in range(1, 70)), (101, 100)],
    )
