"""Check plans that read or write tar.gz archives against a Python reference, since SQL cannot express them."""

from datetime import datetime, time, timedelta

import pytest

from tapehouse.functions.clock import IST
from tapehouse.plans import AS_OF
from tapehouse.plans.stores import queries as store_plans
from tests.plain_history import ReferenceHistory, chunks
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def history(data_dir):
    return ReferenceHistory(data_dir)


def expected_archive_start(bars):
    if not bars:
        return AS_OF - timedelta(days=3650)
    return datetime.combine(
        max(bars).astimezone(IST).date() + timedelta(days=1), time(), IST
    )


def expected_table_start(bars):
    return max(bars) + timedelta(days=1) if bars else AS_OF - timedelta(days=1095)


def flatten_bars(bars_by_symbol):
    return [
        (symbol, ts, *values)
        for symbol, bars in bars_by_symbol.items()
        for ts, values in bars.items()
    ]


def total_volume(bars):
    volumes = [values[-1] for values in bars.values() if values[-1] is not None]
    return sum(volumes) if volumes else None


def test_archive_export(spark, data_dir, history):
    def format_ts(ts):
        return ts.astimezone(IST).strftime("%Y-%m-%dT%H:%M:%S.000000+0530")

    expected = [
        (
            symbol,
            f"{stem}.tar.gz",
            f"{stem}.csv",
            len(bars),
            format_ts(min(bars)),
            format_ts(max(bars)),
            total_volume(bars),
        )
        for symbol, bars in history.stored.items()
        if bars and (stem := symbol.replace(":", "_"))
    ]
    manifest = collect_tuples(store_plans.archive_export(spark, data_dir))
    assert_rows_equal([row[:-1] for row in manifest], expected)
    assert all(row[-1] > 0 for row in manifest)
