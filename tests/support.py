"""Helpers for building test DataFrames and comparing results."""

import json
import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.functions.clock import IST
from tapehouse.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")


def ist(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=IST)


def epoch(text: str) -> int:
    return int(ist(text).timestamp())


MARKET_OPEN = ist("2025-03-06 09:15")


def after_open(seconds: float) -> datetime:
    return MARKET_OPEN + timedelta(seconds=seconds)


def frame(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, or dicts that may omit columns. ``schema`` is DDL or an input table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def message(seq: int, recv_ts: datetime | None = None, **fields) -> tuple:
    """Build a feed message row. ``recv_ts`` defaults to ``seq`` seconds after market open."""
    return seq, recv_ts or after_open(seq), json.dumps(fields)


def make_flat_bar(
    symbol: str, ts: datetime, price: float, volume: float = 1.0
) -> tuple:
    return symbol, ts, price, price, price, price, volume


def masters(spark, cash=(), derivatives=()) -> DataFrame:
    segments = {"CM": cash, "FO": derivatives}
    rows = [
        (n, segment, MARKET_OPEN, json.dumps(dict.fromkeys(keys)))
        for n, (segment, keys) in enumerate(segments.items())
    ]
    return frame(spark, "symbol_masters", rows)


def reply(
    response_id: int, symbol: str, body, bounds=("0", "1", "2"), resolution: str = "1"
) -> tuple:
    """Build a history response row. A list ``body`` is wrapped in a successful response as its candles."""
    if isinstance(body, list):
        body = {"s": "ok", "candles": body}
    text = json.dumps(body) if isinstance(body, dict) else body
    return response_id, symbol, resolution, *map(str, bounds), "1", MARKET_OPEN, text


def collect_tuples(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first, so rounding errors cannot misalign the rows being compared."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            -INF if row[i] is None or row[i] != row[i] else row[i]
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = actual if isinstance(actual, list) else collect_tuples(actual)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = [
        [
            float(value) if i in float_indices and value is not None else value
            for i, value in enumerate(row)
        ]
        for row in expected
    ]
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            _values_equal(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        ):
            raise AssertionError(
                f"got {actual_row}\nexpected {expected_row}\n({len(actual)} rows, expected {len(expected)})"
            )
    if len(actual) != len(expected):
        raise AssertionError(
            f"extra rows {actual[len(expected) :][:3]}, missing rows {expected[len(actual) :][:3]}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
