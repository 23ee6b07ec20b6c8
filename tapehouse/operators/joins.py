"""Joins and deduplication that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators.timeline import Timeline, max_before


def _struct(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{column}`' for column in columns)})"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``by`` for each key, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        *aliased_columns(_winner=f"max_by({_struct(value_columns)}, {_struct(by)})")
    )
    return latest.select(*keys, "_winner.*")


def get_latest_records_by_window(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_records``, but repartition by key first. Use this when each key has few versions.

    Aggregating before the shuffle would then save little, and would sort everything a task has read or decoded.
    """
    return get_latest_records(df.repartition(*keys), keys, by)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, using null-safe key equality.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    It can only split them when both sides are shuffled for the join alone, not for an aggregation
    before or after it. Using a struct as the join key guarantees that.
    """
    keyed_lookup = lookup_df.selectExpr(f"{_struct(keys)} AS _key", "*").drop(*keys)
    return df.join(keyed_lookup, F.expr(f"{_struct(keys)} = _key"), how).drop("_key")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    at: str,
    *,
    probe_id: str,
    fact_id: str,
    rank: Sequence[str],
    n_rows: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each probe row: the top-ranked fact with the same key, at or before the probe's time.

    Both sides must have the ``key`` and ``at`` columns. The top-ranked fact has the greatest ``rank`` columns.
    ``probe_id`` and ``fact_id`` are integer expressions that let rows with equal timestamps be spread across tasks.
    The sides are unioned into one ``Timeline``, which avoids forming row pairs and receives ``n_rows`` and ``costly``.
    """
    fact_columns = [*rank, *(column for column in facts.columns if column not in rank)]
    combined = facts.select(
        key,
        at,
        *aliased_columns(_is_probe="false", _id=fact_id, _fact=_struct(fact_columns)),
    ).unionByName(
        probes.select(
            key,
            at,
            *aliased_columns(
                _is_probe="true", _id=probe_id, _probe=_struct(probes.columns)
            ),
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined, [key], [at, "_is_probe", "_id"], n_rows, costly)
    return (
        timeline.running(match=max_before("_fact"))
        .rows.filter("_is_probe")
        .select("_probe.*", "match")
    )


def range_join(bars: DataFrame, ranges: DataFrame, bucket_days: int) -> DataFrame:
    """Join each bar to the ranges of its symbol for which ``from_ts <= ts <= to_ts``.

    Time is split into buckets and each range is replicated to those it overlaps. A bar is therefore compared
    only with nearby ranges, and a long history is spread across many tasks.
    """

    def bucket_expr(ts: str) -> str:
        return f"floor(unix_seconds({ts}) / {bucket_days * clock.DAY})"

    overlapping_buckets = f"if(from_ts <= to_ts, sequence({bucket_expr('from_ts')}, {bucket_expr('to_ts')}), NULL)"
    candidates = lookup_join(
        bars.select("*", *aliased_columns(_bucket=bucket_expr("ts"))),
        # Spark's size estimates ignore ``explode``, so force a shuffle join to keep either side from being broadcast.
        ranges.select(
            "*", *aliased_columns(_bucket=f"explode({overlapping_buckets})")
        ).hint("shuffle_hash"),
        ["symbol", "_bucket"],
        "inner",
    )
    return candidates.filter("from_ts <= ts AND ts <= to_ts").drop("_bucket")
