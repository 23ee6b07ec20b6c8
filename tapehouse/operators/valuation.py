"""Per-minute mark-to-market valuation of accounts.

A *mark* is the end of a clock minute containing a two-sided tick or a valid trade. An *entry* aggregates that minute
for one account and symbol: the net ``units`` bought, their ``cost``, and the ``latest`` price with its timestamp.
Tick entries have a null account and use the mid price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import book, clock, aliased_columns
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.operators import accounts
from tapehouse.operators.joins import lookup_join, get_latest_records
from tapehouse.sources.scratch import materialize

_MARK_TIME = clock.add_seconds(
    clock.period_start("recv_ts", clock.MINUTE), clock.MINUTE
)
_ROLLUP_AGGREGATES = {
    "units": "sum(units)",
    "cost": "sum(cost)",
    "latest": "max(latest)",
}


def trade_reports(events: DataFrame) -> DataFrame:
    """Return one report per trade and mark at which a version of it arrived. Supports streaming in update mode.

    Only the report at the current version's mark has a ``symbol``, and only if that version is valid. The others are
    tombstones that retract earlier reports at their marks.
    """
    trades = (
        accounts.trade_versions(events)
        .groupBy("account_id", "trade_id")
        .agg(
            *aliased_columns(
                current="max(struct(seq, recv_ts, symbol, side, qty, price))",
                marks=f"collect_set({_MARK_TIME})",
            )
        )
    )
    return trades.selectExpr(
        "account_id", "trade_id", "explode(marks) AS mark", "current.*"
    ).select(
        "account_id",
        "trade_id",
        "mark",
        *aliased_columns(
            version="seq",
            symbol=f"if(mark = {_MARK_TIME} AND {accounts.VALID_TRADE}, symbol, NULL)",
            units="side * double(qty)",
            cost="side * double(qty) * price",
            latest="struct(recv_ts, seq AS number, price)",
        ),
    )


def tick_reports(ticks: DataFrame) -> DataFrame:
    """Return one report per two-sided tick. A symbol's ticks within a minute are versions of the same report."""
    return ticks.filter(IS_TWO_SIDED_BOOK).select(
        *aliased_columns(
            account_id="bigint(NULL)", trade_id="symbol", mark=_MARK_TIME, version="0L"
        ),
        "symbol",
        *aliased_columns(
            units="0D",
            cost="0D",
            latest=f"struct(recv_ts, tick_id AS number, {book.MID_PRICE} AS price)",
        ),
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest version of each report."""
    return get_latest_records(
        reports, ["account_id", "trade_id", "mark"], by=["version", "latest"]
    )


def entries(reports: DataFrame) -> DataFrame:
    """Aggregate the latest reports, excluding tombstones, into one entry per ``account_id, symbol, mark``."""
    active_reports = get_latest_reports(reports).filter("symbol IS NOT NULL")
    return active_reports.groupBy("account_id", "symbol", "mark").agg(
        *aliased_columns(**_ROLLUP_AGGREGATES)
    )


def compute_opening_balances(prior_entries: DataFrame) -> DataFrame:
    """Roll up ``prior_entries`` into one entry per account and symbol, at their latest mark."""
    return prior_entries.groupBy("account_id", "symbol").agg(
        *aliased_columns(mark="max(mark)", **_ROLLUP_AGGREGATES)
    )


def _running_values_with_mark_ranges(
    df: DataFrame, keys: str, n_marks: int, **aggregates: str
) -> DataFrame:
    """Add running ``aggregates`` per ``keys``, and ``places``, the indices of the requested marks each row covers."""
    running_window = f"OVER (PARTITION BY {keys} ORDER BY place)"
    bounds = {
        "first": "greatest(place, wanted_from)",
        "last": f"coalesce(lead(place) {running_window} - 1, {n_marks})",
    }
    windowed = df.select(
        "*",
        *aliased_columns(
            **bounds,
            **{name: f"{expr} {running_window}" for name, expr in aggregates.items()},
        ),
    )
    return (
        windowed.filter("first <= last")
        .select("*", *aliased_columns(places="sequence(first, last)"))
        .drop("place")
    )


def value_accounts(all_entries: DataFrame, account_starts: DataFrame) -> DataFrame:
    """Return ``account_id, ts, n_positions, exposure, pnl, peak`` at every mark from an account's first trade onward.

    ``account_starts`` lists the accounts to value, each with a start time (``since``) and its prior ``peak`` P&L, if
    any. A position is valued at its symbol's latest mid price, falling back to the account's latest trade price.

    Only open positions are expanded to one row per mark. Every window partition, and the broadcast calendar, has at
    most one row per minute, regardless of how active an account or symbol is.
    """
    prior_mark_count = "count_if(is_mark) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    timestamps = all_entries.selectExpr("mark AS ts", "true AS is_mark").union(
        account_starts.selectExpr("since", "false")
    )
    timestamps = timestamps.groupBy("ts").agg(
        *aliased_columns(is_mark="max(is_mark)", is_start="NOT min(is_mark)")
    )
    calendar = materialize(
        timestamps.select("*", *aliased_columns(place=f"{prior_mark_count} + 1")),
        "marks",
    )
    n_marks, min_start_index = calendar.selectExpr(
        "count_if(is_mark)", "min(place) FILTER (WHERE is_start)"
    ).first()

    indexed_entries = all_entries.join(
        F.broadcast(calendar.selectExpr("ts AS mark", "place")), "mark"
    )
    indexed_starts = account_starts.join(
        F.broadcast(calendar.selectExpr("ts AS since", "place AS wanted_from")), "since"
    )
    trades = lookup_join(indexed_entries, indexed_starts, ["account_id"], "inner")
    ticks = indexed_entries.filter("account_id IS NULL").withColumn(
        "wanted_from", F.lit(min_start_index or n_marks + 1)
    )

    exploded_marks = aliased_columns(place="explode(places)")
    mid_prices = _running_values_with_mark_ranges(ticks, "symbol", n_marks).select(
        "symbol", *exploded_marks, *aliased_columns(mid="latest.price")
    )
    positions = _running_values_with_mark_ranges(
        trades, "account_id, symbol", n_marks, position="sum(units)"
    ).filter("position != 0")
    positions = positions.select(
        "account_id", "symbol", *exploded_marks, "position", "latest.price"
    )
    # Spark's size estimates ignore ``explode``, so force a shuffle join to keep either side from being broadcast.
    market_values = lookup_join(
        positions, mid_prices.hint("shuffle_hash"), ["symbol", "place"]
    ).select(
        "account_id", "place", *aliased_columns(value="position * coalesce(mid, price)")
    )
    costs = trades.groupBy("account_id", "place", "wanted_from", "peak").agg(
        *aliased_columns(cost="sum(cost)")
    )
    cumulative_costs = _running_values_with_mark_ranges(
        costs, "account_id", n_marks, outlay="sum(cost)"
    )
    cumulative_costs = cumulative_costs.select(
        "account_id", *exploded_marks, "outlay", "peak"
    )

    account_aggs = aliased_columns(
        n_positions="int(count(value))",
        exposure="coalesce(sum(abs(value)), 0)",
        pnl="coalesce(sum(value), 0) - sum(outlay)",
        old_peak="max(peak)",
    )
    totals = (
        market_values.unionByName(cumulative_costs, allowMissingColumns=True)
        .groupBy("account_id", "place")
        .agg(*account_aggs)
    )
    peak_expr = (
        "greatest(0, old_peak, max(pnl) OVER (PARTITION BY account_id ORDER BY place))"
    )
    return totals.join(F.broadcast(calendar.filter("is_mark")), "place").select(
        "account_id",
        "ts",
        "n_positions",
        "exposure",
        "pnl",
        *aliased_columns(peak=peak_expr),
    )
