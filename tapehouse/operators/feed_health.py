"""Feed monitoring: late messages, latency, gaps, subscription coverage and circuit limits."""

from pyspark.sql import DataFrame

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators import feed
from tapehouse.operators.timeline import Timeline, max_before, lag_value

_SYMBOL_DAY_KEYS = ("symbol", "trade_date")
_TRADE_DATE = clock.trade_date("recv_ts")
_QUARTER_HOUR = clock.period_start("recv_ts", clock.QUARTER_HOUR)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error below one percent.
_SKETCH_BITS = 14


def late_messages(messages: DataFrame) -> DataFrame:
    """Count replayed messages, and messages that are out of order by exchange time, per symbol and date."""
    deduplicated = (
        feed.decode(messages, ["exch_feed_time"])
        .filter(f"{feed.HAS_SYMBOL} AND {feed.IS_DATA}")
        .groupBy(
            "symbol", *aliased_columns(trade_date=_TRADE_DATE), "seq", "exch_feed_time"
        )
        .agg(*aliased_columns(copies="count(*)"))
    )
    timeline = Timeline.of(
        deduplicated, _SYMBOL_DAY_KEYS, ["seq"], messages.count(), costly=True
    ).running(reached=max_before("exch_feed_time"))
    return timeline.rows.groupBy(*_SYMBOL_DAY_KEYS).agg(
        *aliased_columns(
            n_messages="count(*)",
            n_replays="sum(copies - 1)",
            n_timed="count(exch_feed_time)",
            n_late="count_if(exch_feed_time < reached)",
            max_behind_seconds="max(try_subtract(reached, exch_feed_time)) FILTER (WHERE exch_feed_time < reached)",
        )
    )


def latency_quantiles(messages: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of exchange-to-capture latency per quote type and quarter hour."""
    latency_ms = "(unix_micros(recv_ts) - exch_feed_time * 1e6) / 1e3"
    latencies = (
        feed.decode(messages, ["exch_feed_time"])
        .filter(f"{feed.IS_QUOTE} AND exch_feed_time IS NOT NULL")
        .select(
            "seq",
            "type",
            *aliased_columns(period_start=_QUARTER_HOUR, latency=latency_ms),
        )
    )
    quantiles = (
        f"percentile_approx(latency, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        feed.deduplicate_messages(latencies)
        .groupBy("type", "period_start")
        .agg(
            *aliased_columns(n_messages="count(*)", ms=quantiles, max_ms="max(latency)")
        )
        .select(
            "type",
            "period_start",
            "n_messages",
            *aliased_columns(p50_ms="ms[0]", p95_ms="ms[1]", p99_ms="ms[2]"),
            "max_ms",
        )
    )


def estimate_active_symbols(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols per quarter hour, and cumulatively since midnight by merging the HLL sketches."""
    cumulative_sketch = f"hll_union_agg(sketch) OVER (PARTITION BY {clock.trade_date('period_start')} ORDER BY period_start)"
    return (
        ticks.groupBy(*aliased_columns(period_start=_QUARTER_HOUR))
        # Hash the symbol first because the sketch ignores empty strings.
        .agg(
            *aliased_columns(
                n_ticks="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(symbol), {_SKETCH_BITS})",
            )
        ).select(
            "period_start",
            "n_ticks",
            *aliased_columns(
                active_symbols="hll_sketch_estimate(sketch)",
                symbols_so_far=f"hll_sketch_estimate({cumulative_sketch})",
            ),
        )
    )


def subscription_coverage(messages: DataFrame, subscribed: DataFrame) -> DataFrame:
    """Classify each subscribed or received symbol and channel as ``delivered``, ``silent`` or ``unsolicited``."""
    received = (
        feed.deduplicate_messages(
            feed.decode_channel_messages(messages).select(
                "symbol", "channel", "seq", "recv_ts"
            )
        )
        .groupBy("symbol", "channel")
        .agg(
            *aliased_columns(
                n_messages="count(*)", first_ts="min(recv_ts)", last_ts="max(recv_ts)"
            )
        )
    )
    status = "CASE WHEN kind IS NULL THEN 'unsolicited' WHEN n_messages = 0 THEN 'silent' ELSE 'delivered' END"
    return (
        subscribed.join(received, ["symbol", "channel"], "full")
        .fillna({"n_messages": 0})
        .select("*", *aliased_columns(finding=status))
    )


def message_rates(messages: DataFrame) -> DataFrame:
    """Return per-minute message counts by category and total bytes, including replays."""
    counts = {
        "n_messages": "count(*)",
        "n_quotes": f"count_if({feed.IS_QUOTE})",
        "n_depth": "count_if(type = 'dp')",
        "n_control": f"count_if({feed.IS_CONTROL})",
        "n_broken": "count_if(NOT is_object)",
        "n_bytes": "coalesce(sum(octet_length(message)), 0)",
    }
    minute = aliased_columns(minute_ts=clock.period_start("recv_ts", clock.MINUTE))
    return feed.decode(messages).groupBy(*minute).agg(*aliased_columns(**counts))


def signs_of_life(messages: DataFrame) -> DataFrame:
    """Return one activity event per data message, as ``symbol, trade_date, epoch, seq, recv_ts``."""
    data_messages = feed.decode(feed.with_epoch(messages)).filter(
        f"{feed.HAS_SYMBOL} AND {feed.IS_DATA}"
    )
    return data_messages.select(
        "symbol", *aliased_columns(trade_date=_TRADE_DATE), *feed.ORDER, "recv_ts"
    )


def last_signs_of_life(signs: DataFrame) -> DataFrame:
    """Reduce ``signs_of_life`` rows to the maximum feed position and ``recv_ts`` per symbol and date."""
    latest = signs.groupBy(*_SYMBOL_DAY_KEYS).agg(
        *aliased_columns(position=f"max({feed.POSITION})", recv_ts="max(recv_ts)")
    )
    return latest.select(*_SYMBOL_DAY_KEYS, "position.*", "recv_ts")


def silences(
    signs: DataFrame, n_rows: int | None = None, min_seconds: int = 300
) -> DataFrame:
    """Return the ``signs_of_life`` rows that end a gap of more than ``min_seconds`` within a date.

    The input must be deduplicated.
    """
    timeline = Timeline.of(signs, _SYMBOL_DAY_KEYS, feed.ORDER, n_rows).running(
        silent_from=max_before("recv_ts")
    )
    gaps = timeline.rows.select(
        "*",
        *aliased_columns(
            silent_seconds=clock.seconds_between("silent_from", "recv_ts")
        ),
    )
    return gaps.filter(f"silent_seconds > {min_seconds}")


def circuit_states(messages: DataFrame) -> DataFrame:
    """Return quotes with valid circuit limits, each with its ``state``: ``upper``, ``lower`` or ``inside``."""
    state = "CASE WHEN ltp >= upper_ckt THEN 'upper' WHEN ltp <= lower_ckt THEN 'lower' ELSE 'inside' END"
    return (
        feed.decode(feed.with_epoch(messages), ["ltp", "lower_ckt", "upper_ckt"])
        .filter(
            f"type = 'sf' AND {feed.HAS_SYMBOL} AND ltp > 0 AND 0 < lower_ckt AND lower_ckt < upper_ckt"
        )
        .select(
            "symbol",
            *aliased_columns(trade_date=_TRADE_DATE),
            *feed.ORDER,
            "recv_ts",
            "ltp",
            *aliased_columns(state=state),
        )
    )


def circuit_changes(states: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return the state transitions in deduplicated ``circuit_states`` rows; each date starts as ``inside``."""
    timeline = Timeline.of(states, _SYMBOL_DAY_KEYS, feed.ORDER, n_rows).running(
        before=lag_value("state")
    )
    transitions = timeline.rows.select(
        "*", *aliased_columns(old_state="coalesce(before, 'inside')", new_state="state")
    )
    return transitions.filter("old_state != new_state").drop("before", "state")
