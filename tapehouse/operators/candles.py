"""Candle transformations: resampling, grid alignment, local time conversion and split adjustment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import clock, aliased_columns
from tapehouse.functions.quality import IS_VALID_BAR
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.timeline import Timeline, position
from tapehouse.schemas import BAR_VALUE_COLUMNS

SPLIT_FACTORS = (2, 5, 10)

# Daily data has one row per symbol and date, so partition size is bounded by the number of dates.
DAILY_WINDOW = "PARTITION BY symbol ORDER BY trade_date"

_ROLLUP_AGGREGATES = {
    "open": "min_by(open, ts)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, ts)",
    "volume": "sum(volume)",
}

_PERIOD_STARTS = {
    **{
        str(n): clock.period_start("ts", n * clock.MINUTE, anchor=clock.SESSION_OPEN)
        for n in (5, 15, 60)
    },
    "W": clock.timestamp_on_date(f"trunc({clock.trade_date('ts')}, 'WEEK')"),
    "M": clock.timestamp_on_date(f"trunc({clock.trade_date('ts')}, 'MONTH')"),
}


def filter_valid_bars(candles: DataFrame) -> DataFrame:
    """Keep bars with complete and consistent values, and add ``trade_date``."""
    return candles.filter(IS_VALID_BAR).selectExpr(
        "symbol", "ts", *BAR_VALUE_COLUMNS, f"{clock.trade_date('ts')} AS trade_date"
    )


def daily_bars(candles: DataFrame) -> DataFrame:
    """Aggregate valid bars into one bar per symbol and date."""
    return (
        filter_valid_bars(candles)
        .groupBy("symbol", "trade_date")
        .agg(*aliased_columns(**_ROLLUP_AGGREGATES, n_bars="count(*)"))
    )


def resample(candles: DataFrame) -> DataFrame:
    """Resample valid in-session bars to 5-, 15- and 60-minute, weekly and monthly bars.

    Every period is a union of five-minute periods, so only the five-minute bars are aggregated from the full data.
    """
    five_minute_bars = (
        filter_valid_bars(candles)
        .filter(clock.in_session("ts"))
        .groupBy("symbol", *aliased_columns(start=_PERIOD_STARTS["5"]))
        .agg(*aliased_columns(**_ROLLUP_AGGREGATES, n_bars="count(*)"))
        .withColumnRenamed("start", "ts")
    )
    stack_args = ", ".join(
        f"'{resolution}', {start}" for resolution, start in _PERIOD_STARTS.items()
    )
    return (
        five_minute_bars.selectExpr(
            "*",
            f"stack({len(_PERIOD_STARTS)}, {stack_args}) AS (resolution, period_start)",
        )
        .groupBy("symbol", "resolution", "period_start")
        .agg(*aliased_columns(**_ROLLUP_AGGREGATES, n_bars="sum(n_bars)"))
    )


def localize(candles: DataFrame) -> DataFrame:
    """Number each symbol's bars in time order and add the timestamp in each format used by the data stores."""
    numbered = Timeline.of(candles.select("symbol", "ts"), ["symbol"], ["ts"]).running(
        bar_no=position()
    )
    return numbered.rows.select(
        "*",
        *aliased_columns(
            epoch_seconds="unix_seconds(ts)",
            archive_text=clock.format_archive_time("ts"),
            minute_ts=clock.period_start("ts", clock.MINUTE),
            minute_text=f"left({clock.format_exchange_time('ts')}, 16)",
            trade_date=clock.trade_date("ts"),
        ),
    )


def align_to_grid(candles: DataFrame) -> DataFrame:
    """Forward-fill the last close to the end of each 15-minute session interval, on every date a symbol traded."""
    # Clamp the slot so that all pre-open bars share one slot and all post-close bars share another.
    slot = f"least(greatest({clock.session_slot('ts', clock.QUARTER_HOUR)}, 0), {clock.SESSION_QUARTER_HOURS})"
    bars_by_day = (
        filter_valid_bars(candles)
        .groupBy("symbol", "trade_date", *aliased_columns(slot=slot))
        .agg(*aliased_columns(bar_ts="max(ts)", close="max_by(close, ts)"))
        .groupBy("symbol", "trade_date")
        .agg(*aliased_columns(bars="collect_list(struct(bar_ts, close))"))
        .select(
            "*",
            *aliased_columns(overnight=f"lag(array_max(bars)) OVER ({DAILY_WINDOW})"),
        )
    )
    grid_ts = clock.timestamp_on_date(
        "trade_date", f"{clock.SESSION_OPEN} + quarter * {clock.QUARTER_HOUR}"
    )
    return (
        bars_by_day.select(
            "*",
            *aliased_columns(
                quarter=f"explode(sequence(1, {clock.SESSION_QUARTER_HOURS}))"
            ),
        )
        .select("*", *aliased_columns(grid_ts=grid_ts))
        .select(
            "*",
            *aliased_columns(
                bar="coalesce(array_max(filter(bars, bar -> bar.bar_ts < grid_ts)), overnight)"
            ),
        )
        .select("symbol", "grid_ts", "bar.*")
        .select(
            "*",
            *aliased_columns(
                carried=f"{clock.seconds_between('bar_ts', 'grid_ts')} > {clock.QUARTER_HOUR}"
            ),
        )
    )


def detect_splits(candles: DataFrame) -> DataFrame:
    """Return ``split`` per symbol and date: the split factor within 10% of the overnight price ratio, or 1 if none."""
    when_clauses = " ".join(
        f"WHEN jump > 0.9 * {factor} AND jump < 1.1 * {factor} THEN {factor}"
        for factor in SPLIT_FACTORS
    )
    return (
        daily_bars(candles)
        .select(
            "symbol",
            "trade_date",
            *aliased_columns(jump=f"lag(close) OVER ({DAILY_WINDOW}) / open"),
        )
        .select(
            "symbol",
            "trade_date",
            *aliased_columns(split=f"CASE {when_clauses} ELSE 1 END"),
        )
    )


def adjust_for_splits(candles: DataFrame) -> DataFrame:
    """Back-adjust the prices and volume of valid bars for splits. ``factor`` is the product of all later splits."""
    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factors = (
        detect_splits(candles)
        .select(
            "symbol",
            "trade_date",
            F.product("split").over(later_days_window).alias("factor"),
        )
        .filter("factor != 1")
    )
    bars = lookup_join(
        filter_valid_bars(candles), factors, ["symbol", "trade_date"]
    ).fillna({"factor": 1.0})
    adjusted_prices = {
        column: f"{column} / factor" for column in ("open", "high", "low", "close")
    }
    return bars.select(
        "symbol",
        "ts",
        *aliased_columns(**adjusted_prices, volume="volume * factor"),
        "factor",
    )
