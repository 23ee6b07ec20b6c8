"""Option chains, implied volatility and continuous futures, from bars of individual contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import black_scholes, clock, aliased_columns, tickers
from tapehouse.operators.candles import filter_valid_bars
from tapehouse.operators.joins import as_of_join

SECONDS_PER_YEAR = 365 * clock.DAY


def daily_option_summary(bars: DataFrame) -> DataFrame:
    """Return the last valid bar's ``ts`` and ``price``, total volume and parsed ticker fields per option and date."""
    return (
        filter_valid_bars(bars.filter(tickers.is_option("symbol")))
        .groupBy("symbol", "trade_date")
        .agg(
            *aliased_columns(
                ts="max(ts)", price="max_by(close, ts)", volume="sum(volume)"
            )
        )
        .select("*", *aliased_columns(**tickers.parse_option_symbol("symbol")))
    )


def daily_chain(bars: DataFrame) -> DataFrame:
    """Pivot calls and puts into one row per underlying, expiry, strike and date, with the expiry's put-call ratio."""
    side_aggs = {}
    for name, side in (("call", "CE"), ("put", "PE")):
        side_aggs[f"{name}_close"] = (
            f"max_by(price, struct(ts, symbol)) FILTER (WHERE side = '{side}')"
        )
        side_aggs[f"{name}_volume"] = f"sum(if(side = '{side}', volume, 0))"
    # Each window partition holds only one row per strike for a single expiry and date.
    expiry_window = "OVER (PARTITION BY underlying, expiry_code, trade_date)"
    return (
        daily_option_summary(bars)
        .groupBy("underlying", "expiry_code", "strike", "trade_date")
        .agg(*aliased_columns(**side_aggs))
        .select(
            "*",
            *aliased_columns(
                put_call_ratio=f"try_divide(sum(put_volume) {expiry_window}, sum(call_volume) {expiry_window})"
            ),
        )
    )


def years_to_expiry(ts: str) -> str:
    """Return a SQL expression for the years from ``ts`` to the session close on ``expiry_date``."""
    return f"{clock.seconds_between(ts, clock.timestamp_on_date('expiry_date', clock.SESSION_CLOSE))} / {SECONDS_PER_YEAR}"


def last_trades_with_spot(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Return ``daily_option_summary`` rows that have an expiry date, adding ``years`` to expiry and ``spot``.

    ``spot`` is the underlying equity's latest close as of the trade, or null if there is none on that date.
    """
    trades = (
        daily_option_summary(bars)
        .select(
            "*",
            *aliased_columns(
                expiry_date=tickers.expiry_date("expiry_code"),
                share=tickers.equity_symbol("underlying"),
            ),
        )
        .filter("expiry_date IS NOT NULL")
    )
    closes = filter_valid_bars(candles).selectExpr("symbol AS share", "ts", "close")
    id_exprs = {"probe_id": "xxhash64(symbol)", "fact_id": "unix_micros(ts)"}
    matched = as_of_join(
        trades,
        closes,
        "share",
        "ts",
        **id_exprs,
        rank=["ts"],
        n_rows=candles.count(),
        costly=True,
    )
    spot = f"if({clock.trade_date('match.ts')} = trade_date, match.close, NULL)"
    return matched.select(
        "*", *aliased_columns(spot=spot, years=years_to_expiry("ts"))
    ).drop("share", "match")


def with_implied_volatility(trades: DataFrame) -> DataFrame:
    """Add ``implied_vol`` to the output of ``last_trades_with_spot``, and a ``status`` explaining any null."""
    status = """CASE
        WHEN spot IS NULL THEN 'no_spot' WHEN years <= 0 THEN 'expired'
        WHEN implied_vol IS NULL THEN 'no_solution' ELSE 'ok'
    END"""
    return trades.withColumn(
        "implied_vol", black_scholes.implied_volatility("price")
    ).select("*", *aliased_columns(status=status))


def continuous_futures(bars: DataFrame) -> DataFrame:
    """Build a daily front-contract series per underlying, back-adjusted by ratio to remove price gaps at rolls."""
    contracts = (
        filter_valid_bars(bars.filter(tickers.is_future("symbol")))
        .groupBy("symbol", "trade_date")
        .agg(*aliased_columns(close="max_by(close, ts)", volume="max_by(volume, ts)"))
        .select("*", *aliased_columns(**tickers.parse_future_symbol("symbol")))
    )
    # Tickers encode at most 240 expiry months, which bounds each date's map; the windows hold one row per date.
    daily = contracts.groupBy("underlying", "trade_date").agg(
        *aliased_columns(
            front=f"min_by(struct(symbol, close, volume), {tickers.expiry_date('expiry_code')})",
            closes="map_from_entries(collect_list(struct(symbol, close)))",
        )
    )
    date_window = "OVER (PARTITION BY underlying ORDER BY trade_date)"
    series = daily.select(
        "underlying",
        "trade_date",
        "front.*",
        *aliased_columns(
            rolled=f"coalesce(front.symbol != lag(front.symbol) {date_window}, false)",
            ratio=f"try_element_at(lag(closes) {date_window}, front.symbol) / lag(front.close) {date_window}",
        ),
    )
    later_days_window = (
        Window.partitionBy("underlying")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = F.coalesce(
        F.product("ratio").over(later_days_window), F.lit(1.0)
    )
    return series.withColumn("adjusted_close", F.col("close") * adjustment_factor).drop(
        "ratio"
    )
