"""Market microstructure metrics from stored ticks: liquidity, order flow, futures basis and index beta."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import book, clock, aliased_columns, tickers
from tapehouse.functions.quality import HAS_VALID_PRICE, IS_TWO_SIDED_BOOK, is_finite
from tapehouse.operators.joins import as_of_join, lookup_join
from tapehouse.operators.ticks import SYMBOL_DAY, with_trade_date
from tapehouse.operators.timeline import (
    Timeline,
    lead_value,
    max_before,
    latest,
    lag_value,
)

MAX_QUOTE_AGE_SECONDS = 300


def spread_and_depth(ticks: DataFrame) -> DataFrame:
    """Return time-weighted spread and depth metrics of two-sided order books per symbol and date."""
    metrics = {
        "spread_bps": f"10000 * {book.RELATIVE_SPREAD}",
        "book_size": book.BOOK_SIZE,
        "bid_share": book.BID_SHARE,
    }
    books = with_trade_date(ticks).select(
        *SYMBOL_DAY,
        "recv_ts",
        "tick_id",
        *aliased_columns(
            **{
                name: f"if({IS_TWO_SIDED_BOOK}, {expr}, NULL)"
                for name, expr in metrics.items()
            }
        ),
    )
    timeline = Timeline.of(books, SYMBOL_DAY, ["recv_ts", "tick_id"]).running(
        next_ts=lead_value("recv_ts")
    )
    return (
        timeline.rows.filter("book_size IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                micros="unix_micros(coalesce(next_ts, recv_ts)) - unix_micros(recv_ts)"
            ),
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            *aliased_columns(n_ticks="count(*)", quoted_seconds="sum(micros) / 1e6"),
            *aliased_columns(
                **{
                    name: f"try_divide(sum({name} * double(micros)), sum(micros))"
                    for name in metrics
                }
            ),
        )
    )


def signed_order_flow(
    ticks: DataFrame, period_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """Return incremental volume per symbol and period, split by aggressor side.

    A trade at or above the ask is a buy, and one at or below the bid is a sell.
    Other trades use the tick rule: the direction of the last price change.
    """
    quoted_side = f"""if(
        0 < bid_price AND bid_price < ask_price AND {is_finite("ask_price")},
        CASE WHEN ltp >= ask_price THEN 1 WHEN ltp <= bid_price THEN -1 END,
        NULL
    )"""
    valid_ticks = with_trade_date(
        ticks.filter(f"{HAS_VALID_PRICE} AND vol_traded_today IS NOT NULL")
    ).select(
        *SYMBOL_DAY,
        "tick_id",
        "recv_ts",
        "ltp",
        "vol_traded_today",
        *aliased_columns(quoted_side=quoted_side),
    )
    timeline = (
        Timeline.of(valid_ticks, SYMBOL_DAY, ["tick_id"], ticks.count())
        .running(
            volume_reached=max_before("vol_traded_today"), previous_ltp=lag_value("ltp")
        )
        .running(last_move=latest("nullif(int(signum(ltp - previous_ltp)), 0)"))
    )
    trades = timeline.rows.filter("vol_traded_today > volume_reached").select(
        *SYMBOL_DAY,
        *aliased_columns(
            period_start=clock.period_start("recv_ts", period_seconds),
            volume="vol_traded_today - volume_reached",
            side="coalesce(quoted_side, last_move, 0)",
        ),
    )
    volume_aggs = {
        f"{name}_volume": f"sum(if(side = {side}, volume, 0))"
        for name, side in (("buy", 1), ("sell", -1), ("unknown", 0))
    }
    return (
        trades.groupBy(*SYMBOL_DAY, "period_start")
        .agg(*aliased_columns(n_trades="count(*)", **volume_aggs))
        .drop("trade_date")
    )


def with_recent_tick(
    probes: DataFrame, ticks: DataFrame, key: str, probe_id: str, n_rows: int
) -> DataFrame:
    """Add ``match``: the latest tick with the probe's key at or before its ``recv_ts``, or null if that is stale."""
    matched = as_of_join(
        probes,
        ticks,
        key,
        "recv_ts",
        probe_id=probe_id,
        fact_id="tick_id",
        rank=["recv_ts", "tick_id"],
        n_rows=n_rows,
    )
    is_fresh = f"{clock.seconds_between('match.recv_ts', 'recv_ts')} <= {MAX_QUOTE_AGE_SECONDS}"
    return matched.select(
        *probes.columns, *aliased_columns(match=f"if({is_fresh}, match, NULL)")
    )


def _tick_prices(ticks: DataFrame) -> DataFrame:
    return ticks.filter(HAS_VALID_PRICE).select("tick_id", "symbol", "recv_ts", "ltp")


def futures_basis(ticks: DataFrame, index_ticks: DataFrame) -> DataFrame:
    """Return each futures tick's basis against the latest price of its index, or its equity if no such index exists."""
    index_prices = _tick_prices(index_ticks).filter("endswith(symbol, '-INDEX')")
    spot_prices = index_prices.unionByName(
        _tick_prices(ticks).filter("endswith(symbol, '-EQ')")
    ).withColumnRenamed("symbol", "spot")
    futures = (
        _tick_prices(ticks)
        .filter(tickers.is_future("symbol"))
        .select(
            "*",
            *aliased_columns(
                underlying=tickers.parse_future_symbol("symbol")["underlying"]
            ),
        )
        .select("*", *aliased_columns(index=tickers.index_symbol("underlying")))
    )
    known_indices = index_prices.selectExpr(
        "symbol AS index", "symbol AS known_index"
    ).distinct()
    probes = lookup_join(futures, known_indices, ["index"]).select(
        "tick_id",
        "symbol",
        "recv_ts",
        "ltp",
        *aliased_columns(
            spot=f"coalesce(known_index, {tickers.equity_symbol('underlying')})"
        ),
    )
    n_rows = ticks.select("tick_id").union(index_ticks.select("tick_id")).count()
    return with_recent_tick(probes, spot_prices, "spot", "tick_id", n_rows).select(
        "tick_id",
        "symbol",
        "recv_ts",
        "ltp",
        *aliased_columns(
            spot_symbol="match.spot",
            spot_ts="match.recv_ts",
            spot_ltp="match.ltp",
            basis="ltp - match.ltp",
        ),
    )


def _quarter_hour_returns(prices: DataFrame, max_return: float) -> DataFrame:
    # A symbol has one row per quarter hour here, so the time span bounds the window partition size.
    window = "OVER (PARTITION BY symbol ORDER BY period)"
    return (
        prices.groupBy(
            "symbol",
            *aliased_columns(
                period=f"floor(unix_seconds(recv_ts) / {clock.QUARTER_HOUR})"
            ),
        )
        .agg(*aliased_columns(price="max_by(ltp, struct(recv_ts, tick_id))"))
        .select(
            "symbol",
            "period",
            *aliased_columns(
                move=f"if(lag(period) {window} = period - 1, ln(price / lag(price) {window}), NULL)"
            ),
        )
        .filter(f"abs(move) <= {max_return}D")
    )


def index_beta(
    ticks: DataFrame,
    index_ticks: DataFrame,
    min_periods: int = 10,
    max_return: float = 0.2,
) -> DataFrame:
    """Return the beta and correlation of each symbol's quarter-hour returns against the index with the most ticks.

    Returns whose absolute value exceeds ``max_return`` are dropped as bad prints.
    """
    index_prices = _tick_prices(index_ticks)
    benchmark = (
        index_prices.groupBy("symbol")
        .count()
        .orderBy(F.desc("count"), "symbol")
        .limit(1)
    )
    benchmark_returns = _quarter_hour_returns(
        index_prices.join(F.broadcast(benchmark), "symbol", "left_semi"), max_return
    ).selectExpr("symbol AS benchmark", "period", "move AS market_move")
    covariance = "covar_pop(move, market_move)"
    correlation = (
        f"try_divide({covariance}, stddev_pop(move) * stddev_pop(market_move))"
    )
    return (
        # The benchmark is safe to broadcast: it has one row per quarter hour, regardless of the number of symbols.
        _quarter_hour_returns(_tick_prices(ticks), max_return)
        .join(F.broadcast(benchmark_returns), "period")
        .groupBy("symbol", "benchmark")
        .agg(
            *aliased_columns(
                n_periods="count(*)",
                beta=f"try_divide({covariance}, var_pop(market_move))",
                correlation=f"if(min(move) < max(move), {correlation}, NULL)",
                market_moved="min(market_move) < max(market_move)",
            )
        )
        .filter(f"n_periods >= {min_periods} AND market_moved")
        .drop("market_moved")
    )
