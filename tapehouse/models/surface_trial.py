"""Out-of-sample validation of volatility surfaces, holding out every fifth minute of option trades."""

from pyspark.sql import DataFrame

from tapehouse.functions import black_scholes, clock, aliased_columns, tickers
from tapehouse.functions.black_scholes import MAX_VOLATILITY, MIN_VOLATILITY
from tapehouse.models import surface
from tapehouse.operators import derivatives
from tapehouse.operators.candles import filter_valid_bars
from tapehouse.operators.joins import as_of_join, lookup_join
from tapehouse.sources.scratch import materialize

_SURFACE_KEYS = ["underlying", "trade_date"]
_SPOT_RANK = ["trade_date", "is_index", "ts"]
_CLOSING_TIME = clock.timestamp_on_date("trade_date", clock.SESSION_CLOSE)


def _with_contract_terms(options: DataFrame) -> DataFrame:
    parsed = options.filter(tickers.is_option("symbol")).select(
        "*", *aliased_columns(**tickers.parse_option_symbol("symbol"))
    )
    return parsed.select(
        "*", *aliased_columns(expiry_date=tickers.expiry_date("expiry_code"))
    ).filter("expiry_date IS NOT NULL")


def spot_prices(candles: DataFrame, index_candles: DataFrame) -> DataFrame:
    """Return the close of each valid equity and index bar as the ``spot`` of its ``underlying``."""

    def extract_spots(bars: DataFrame, suffix: str) -> DataFrame:
        underlying = rf"regexp_extract(symbol, r'(?s)\ANSE:(.+)-{suffix}\z')"
        spot_columns = aliased_columns(
            underlying=underlying, is_index=str(suffix == "INDEX"), spot="close"
        )
        return (
            filter_valid_bars(bars)
            .select("trade_date", "ts", *spot_columns)
            .filter("underlying != ''")
        )

    return extract_spots(candles, "EQ").union(extract_spots(index_candles, "INDEX"))


def trades(option_bars: DataFrame, spots: DataFrame) -> DataFrame:
    """Return the option bars whose close has an ``implied_vol``, with a ``held_out`` flag.

    The spot is the latest same-day index price as of the bar, falling back to the equity price.
    """
    valid_bars = _with_contract_terms(
        filter_valid_bars(option_bars).select("symbol", "trade_date", "ts", "close")
    )
    id_exprs = {"probe_id": "xxhash64(symbol)", "fact_id": "bigint(is_index)"}
    matched = as_of_join(
        materialize(valid_bars, "option-bars"),
        spots,
        "underlying",
        "ts",
        **id_exprs,
        rank=_SPOT_RANK,
    )
    derived_columns = aliased_columns(
        years=derivatives.years_to_expiry("ts"),
        held_out="pmod(floor(unix_seconds(ts) / 60), 5) = 0",
    )
    with_spot = matched.filter("match.trade_date = trade_date").select(
        *valid_bars.columns, "match.spot", "match.is_index"
    )
    with_implied_vol = with_spot.select("*", *derived_columns).withColumn(
        "implied_vol", black_scholes.implied_volatility("close")
    )
    return materialize(with_implied_vol, "option-trades").filter(
        "implied_vol IS NOT NULL"
    )


def _options_at_close(
    option_trades: DataFrame, listed_symbols: DataFrame, spots: DataFrame
) -> DataFrame:
    listed_options = lookup_join(
        _with_contract_terms(listed_symbols.select("symbol")),
        option_trades.select(_SURFACE_KEYS).distinct(),
        ["underlying"],
        "inner",
    )
    options = listed_options.union(
        option_trades.select(listed_options.columns)
    ).distinct()
    latest_spot = aliased_columns(spot=f"max_by(spot, struct({', '.join(_SPOT_RANK)}))")
    closing_spots = (
        spots.filter(f"ts <= {_CLOSING_TIME}").groupBy(_SURFACE_KEYS).agg(*latest_spot)
    )
    derived_columns = aliased_columns(
        ts=_CLOSING_TIME,
        years=derivatives.years_to_expiry(_CLOSING_TIME),
        held_out="false",
    )
    return (
        lookup_join(options, closing_spots, _SURFACE_KEYS, "inner")
        .select("*", *derived_columns)
        .filter("years > 0")
    )


def price_out_of_sample(
    option_trades: DataFrame, listed_symbols: DataFrame, spots: DataFrame
) -> DataFrame:
    """Compute ``fitted_vol`` and ``price`` for each held-out trade, and for each listed or traded option at the close.

    An underlying and date has a surface only if it has training trades. If they all expire that day, it is flat.
    """
    training = option_trades.filter("NOT held_out")
    flat_vols = training.groupBy(_SURFACE_KEYS).agg(
        *aliased_columns(flat_vol="percentile_approx(implied_vol, 0.5)")
    )
    to_price = option_trades.filter("held_out").unionByName(
        _options_at_close(option_trades, listed_symbols, spots),
        allowMissingColumns=True,
    )
    priced = surface.price_options(
        lookup_join(to_price, flat_vols, _SURFACE_KEYS, "inner"),
        surface.fit_surfaces(training),
    )
    clamped_vol = f"least(greatest(coalesce(fitted_vol, flat_vol), {MIN_VOLATILITY}D), {MAX_VOLATILITY}D)"
    return (
        priced.select(*to_price.columns, *aliased_columns(fitted_vol=clamped_vol))
        .withColumn("price", black_scholes.option_value("fitted_vol"))
        .select(
            "underlying",
            "symbol",
            "ts",
            "held_out",
            "spot",
            "years",
            "close",
            "fitted_vol",
            "price",
        )
    )
