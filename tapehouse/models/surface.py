"""Fit an arbitrage-free volatility surface per underlying and trade date.

The surface is the square-root SSVI of Gatheral and Jacquier, "Arbitrage-free SVI volatility
surfaces" (2014). At log-moneyness k, with s the at-the-money standard deviation of an expiry, total variance is

    w = s / 2 * (s + rho * eta * k + sqrt((eta * k + rho * s)^2 + (1 - rho^2) * s^2)).

It is free of calendar arbitrage if s is non-decreasing in time, and free of butterfly arbitrage if
eta * (1 + |rho|) <= 2 and s < 2. Given a shape (rho, eta), s can be solved in closed form for each quote.
The fit runs a grid search over admissible shapes and selects the one that minimizes the dispersion of s
within each expiry, so it needs only aggregations, regardless of the number of quotes per surface.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import black_scholes, clock, aliased_columns, quoted, tickers
from tapehouse.operators import derivatives
from tapehouse.operators.candles import daily_bars
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.scratch import materialize

_SURFACE_KEYS = ("underlying", "trade_date")
_SIDES = ("CE", "PE")
_SKEWS = (-0.8, -0.6, -0.4, -0.2, 0.0, 0.2, 0.4, 0.6, 0.8)
# Fractions of the maximum arbitrage-free curvature for a given skew.
_CURVATURES = (0.08, 0.16, 0.26, 0.38, 0.52, 0.7, 0.95)
SHAPES = [
    (0.0, 0.0),
    *(
        (rho, 2 * fraction / (1 + abs(rho)))
        for rho in _SKEWS
        for fraction in _CURVATURES
    ),
]

_MAX_DEVIATION = 1.99
_SHAPE_DAYS = 45
# A contract is assumed to be listed this many days before expiry, or from its expiry's first trade if earlier.
_LISTED_DAYS = 92
# Regularize curvature so that an underlying with few quotes gets a flat smile.
_CURVATURE_PENALTY = 1e-3

_YEARS_AT_CLOSE = derivatives.years_to_expiry(
    clock.timestamp_on_date("trade_date", clock.SESSION_CLOSE)
)
_MONEYNESS = f"ln(strike / spot) - {black_scholes.RISK_FREE_RATE}D * years"


def _compute_fit_errors(quotes: DataFrame) -> DataFrame:
    """Compute the implied ``theta`` and the weighted squared error (``misfit``) per surface, shape and expiry.

    Quotes far from the money are down-weighted because a single price tick changes their implied volatility sharply.
    """
    shape_structs = ", ".join(f"struct({rho}D, {eta}D)" for rho, eta in SHAPES)
    return (
        quotes.filter("implied_vol IS NOT NULL")
        .select(
            *_SURFACE_KEYS,
            "implied_vol",
            *aliased_columns(k=_MONEYNESS, years=_YEARS_AT_CLOSE),
        )
        .filter("years > 0")
        .select("*", *aliased_columns(w="pow(implied_vol, 2) * years"))
        .select("*", *aliased_columns(weight="greatest(exp(-k * k / (2 * w)), 1e-3)"))
        .selectExpr("*", f"inline(array({shape_structs})) AS (rho, eta)")
        .select(
            "*",
            *aliased_columns(
                log_s="ln(2 * w / (rho * eta * k + sqrt(pow(eta * k, 2) + 4 * w)))"
            ),
        )
        .groupBy(*_SURFACE_KEYS, "rho", "eta", "years")
        .agg(
            *aliased_columns(
                theta=f"pow(least(exp(sum(weight * log_s) / sum(weight)), {_MAX_DEVIATION}D), 2)",
                misfit="sum(weight * log_s * log_s) - pow(sum(weight * log_s), 2) / sum(weight)",
            )
        )
    )


def fit_surfaces(quotes: DataFrame) -> DataFrame:
    """Fit ``rho``, ``eta`` and ``terms`` (at-the-money total variance by expiry) per underlying and date.

    ``quotes`` holds last trades with their implied volatility. The level is fitted to that day's quotes only.
    One day often has too few quotes to identify a smile, so the shape is fitted over a trailing window.
    """
    trailing_window = f"PARTITION BY underlying, rho, eta ORDER BY trade_date RANGE {_SHAPE_DAYS} PRECEDING"
    cost = f"sum(misfit) OVER ({trailing_window}) + {_CURVATURE_PENALTY}D * eta * eta"
    best_fits = (
        _compute_fit_errors(quotes)
        .select("*", *aliased_columns(cost=cost))
        .groupBy(*_SURFACE_KEYS, "rho", "eta", "cost")
        .agg(*aliased_columns(terms="sort_array(collect_list(struct(years, theta)))"))
        .groupBy(*_SURFACE_KEYS)
        .agg(
            *aliased_columns(
                best="min_by(struct(rho, eta, terms), struct(cost, eta, rho))"
            )
        )
        .select(*_SURFACE_KEYS, "best.*")
    )
    # The prefix maximum and the suffix minimum are both non-decreasing in time, so their mean is too.
    monotonic_terms = """transform(terms, (term, i) -> named_struct(
        'years', term.years,
        'theta', (array_max(slice(terms.theta, 1, i + 1)) + array_min(slice(terms.theta, i + 1, size(terms)))) / 2
    ))"""
    return best_fits.select(
        *_SURFACE_KEYS, "rho", "eta", *aliased_columns(terms=monotonic_terms)
    )


def price_options(options: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Add ``rho``, ``eta``, ``atm_vol``, ``fitted_vol`` and ``fitted_price``, given ``side, spot, strike, years``.

    The volatilities and price are null if there is no surface or the option has expired. Total variance is
    interpolated linearly in time between fitted expiries, and volatility is extrapolated flat beyond them.
    """
    theta = """CASE
        WHEN years <= 0 THEN NULL
        WHEN shorter IS NULL THEN longer.theta * years / longer.years
        WHEN longer IS NULL THEN shorter.theta * years / shorter.years
        ELSE shorter.theta + (longer.theta - shorter.theta) * (years - shorter.years) / (longer.years - shorter.years)
    END"""
    total_variance = "s / 2 * (s + rho * eta * k + sqrt(pow(eta * k + rho * s, 2) + (1 - rho * rho) * s * s))"
    return (
        lookup_join(options, surfaces, _SURFACE_KEYS)
        .select(
            "*",
            *aliased_columns(
                shorter="array_max(filter(terms, term -> term.years <= years))",
                longer="array_min(filter(terms, term -> term.years > years))",
            ),
        )
        .select("*", *aliased_columns(k=_MONEYNESS, deviation=f"sqrt({theta})"))
        .select(
            "*",
            *aliased_columns(
                s=f"if(deviation > {_MAX_DEVIATION}D, {_MAX_DEVIATION}D, deviation)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                atm_vol="s / sqrt(years)", fitted_vol=f"sqrt({total_variance} / years)"
            ),
        )
        .select(*options.columns, "rho", "eta", "atm_vol", "fitted_vol")
        .withColumn("fitted_price", black_scholes.option_value("fitted_vol"))
    )


def underlying_bars(candles: DataFrame, index_candles: DataFrame) -> DataFrame:
    """Union equity and index bars under equity symbols. An index takes precedence over an equity of the same name."""
    index_name = f"substring(symbol, 5, length(symbol) - length({tickers.index_symbol(quoted(''))}))"
    index_bars = index_candles.filter(f"symbol = {tickers.index_symbol(index_name)}")
    renamed = index_bars.withColumn("symbol", F.expr(tickers.equity_symbol(index_name)))
    return renamed.unionByName(
        lookup_join(
            candles, renamed.select("symbol").distinct(), ["symbol"], "left_anti"
        )
    )


def _closing_spots(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the closing ``spot`` and its ``spot_source`` for each traded underlying and date.

    If there is no bar, fall back to put-call parity, using the same-strike call and put traded closest in time.
    """
    leg_aggs = {
        f"{column}_{side}": f"max({column}) FILTER (WHERE side = '{side}')"
        for column in ("price", "ts")
        for side in _SIDES
    }
    implied_spot = f"price_CE - price_PE + strike * exp(-{black_scholes.RISK_FREE_RATE}D * greatest({_YEARS_AT_CLOSE}, 0))"
    pair_sort_key = "struct(abs(unix_seconds(ts_CE) - unix_seconds(ts_PE)), abs(price_CE - price_PE), expiry_date, strike)"
    parity_spots = (
        trades.groupBy(*_SURFACE_KEYS, "expiry_date", "strike")
        .agg(*aliased_columns(**leg_aggs))
        .groupBy(*_SURFACE_KEYS)
        .agg(
            *aliased_columns(
                parity=f"min_by({implied_spot}, {pair_sort_key}) FILTER (WHERE {implied_spot} > 0)"
            )
        )
        .select("*", *aliased_columns(symbol=tickers.equity_symbol("underlying")))
    )
    spot_source = "CASE WHEN close IS NOT NULL THEN 'bars' WHEN parity IS NOT NULL THEN 'parity' END"
    closes = parity_spots.join(daily_bars(candles), ["symbol", "trade_date"], "left")
    return closes.select(
        *_SURFACE_KEYS,
        *aliased_columns(spot="coalesce(close, parity)", spot_source=spot_source),
    )


def _build_strike_ladders(
    quotes: DataFrame, listed_symbols: DataFrame | None
) -> DataFrame:
    """Generate a call and a put for every known strike of an expiry, on each date the expiry is listed or traded."""
    contract_columns = ["symbol", "underlying", "expiry_date", "strike"]
    contracts = quotes.select(*contract_columns, "trade_date")
    if listed_symbols is not None:
        parsed = listed_symbols.filter(tickers.is_option("symbol")).select(
            "symbol", *aliased_columns(**tickers.parse_option_symbol("symbol"))
        )
        with_expiry = parsed.select(
            "*", *aliased_columns(expiry_date=tickers.expiry_date("expiry_code"))
        )
        contracts = contracts.unionByName(
            with_expiry.select(*contract_columns).dropna(), allowMissingColumns=True
        )
    # Each window partition holds only one row per strike of a single expiry.
    expiry_window = "OVER (PARTITION BY underlying, expiry_date)"
    start_date = f"least(min(first) {expiry_window}, expiry_date - {_LISTED_DAYS})"
    end_date = "greatest(last, expiry_date)"
    return (
        contracts.groupBy(
            *aliased_columns(stem="left(symbol, length(symbol) - 2)"),
            *contract_columns[1:],
        )
        .agg(*aliased_columns(first="min(trade_date)", last="max(trade_date)"))
        .select("*", *aliased_columns(dates=f"sequence({start_date}, {end_date})"))
        .select(
            "*",
            *aliased_columns(side=f"explode(array({', '.join(map(quoted, _SIDES))}))"),
        )
        .select(
            *aliased_columns(symbol="stem || side"),
            *contract_columns[1:],
            "side",
            *aliased_columns(trade_date="explode(dates)"),
        )
    )


def price_live_options(
    option_bars: DataFrame, candles: DataFrame, listed_symbols: DataFrame | None = None
) -> DataFrame:
    """Price every traded or listed strike at the close, on each date that an underlying's options traded.

    ``market_price`` and ``market_vol`` come from the day's last trade and are null if the option did not trade.
    ``status`` is ``fitted``, ``expired`` (priced at intrinsic value), or ``no_spot`` or ``no_quotes`` (not priced).
    """
    trades = materialize(
        derivatives.last_trades_with_spot(option_bars, candles), "option-trades"
    )
    spots = materialize(_closing_spots(trades, candles), "spots")
    with_closing_spot = lookup_join(
        trades, spots.selectExpr(*_SURFACE_KEYS, "spot AS closing"), _SURFACE_KEYS
    )
    quotes = derivatives.with_implied_volatility(
        with_closing_spot.withColumn("spot", F.coalesce("spot", "closing"))
    )

    market_quotes = quotes.selectExpr(
        "symbol", "trade_date", "price AS market_price", "implied_vol AS market_vol"
    )
    options = (
        _build_strike_ladders(trades, listed_symbols)
        .join(spots, list(_SURFACE_KEYS))
        .join(market_quotes, ["symbol", "trade_date"], "left")
    )
    status = """CASE
        WHEN spot IS NULL THEN 'no_spot' WHEN years <= 0 THEN 'expired'
        WHEN fitted_vol IS NULL THEN 'no_quotes' ELSE 'fitted'
    END"""
    final_price = "if(status = 'expired', greatest(if(side = 'CE', spot - strike, strike - spot), 0), fitted_price)"
    priced = price_options(
        options.select("*", *aliased_columns(years=_YEARS_AT_CLOSE)),
        fit_surfaces(quotes),
    )
    return priced.select("*", *aliased_columns(status=status)).withColumn(
        "fitted_price", F.expr(final_price)
    )
