"""Detect ticks that pass the rule-based quality checks but are outliers for their symbol.

Baselines are estimated per symbol and measure from quantiles, which are robust to the outliers themselves.
Symbols with few ticks share a baseline pooled over all such symbols. Each price is compared with a centred
rolling median, so a short price spike is flagged while a persistent level shift is not.
"""

from pyspark.sql import DataFrame

from tapehouse.functions import book, aliased_columns
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.ticks import SYMBOL_DAY, TICK_FAULTS, with_trade_date
from tapehouse.operators.timeline import Timeline, max_before
from tapehouse.sources.scratch import materialize

TICK_SIZE = 0.05
MIN_OBSERVATIONS = 20
OUTLIER_SCORE_THRESHOLD = 6.0
NEIGHBOURS = 5

_SERIES_KEYS = ("source", "symbol")
# Quotes naturally drift away from a stale last traded price, so only recent trades are compared with the book.
_IS_RECENT_TRADE = "double(exch_feed_time) - last_traded_time <= 5"
# Small trades, thin books and tight spreads are normal, so only the upper tail is scored.
_UPPER_TAIL_MEASURES = ("spread", "trade_size", "book_size")
# The 10th to 90th percentile range of a normal distribution, in standard deviations.
_CENTRAL_WIDTH = 2.563
# Lower bound on each measure's scale, so that a small move in a low-variance symbol is not a false positive.
_MIN_SCALES = {
    "price_move": f"{TICK_SIZE}D / percentile_approx(ltp, 0.5)",
    "price_off_book": f"{TICK_SIZE}D / percentile_approx(ltp, 0.5)",
    "spread": "0.4D",
    "trade_size": "0.5D",
    "book_size": "0.25D",
}


def compute_tick_measures(ticks: DataFrame, index_ticks: DataFrame) -> DataFrame:
    """Compute log-scale price, size and book measures for the ticks in both tables that pass the quality checks."""
    all_ticks = ticks.select("*", *aliased_columns(source="'captured'")).unionByName(
        index_ticks.select("*", *aliased_columns(source="'index'")),
        allowMissingColumns=True,
    )
    tick_measures = with_trade_date(all_ticks).select(
        "source",
        *SYMBOL_DAY,
        "tick_id",
        "recv_ts",
        "ltp",
        "vol_traded_today",
        "exch_feed_time",
        *aliased_columns(
            is_faulty=" OR ".join(f"({check})" for check in TICK_FAULTS.values()),
            price_off_book=f"if({IS_TWO_SIDED_BOOK} AND {_IS_RECENT_TRADE}, ln(ltp / {book.MID_PRICE}), NULL)",
            spread=f"if({IS_TWO_SIDED_BOOK}, ln({book.RELATIVE_SPREAD}), NULL)",
            trade_size="ln(last_traded_qty)",
            book_size=f"if({IS_TWO_SIDED_BOOK}, ln({book.BOOK_SIZE}), NULL)",
        ),
    )
    valid_ticks = (
        Timeline.of(tick_measures, ["source", *SYMBOL_DAY], ["tick_id"])
        .running(volume_reached=max_before("vol_traded_today"))
        .then(
            lambda df: df.filter(
                "(is_faulty OR vol_traded_today < volume_reached) IS NOT TRUE"
            )
        )
    )
    window_spec = (
        "PARTITION BY source, symbol, trade_date, block ORDER BY tick_id "
        f"ROWS BETWEEN {NEIGHBOURS} PRECEDING AND {NEIGHBOURS} FOLLOWING"
    )
    # Deduplicate so that a tick stored twice counts only once towards the median.
    window_prices = f"sort_array(collect_set(struct(ltp, exch_feed_time, recv_ts)) OVER ({window_spec})).ltp"
    median_low = "get(prices, (size(prices) - 1) DIV 2)"
    median_high = "get(prices, size(prices) DIV 2)"
    return (
        valid_ticks.blocks_with_history(NEIGHBOURS, NEIGHBOURS)
        .select("*", *aliased_columns(prices=window_prices))
        .filter("NOT is_history")
        .select(
            "*",
            *aliased_columns(
                price_move=f"ln(ltp / least(greatest(ltp, {median_low}), {median_high}))"
            ),
        )
        .select(*_SERIES_KEYS, "tick_id", "recv_ts", "ltp", *_MIN_SCALES)
    )


def _aggregate_baselines(
    tick_measures: DataFrame, keys: list[str], prefix: str, min_observations: int
) -> DataFrame:
    baseline_exprs = {}
    for name, min_scale in _MIN_SCALES.items():
        quantiles = f"percentile_approx({name}, array(0.1, 0.5, 0.9), 1000)"
        scale = f"greatest(({quantiles}[2] - {quantiles}[0]) / {_CENTRAL_WIDTH}D, {min_scale})"
        baseline = f"named_struct('centre', {quantiles}[1], 'scale', {scale})"
        baseline_exprs[f"{prefix}_{name}"] = (
            f"if(count({name}) >= {min_observations}, {baseline}, NULL)"
        )
    return tick_measures.groupBy(*keys).agg(*aliased_columns(**baseline_exprs))


def fit_baselines(tick_measures: DataFrame) -> DataFrame:
    """Estimate a robust centre and scale for each symbol and measure.

    With too few observations, fall back to the source's pooled baseline for sparse symbols, then for all symbols.
    """
    symbol_baselines = materialize(
        _aggregate_baselines(
            tick_measures, list(_SERIES_KEYS), "own", MIN_OBSERVATIONS
        ),
        "tick-norms",
    )
    sparse_ticks = lookup_join(
        tick_measures,
        symbol_baselines.filter("own_price_move IS NULL"),
        _SERIES_KEYS,
        "left_semi",
    )
    sparse_baselines = _aggregate_baselines(
        sparse_ticks, ["source"], "thin", MIN_OBSERVATIONS
    )
    pooled_baselines = _aggregate_baselines(tick_measures, ["source"], "all", 1).join(
        sparse_baselines, "source", "left"
    )
    baseline_exprs = {
        f"{name}_{stat}": f"coalesce(own_{name}, thin_{name}, all_{name}).{stat}"
        for name in _MIN_SCALES
        for stat in ("centre", "scale")
    }
    return lookup_join(symbol_baselines, pooled_baselines, ["source"]).select(
        *_SERIES_KEYS, *aliased_columns(**baseline_exprs)
    )


def score(tick_measures: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each tick by its largest robust z-score, reporting the corresponding measure as ``reason``."""
    deviations = {name: f"abs({name} - {name}_centre)" for name in _MIN_SCALES}
    deviations |= {
        name: f"{deviations[name]} * int({name} > {name}_centre)"
        for name in _UPPER_TAIL_MEASURES
    }
    score_structs = ", ".join(
        f"named_struct('score', {deviation} / {name}_scale, 'reason', '{name}')"
        for name, deviation in deviations.items()
    )
    return (
        lookup_join(tick_measures, baselines, _SERIES_KEYS)
        .select("*", *aliased_columns(worst=f"greatest({score_structs})"))
        .select(
            "source",
            "tick_id",
            "symbol",
            "recv_ts",
            "ltp",
            *aliased_columns(
                score="worst.score",
                reason="if(worst.score IS NULL, NULL, worst.reason)",
                suspicious=f"coalesce(worst.score > {OUTLIER_SCORE_THRESHOLD}, false)",
            ),
        )
    )


def detect(ticks: DataFrame, index_ticks: DataFrame) -> DataFrame:
    """Fit baselines on the ticks and score the same ticks against them."""
    tick_measures = materialize(
        compute_tick_measures(ticks, index_ticks), "tick-measures"
    )
    return score(tick_measures, fit_baselines(tick_measures))
