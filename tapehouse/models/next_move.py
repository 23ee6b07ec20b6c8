"""Predict the direction of the next mid-price move from the order book."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tapehouse.functions import book, aliased_columns
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.models import fitting
from tapehouse.operators.ticks import SYMBOL_DAY, with_trade_date
from tapehouse.operators.timeline import Timeline, lead_value, lag_value
from tapehouse.sources.scratch import materialize

FEATURES = {
    "bid_share": fitting.WEAK_PRIOR_SCALE,
    "book_bid_share": 0.2,
    "last_move": 0.03,
}
_MIN_PROBABILITY = 1e-9


def examples(ticks: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``went_up`` label for two-sided ticks followed by a same-day mid change."""
    book_features = with_trade_date(ticks.filter(IS_TWO_SIDED_BOOK)).select(
        *SYMBOL_DAY,
        "tick_id",
        *aliased_columns(
            level="round((bid_price1 + ask_price1) * 100)",
            bid_share=book.BID_SHARE,
            book_bid_share=f"least(greatest(try_divide({book.side_size('bid')}, {book.BOOK_SIZE}), 0), 1)",
        ),
    )
    timeline = Timeline.of(
        book_features, SYMBOL_DAY, ["tick_id"], ticks.count()
    ).running(level_before=lag_value("level"), level_after=lead_value("level"))
    return timeline.rows.filter("level_after != level").select(
        "tick_id",
        *SYMBOL_DAY,
        "bid_share",
        "book_bid_share",
        *aliased_columns(
            last_move="coalesce(signum(level - level_before), 0)",
            went_up="level_after > level",
        ),
    )


def score_last_day(ticks: DataFrame) -> DataFrame:
    """Fit a logistic regression on all dates but the last, and predict ``p_up`` for the held-out date's examples."""
    labelled = materialize(examples(ticks), "move-examples")
    daily_counts = labelled.groupBy("trade_date").agg(
        *aliased_columns(n="count(*)", n_up="count_if(went_up)")
    )
    days = sorted(daily_counts.collect())
    is_last_day = f"trade_date = '{days[-1].trade_date}'" if days else "false"
    n_examples = sum(day.n for day in days[:-1])
    n_up = sum(day.n_up for day in days[:-1])

    p_up = "0.5D"
    if 0 < n_up < n_examples:
        # Newton's method (IRLS) converges in a few passes over the data, whereas gradient descent needs dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=fitting.ridge_reg_param(n_examples), tol=1e-2
        )
        model = estimator.fit(
            fitting.build_training_set(
                labelled.filter(f"NOT {is_last_day}"), FEATURES, "went_up"
            )
        )
        probability = f"1 / (1 + exp(-({fitting.linear_score(model, FEATURES)})))"
        p_up = f"least(greatest({probability}, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    return labelled.filter(is_last_day).select(
        "tick_id", "symbol", "went_up", *aliased_columns(p_up=p_up)
    )
