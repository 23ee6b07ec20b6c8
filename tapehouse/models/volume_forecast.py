"""Forecast each symbol's daily volume from its volume history."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.models import fitting
from tapehouse.operators.candles import DAILY_WINDOW, daily_bars
from tapehouse.sources.scratch import materialize

FEATURES = {
    "previous_day": fitting.WEAK_PRIOR_SCALE,
    "long_run_mean": fitting.WEAK_PRIOR_SCALE,
    "last_week_mean": 0.1,
}
MIN_EARLIER_DAYS = 10


def _build_daily_features(candles: DataFrame) -> DataFrame:
    def trailing_mean(n_days: int | str) -> str:
        return f"avg(log_volume) OVER ({DAILY_WINDOW} ROWS BETWEEN {n_days} PRECEDING AND 1 PRECEDING)"

    return (
        daily_bars(candles)
        .select("symbol", "trade_date", *aliased_columns(log_volume="ln(1 + volume)"))
        .select(
            "*",
            *aliased_columns(
                is_example=f"row_number() OVER ({DAILY_WINDOW}) > {MIN_EARLIER_DAYS}",
                previous_day=trailing_mean(1),
                long_run_mean=trailing_mean("UNBOUNDED"),
                last_week_mean=trailing_mean(5),
            ),
        )
    )


def forecast_last_days(candles: DataFrame, n_test_days: int = 10) -> DataFrame:
    """Forecast ``log_volume`` for the last ``n_test_days`` trading days with a pooled regression on earlier dates."""
    daily_features = materialize(_build_daily_features(candles), "daily-volumes")
    date_counts = sorted(
        daily_features.groupBy("trade_date")
        .agg(*aliased_columns(n_examples="count_if(is_example)"))
        .collect()
    )
    is_test = (
        f"trade_date >= '{date_counts[-n_test_days:][0].trade_date}'"
        if date_counts
        else "false"
    )
    n_train_examples = sum(row.n_examples for row in date_counts[:-n_test_days])

    forecast = "long_run_mean"
    if n_train_examples:
        training_set = fitting.build_training_set(
            daily_features.filter(f"is_example AND NOT {is_test}"),
            FEATURES,
            "log_volume",
        )
        estimator = LinearRegression(
            solver="normal",
            regParam=fitting.ridge_reg_param(n_train_examples),
            standardization=False,
        )
        forecast = fitting.linear_score(estimator.fit(training_set), FEATURES)
    test_set = daily_features.filter(f"is_example AND {is_test}")
    return test_set.select(
        "symbol", "trade_date", "log_volume", *aliased_columns(forecast=forecast)
    )
