"""Check that fitted volatility surfaces price held-out trades accurately and are arbitrage-free at the close."""

import numpy as np
import pytest

from tapehouse.functions import black_scholes, aliased_columns, tickers
from tapehouse.models import surface_trial
from tapehouse.operators import replies
from tapehouse.plans.derivatives.queries import volatility_surface_fit
from tapehouse.sources.tables import read_table


@pytest.fixture(scope="module")
def priced(spark, data_dir):
    parsed_symbol = tickers.parse_option_symbol("symbol")
    contract_cols = aliased_columns(
        strike=parsed_symbol["strike"], side=parsed_symbol["side"]
    )
    return (
        volatility_surface_fit(spark, data_dir)
        .select("*", *contract_cols)
        .toArrow()
        .to_pandas()
    )


def test_surface_outperforms_flat_daily_volatility_on_held_out_trades(
    spark, data_dir, priced
):
    tables = (
        read_table(spark, data_dir, name)
        for name in ("history_responses", "stored_candles", "index_candles")
    )
    bars_df = replies.extract_latest_bars(next(tables))
    trades = (
        surface_trial.trades(bars_df, surface_trial.spot_prices(*tables))
        .toArrow()
        .to_pandas()
    )
    flat_vol = (
        trades[~trades.held_out]
        .groupby(["underlying", "trade_date"])
        .implied_vol.median()
        .rename("flat")
    )
    holdout = trades[trades.held_out].merge(flat_vol.reset_index())
    assert len(holdout) == priced.held_out.sum()
    holdout = holdout.merge(priced.loc[priced.held_out, ["symbol", "ts", "price"]])
    holdout["plain"] = black_scholes.value(
        holdout.side == "CE", *holdout[["spot", "strike", "years", "flat"]].to_numpy().T
    )
    errors = (
        holdout[["price", "plain"]]
        .sub(holdout.close, axis=0)
        .abs()
        .div(holdout.spot, axis=0)
    )
    overall_ratio, index_ratio = (
        subset.price.median() / subset.plain.median()
        for subset in (errors, errors[holdout.is_index])
    )
    assert overall_ratio <= 1 and index_ratio <= 0.25, (
        overall_ratio,
        index_ratio,
        holdout.is_index.sum(),
    )


def test_closing_call_prices_are_arbitrage_free(priced):
    calls = priced[~priced.held_out & (priced.side == "CE")].assign(
        share=lambda pdf: pdf.price / pdf.spot
    )
    assert (
        len(calls)
        and calls.close.isna().all()
        and priced.fitted_vol.between(0.01, 5).all()
    )
    for _, smile in calls.groupby(["underlying", "ts", "years"]):
        smile = smile.drop_duplicates("strike").sort_values("strike")
        slopes = np.diff(smile.price) / np.diff(smile.strike)
        assert (slopes <= 1e-9).all() and (np.diff(slopes) >= -1e-9).all()
    assert not (
        calls.sort_values("years").groupby(["underlying", "ts", "strike"]).share.diff()
        < -1e-9
    ).any()
