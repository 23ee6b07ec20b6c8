"""Backtest moving-average crossover rules, with trading costs and without look-ahead bias."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.operators.timeline import Timeline

FAST_SPANS = (5, 10, 20)
SLOW_SPANS = (50, 100, 200)
TRADING_COST = 0.0005
# Tolerance that prevents floating-point error from triggering a signal on a flat price.
_MARGIN = 1.000000001

_BLOCK_WINDOW = "PARTITION BY symbol, block ORDER BY ts"


def _log_growth(
    bars: DataFrame,
    rules: dict[str, tuple[int, int]],
    cost_rate: float,
    n_rows: int | None,
) -> DataFrame:
    """Compute the current and previous position flags and the log return net of costs, per bar and rule."""
    spans = sorted({span for rule in rules.values() for span in rule})
    timeline = Timeline.of(
        bars.select("symbol", "ts", "open", "close"),
        ["symbol"],
        ["ts"],
        n_rows,
        costly=True,
    )
    moving_averages = {
        f"mean_{n}": f"avg(close) OVER ({_BLOCK_WINDOW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        for n in spans
    }
    positions = {}
    previous_positions = {}
    net_returns = {}
    for rule, (fast, slow) in rules.items():
        positions[f"held_{rule}"] = (
            f"place > {slow} AND mean_{fast} > {_MARGIN}D * mean_{slow}"
        )
        previous_positions[f"was_{rule}"] = (
            f"lag(held_{rule}, 1, false) OVER ({_BLOCK_WINDOW})"
        )
        net_returns[f"growth_{rule}"] = (
            f"if(was_{rule}, gap, 0) + if(was_{rule} = held_{rule}, 0, {math.log1p(-cost_rate)}D) + if(held_{rule}, move, 0)"
        )
    price_returns = {
        "gap": f"ln(open / lag(close) OVER ({_BLOCK_WINDOW}))",
        "move": "ln(close / open)",
    }
    return (
        timeline.blocks_with_history(spans[-1] + 1)
        .select(
            "*",
            *aliased_columns(
                place=f"row_number() OVER ({_BLOCK_WINDOW})",
                **price_returns,
                **moving_averages,
            ),
        )
        .select("*", *aliased_columns(**positions))
        .select("*", *aliased_columns(**previous_positions))
        .filter("NOT is_history")
        .select("*", *aliased_columns(**net_returns))
    )


def backtest_crossover_grid(
    valid_bars: DataFrame,
    fast_spans: Sequence[int] = FAST_SPANS,
    slow_spans: Sequence[int] = SLOW_SPANS,
    cost_rate: float = TRADING_COST,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``n_buys``, ``n_held``, ``final_wealth`` (starting from 1) and ``max_drawdown`` per symbol and rule.

    A rule is fully invested from a bar's open if, at the previous close, the ``fast`` moving average was above the
    ``slow`` one. Each buy or sell costs the fraction ``cost_rate``, and wealth is marked to market at every close.
    Long histories are processed in blocks, and each block's total return, peak, trough and drawdown are then combined.
    """
    rules = {
        f"{fast}_{slow}": (fast, slow) for fast, slow in product(fast_spans, slow_spans)
    }
    running_window = f"OVER ({_BLOCK_WINDOW} ROWS UNBOUNDED PRECEDING)"
    summary_structs = ", ".join(f"""named_struct(
            'fast', {fast}, 'slow', {slow},
            'n_buys', count_if(held_{rule} AND NOT was_{rule}), 'n_held', count_if(held_{rule}),
            'total', sum(growth_{rule}), 'peak', max(level_{rule}),
            'trough', min(level_{rule}), 'fall', max(fall_{rule})
        )""" for rule, (fast, slow) in rules.items())
    block_summaries = (
        _log_growth(valid_bars, rules, cost_rate, n_rows)
        .select(
            "*",
            *aliased_columns(
                **{
                    f"level_{rule}": f"sum(growth_{rule}) {running_window}"
                    for rule in rules
                }
            ),
        )
        .select(
            "*",
            *aliased_columns(
                **{
                    f"fall_{rule}": f"max(level_{rule}) {running_window} - level_{rule}"
                    for rule in rules
                }
            ),
        )
        .groupBy("symbol", "block")
        .agg(*aliased_columns(rules=f"array({summary_structs})"))
        .selectExpr("symbol", "block", "inline(rules)")
    )
    prior_blocks_window = "OVER (PARTITION BY symbol, fast, slow ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        block_summaries.select(
            "*",
            *aliased_columns(start=f"coalesce(sum(total) {prior_blocks_window}, 0)"),
        )
        .select(
            "*",
            *aliased_columns(
                record=f"greatest(max(start + peak) {prior_blocks_window}, 0)"
            ),
        )
        .groupBy("symbol", "fast", "slow")
        .agg(
            *aliased_columns(
                n_buys="sum(n_buys)",
                n_held="sum(n_held)",
                final_wealth="exp(sum(total))",
                max_drawdown="1 - exp(-max(greatest(fall, record - start - trough)))",
            )
        )
    )
