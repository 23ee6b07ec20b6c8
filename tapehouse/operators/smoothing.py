"""Exponential moving averages (EMA), a recurrence that window functions cannot express."""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def ema_warmup_rows(alpha: float) -> int:
    """Return the row count after which older rows' weights underflow a double and no longer affect the EMA."""
    return math.ceil(-math.log(sys.float_info.min) / alpha)


def with_exponential_averages(
    rows: DataFrame, keys: Sequence[str], order: str, **ema_specs: tuple[str, float]
) -> DataFrame:
    """Add one EMA column per ``name=(column, alpha)``. An EMA may use an earlier one as its input column.

    Each key's EMA is seeded with its first value and then follows ``alpha * value + (1 - alpha) * previous``.
    Spark sorts the rows, and each task holds only one Arrow batch in memory at a time.
    """

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_emas = dict.fromkeys(ema_specs, np.nan)
        for batch in batches:
            # Prepend the previous batch's last EMA to seed a series that continues across the batch boundary.
            group_ids = np.r_[
                0, batch["_is_first"].to_numpy(zero_copy_only=False).cumsum()
            ]
            for name, (column, alpha) in ema_specs.items():
                values = pd.Series(
                    np.r_[last_emas[name], batch[column].to_numpy(zero_copy_only=False)]
                )
                smoothed = (
                    values.groupby(group_ids)
                    .ewm(alpha=alpha, adjust=False)
                    .mean()
                    .to_numpy()[1:]
                )
                last_emas[name] = smoothed[-1]
                batch = batch.append_column(name, pa.array(smoothed, from_pandas=True))
            yield batch

    flagged = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1 AS _is_first",
    )
    schema = flagged.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in ema_specs)
    ).schema
    return (
        flagged.sortWithinPartitions(*keys, order)
        .mapInArrow(compute_emas, schema)
        .drop("_is_first")
    )
