"""Running aggregates per key that stay parallel under data skew.

A window function sends all rows of a key to one task. A ``Timeline`` samples the data and
range-partitions each skewed key into consecutive slices. Windows then run per slice, and each
result is merged with the aggregate of the preceding slices. Without skew this is a plain window.

A slice holds about a quarter of a shuffle partition, so there are at most about four slices per
shuffle partition, regardless of data size. This bounds the slice boundaries and carry-over values,
which are the only data collected or broadcast here.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import aliased_columns
from tapehouse.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.tapehouse.minSliceRows"
MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64

SLICE = "_slice"

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that can be merged across slices. The other fields are SQL templates."""

    value: str
    window_function: str
    frame: str
    summary: str
    merge: str
    finish: str = "{}"


def total(value: str) -> RunningAggregate:
    """Build an aggregate for the cumulative sum through the current row."""
    return RunningAggregate(
        value,
        "sum({})",
        _FRAME_THROUGH_CURRENT,
        "sum({value})",
        "coalesce({carried} + {own}, {own}, {carried})",
    )


def position() -> RunningAggregate:
    """Build an aggregate for the 1-based row number within each key."""
    return total("1L")


def max_before(value: str) -> RunningAggregate:
    """Build an aggregate for the maximum over all preceding rows."""
    return RunningAggregate(
        value,
        "max({})",
        _FRAME_BEFORE_CURRENT,
        "max({value})",
        "greatest({carried}, {own})",
    )


def latest(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value through the current row (forward fill)."""
    summary = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return RunningAggregate(
        value,
        "last({}, true)",
        _FRAME_THROUGH_CURRENT,
        summary,
        "coalesce({own}, {carried})",
    )


def _offset_aggregate(
    value: str, window_function: str, summary: str
) -> RunningAggregate:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return RunningAggregate(
        f"named_struct('value', {value})",
        window_function,
        "",
        summary,
        "coalesce({own}, {carried})",
        "{}.value",
    )


def lag_value(value: str) -> RunningAggregate:
    """Build an aggregate for the previous row's value; null on a key's first row."""
    return _offset_aggregate(value, "lag({})", "max_by({value}, {order})")


def lead_value(value: str) -> RunningAggregate:
    """Build an aggregate for the next row's value; null on a key's last row."""
    return _offset_aggregate(value, "lead({})", "min_by({value}, {order})")


def _sort_key_expr(order: Sequence[str]) -> str:
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _key_hash(keys: Sequence[str]) -> str:
    """Return the join key for slice boundaries. Hash collisions are harmless: the keys just share boundaries."""
    return f"xxhash64({', '.join(keys)})"


def _rows_per_slice(df: DataFrame, n_rows: int) -> int:
    conf = df.sparkSession.conf
    max_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    return max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))), n_rows // max_slices
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_rows: int
) -> pa.Table:
    """Return, for each skewed key, the sorted lower bounds of every slice after the first.

    Sampling affects only the boundaries, not the results. Rows are sampled by a hash of the last
    two order columns, which Spark can evaluate before any expensive decoding of the other columns.
    """
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = df.filter(
        f"xxhash64({', '.join(order[-2:])}) / pow(2, 64) + 0.5 <= {stride / slice_rows}D"
    )
    boundaries = (
        sample.select(
            *aliased_columns(_key=_key_hash(keys), place=_sort_key_expr(order))
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _key ORDER BY place) - 1 AS earlier"
        )
        .filter(f"earlier > 0 AND pmod(earlier, {stride}) = 0")
        .groupBy("_key")
        .agg(*aliased_columns(_cuts="sort_array(collect_set(place))"))
    )
    # Collect the boundaries to the driver so that every pass and task retry sees the same values.
    return boundaries.withColumn(
        "_cuts",
        boundaries["_cuts"].cast(boundaries.schema["_cuts"].dataType.toNullable()),
    ).toArrow()


def _with_slice(
    df: DataFrame, boundaries: pa.Table, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's slice index by binary search over its key's boundaries; null for keys without boundaries."""
    max_boundaries = max(map(len, boundaries["_cuts"]))
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(boundaries)),
        F.expr(f"{_key_hash(keys)} = _key"),
        "left",
    )
    joined = joined.withColumn(SLICE, F.expr("if(_cuts IS NULL, NULL, 0)"))
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = (
            f"get(_cuts, {SLICE} + {step - 1}) <= {_sort_key_expr(order)}"
        )
        joined = joined.withColumn(
            SLICE, F.expr(f"{SLICE} + if({reached_boundary}, {step}, 0)")
        )
    return joined.drop("_key", "_cuts")


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by ``order``. Create one with ``Timeline.of``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slice_rows: int
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        costly: bool = False,
    ) -> "Timeline":
        """Split the skewed keys of ``df`` into slices. The last two ``order`` columns should be nearly unique per key.

        Pass an approximate upper bound as ``n_rows`` to skip the count. Sliced rows are scanned more than
        once, so set ``costly`` to materialize those that are expensive to recompute, such as parsed JSON.
        """
        n_rows = df.count() if n_rows is None else n_rows
        slice_rows = _rows_per_slice(df, n_rows)
        boundaries = (
            _find_slice_boundaries(df, keys, order, slice_rows)
            if n_rows > 2 * slice_rows
            else []
        )
        if not len(boundaries):
            return cls(
                df.selectExpr("*", f"int(NULL) AS {SLICE}"),
                keys,
                order,
                slice_rows,
                is_split=False,
            )
        sliced = _with_slice(df, boundaries, keys, order)
        return cls(
            materialize(sliced, "slices") if costly else sliced,
            keys,
            order,
            slice_rows,
            is_split=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice index."""
        return self.sliced.drop(SLICE)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Filter rows or add columns between two ``running`` calls, which then share one shuffle."""
        return replace(self, sliced=transform(self.sliced))

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per running aggregate."""
        partition_columns = [*self.keys, SLICE] if self.is_split else self.keys
        window_spec = f"PARTITION BY {', '.join(partition_columns)} ORDER BY {', '.join(self.order)}"
        slice_exprs = {
            f"_own_{name}": f"{agg.window_function.format(agg.value)} OVER ({window_spec} {agg.frame})"
            for name, agg in aggregates.items()
        }
        df = self.sliced.select("*", *aliased_columns(**slice_exprs))
        value_exprs = {name: f"_own_{name}" for name in aggregates}
        if self.is_split:
            join_condition = " AND ".join(
                [
                    f"{SLICE} = _for_{SLICE}",
                    *(f"{key} <=> _for_{key}" for key in self.keys),
                ]
            )
            # Materialize the carry-over values so they are computed once, however many downstream steps use them.
            carry_over = materialize(self._carried(aggregates), "carried")
            df = df.join(F.broadcast(carry_over), F.expr(join_condition), "left")
            value_exprs = {
                name: agg.merge.format(carried=f"_carried_{name}", own=f"_own_{name}")
                for name, agg in aggregates.items()
            }
        output_exprs = [
            f"{agg.finish.format(value_exprs[name])} AS {name}"
            for name, agg in aggregates.items()
        ]
        return replace(self, sliced=df.selectExpr(*self.sliced.columns, *output_exprs))

    def blocks_with_history(self, n_preceding: int, n_following: int = 0) -> DataFrame:
        """Split each key into independent blocks, padded with ``n_preceding`` rows before and ``n_following`` after.

        Adds ``block``, and ``is_history``, which flags the overlap rows copied from adjacent blocks.
        """
        if not self.is_split:
            return self.rows.selectExpr("*", "0L AS block", "false AS is_history")
        block_size = max(self.slice_rows, n_preceding, n_following)
        first_block, current_block, last_block = (
            f"greatest(_position - 1 + {offset}, 0) DIV {block_size}"
            for offset in (-n_following, 0, n_preceding)
        )
        return (
            self.running(_position=position())
            .rows.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS block"
            )
            .selectExpr(
                "* EXCEPT (_position)", f"block != {current_block} AS is_history"
            )
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice with each aggregate's carry-over value from the key's other slices."""
        summary_exprs = {
            f"_summary_{name}": agg.summary.format(
                value=agg.value, order=_sort_key_expr(self.order)
            )
            for name, agg in aggregates.items()
        }
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY {SLICE}"
        carry_over_exprs = {
            f"_carried_{name}": (
                f"{agg.window_function.format(f'_summary_{name}')} OVER ({window_spec} {_FRAME_BEFORE_CURRENT if agg.frame else ''})"
            )
            for name, agg in aggregates.items()
        }
        return (
            self.sliced.filter(f"{SLICE} IS NOT NULL")
            .groupBy(*self.keys, SLICE)
            .agg(*aliased_columns(**summary_exprs))
            .select(
                *aliased_columns(
                    **{f"_for_{column}": column for column in [*self.keys, SLICE]},
                    **carry_over_exprs,
                )
            )
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Add ``place``, a global 1-based row number by ``order``, computed in slices if too large for one task."""
    keyed = df.selectExpr("*", "true AS _all")
    return (
        Timeline.of(keyed, ["_all"], order, n_rows)
        .running(place=position())
        .rows.drop("_all")
    )
