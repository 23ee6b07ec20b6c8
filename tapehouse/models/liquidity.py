"""Cluster symbols into liquidity segments by activity, spread and depth.

Implements k-means with one aggregation per iteration. Spark ML's estimator samples its initial centroids
per partition, so its result depends on the input partitioning. Initialising from equal-sized activity
buckets is deterministic, and the result is never worse than those buckets.
"""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapehouse.functions import book, aliased_columns
from tapehouse.functions.quality import IS_TWO_SIDED_BOOK
from tapehouse.operators.timeline import with_global_row_number
from tapehouse.sources.scratch import materialize

MEASURES = ("log_ticks", "log_spread", "log_depth")
_Z_SCORE_COLUMNS = tuple(f"z_{measure}" for measure in MEASURES)
_MAX_STEPS = 100
# Stop iterating once at most this fraction of symbols would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

_Centroids = list[tuple[float, ...]]


def liquidity_measures(ticks: DataFrame) -> DataFrame:
    """Compute the log of each symbol's tick count, mean spread and mean top-of-book value over two-sided ticks."""
    measures = aliased_columns(
        log_ticks="ln(count(*))",
        log_spread=f"ln(avg({book.RELATIVE_SPREAD}))",
        log_depth=f"ln(avg({book.TOP_OF_BOOK_VALUE}))",
    )
    return ticks.filter(IS_TWO_SIDED_BOOK).groupBy("symbol").agg(*measures)


def _standardise_measures(measures: DataFrame) -> tuple[DataFrame, int]:
    moment_exprs = [f"struct(avg({name}), stddev_pop({name}))" for name in MEASURES]
    n_symbols, *moments = measures.selectExpr("count(*)", *moment_exprs).first()
    z_scores = {
        column: (
            f"({name} - {mean!r}D) / {stddev!r}D" if stddev and stddev > 1e-12 else "0D"
        )
        for column, name, (mean, stddev) in zip(_Z_SCORE_COLUMNS, MEASURES, moments)
    }
    return measures.select("*", *aliased_columns(**z_scores)), n_symbols


def _nearest_centroid(centroids: _Centroids) -> str:
    """Return a SQL struct expression with the nearest centroid's squared ``distance`` and its index, ``segment``."""
    centroid_arrays = ", ".join(
        "array(" + ", ".join(f"{value!r}D" for value in centroid) + ")"
        for centroid in centroids
    )
    distance = " + ".join(
        f"pow({column} - centre[{index}], 2)"
        for index, column in enumerate(_Z_SCORE_COLUMNS)
    )
    return f"array_min(transform(array({centroid_arrays}), (centre, i) -> named_struct('distance', {distance}, 'segment', i)))"


def _groups(
    points: DataFrame, segment_expr: str, previous_segment_expr: str
) -> list[Row]:
    centroid_expr = (
        f"array({', '.join(f'avg({column})' for column in _Z_SCORE_COLUMNS)})"
    )
    assignments = points.select(
        *_Z_SCORE_COLUMNS,
        *aliased_columns(segment=segment_expr, earlier=previous_segment_expr),
    )
    return sorted(
        assignments.groupBy("segment")
        .agg(
            *aliased_columns(
                centre=centroid_expr, n_moved="count_if(segment != earlier)"
            )
        )
        .collect()
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: _Centroids, k: int
) -> _Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid, until no distinct points remain."""
    while len(centroids) < k:
        candidates = points.select(
            "symbol",
            *_Z_SCORE_COLUMNS,
            *aliased_columns(distance=f"{_nearest_centroid(centroids)}.distance"),
        ).filter("distance > 1e-18")
        farthest = candidates.orderBy(F.desc("distance"), "symbol").first()
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest[column] for column in _Z_SCORE_COLUMNS)]
    return centroids


def segment_symbols(ticks: DataFrame, k: int = 4) -> DataFrame:
    """Return ``liquidity_measures`` with a zero-based ``segment`` label, numbered by ascending spread."""
    points, n_symbols = _standardise_measures(
        materialize(liquidity_measures(ticks), "liquidity")
    )
    if not n_symbols:
        return points.select("symbol", *MEASURES, *aliased_columns(segment="0"))

    ranked = with_global_row_number(points, ["log_ticks", "symbol"], n_symbols)
    bucket_size, remainder = divmod(n_symbols, k)
    initial_segment_expr = f"greatest((place - 1) DIV {bucket_size + 1}, (place - 1 - {remainder}) DIV {max(bucket_size, 1)})"
    clusters, segment_expr = _groups(ranked, initial_segment_expr, "-1"), "-1"
    for _ in range(_MAX_STEPS):
        centroids = _reseed_empty_clusters(
            points, [tuple(cluster.centre) for cluster in clusters], k
        )
        next_segment_expr = f"{_nearest_centroid(centroids)}.segment"
        next_clusters = _groups(points, next_segment_expr, segment_expr)
        n_reassigned = sum(cluster.n_moved for cluster in next_clusters)
        if (
            len(next_clusters) == len(clusters)
            and n_reassigned <= _CONVERGENCE_TOLERANCE * n_symbols
        ):
            break
        clusters, segment_expr = next_clusters, next_segment_expr
    else:
        logging.getLogger(__name__).warning(
            "%d symbols still change segment after %d steps", n_reassigned, _MAX_STEPS
        )

    clusters_by_spread = sorted(
        clusters, key=lambda cluster: cluster.centre[MEASURES.index("log_spread")]
    )
    segment_ids = ", ".join(str(cluster.segment) for cluster in clusters_by_spread)
    return points.select(
        "symbol",
        *MEASURES,
        *aliased_columns(
            segment=f"int(array_position(array({segment_ids}), {segment_expr})) - 1"
        ),
    )
