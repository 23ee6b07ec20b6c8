"""Correlation of daily returns between all symbols.

Any two symbols may be the most correlated, so every pair must be scored, but the pairs are never materialized as rows.
Symbols are packed into tiles of one row each. A task receives two bands of tiles and scores each tile pair
with a few matrix products. It emits only a few rows per symbol: its top peers within the task, or its link
count and spanning edges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.operators.candle_checks import trading_calendar
from tapehouse.operators.candles import DAILY_WINDOW, daily_bars
from tapehouse.operators.components import connected_components
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.timeline import with_global_row_number
from tapehouse.sources.scratch import materialize

MIN_SHARED_DAYS = 30
TILE_SIZE = 1024
TILES_PER_BAND = 4

# A variance this small relative to its sum of squares is floating-point error and is treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Round so that equal correlations tie regardless of which tile computed them.
_DECIMALS = 12


def build_return_series(candles: DataFrame) -> DataFrame:
    """Return session-to-session log ``returns`` and their ``sessions`` for each symbol with a daily close.

    The arrays have at most one entry per trading day. The result is materialized because it is read repeatedly.
    """
    closes = daily_bars(candles).select("symbol", "trade_date", "close")
    is_consecutive = f"lag(session_no) OVER ({DAILY_WINDOW}) = session_no - 1"
    series = (
        closes.join(trading_calendar(closes), "trade_date")
        .select(
            "symbol",
            *aliased_columns(
                day=f"if({is_consecutive}, struct(session_no, ln(close / lag(close) OVER ({DAILY_WINDOW})) AS move), NULL)"
            ),
        )
        .groupBy("symbol")
        .agg(*aliased_columns(days="sort_array(collect_list(day))"))
        .selectExpr("symbol", "days.session_no AS sessions", "days.move AS returns")
    )
    return materialize(series, "returns")


def to_dense_matrices(
    series: pd.DataFrame, n_sessions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two symbol-by-session matrices: mean-centred returns (0 where missing) and a 0/1 presence mask."""
    rows = np.repeat(np.arange(len(series)), series["sessions"].map(len))
    sessions = np.concatenate(series["sessions"].to_list())
    returns = np.concatenate(series["returns"].to_list())
    centred, mask = np.zeros((2, len(series), n_sessions))
    centred[rows, sessions] = (
        returns - (np.bincount(rows, returns) / np.bincount(rows))[rows]
    )
    mask[rows, sessions] = 1
    return centred, mask


@dataclass(frozen=True)
class _CorrelationBlock:
    """A symbol-by-peer block of the correlation matrix. Both axes are sorted; ineligible pairs hold ``-inf``."""

    symbols: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    n_days: np.ndarray


def _pack_tile(members: pd.DataFrame) -> pd.DataFrame:
    """Pack a tile into one row: sorted ``symbols`` and their ``returns`` from session ``first``, NaN where missing."""
    members = members.sort_values("symbol")
    centred, mask = to_dense_matrices(
        members, 1 + max(sessions[-1] for sessions in members["sessions"])
    )
    first_session = min(sessions[0] for sessions in members["sessions"])
    returns = np.where(mask, centred, np.nan)[:, first_session:].tobytes()
    return (
        members[["tile"]]
        .head(1)
        .assign(
            symbols=[members["symbol"].to_numpy()],
            first=first_session,
            returns=[returns],
        )
    )


def _unpack_tile(tile) -> np.ndarray:
    return np.frombuffer(tile.returns).reshape(len(tile.symbols), -1)


def _correlate_tiles(left, right) -> Iterator[_CorrelationBlock]:
    """Yield Pearson correlations over each symbol pair's shared days, in both directions if the packed tiles differ."""
    x, y = (
        _unpack_tile(tile)[:, max(left.first, right.first) - tile.first :]
        for tile in (left, right)
    )
    x, y = x[:, : y.shape[1]], y[:, : x.shape[1]]
    (x, mask_x), (y, mask_y) = (
        (np.nan_to_num(returns), np.isfinite(returns).astype(float))
        for returns in (x, y)
    )
    shared_days = mask_x.any(axis=0) & mask_y.any(axis=0)
    x, mask_x, y, mask_y = (matrix[:, shared_days] for matrix in (x, mask_x, y, mask_y))

    n_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_eligible = (
        (n_days >= MIN_SHARED_DAYS)
        & (sq_dev_x > _ZERO_VARIANCE_TOLERANCE * sum_sq_x)
        & (sq_dev_y > _ZERO_VARIANCE_TOLERANCE * sum_sq_y)
    )
    correlation = np.where(
        is_eligible, correlation.clip(-1, 1).round(_DECIMALS), -np.inf
    )

    left_symbols = np.asarray(left.symbols)
    right_symbols = np.asarray(right.symbols)
    if left.tile == right.tile:
        np.fill_diagonal(correlation, -np.inf)
    else:
        yield _CorrelationBlock(right_symbols, left_symbols, correlation.T, n_days.T)
    yield _CorrelationBlock(left_symbols, right_symbols, correlation, n_days)


def _map_tile_pairs(
    series: DataFrame,
    reduce_fn: Callable[[list[_CorrelationBlock]], pd.DataFrame],
    schema: str,
    tile_size: int,
):
    """Correlate each pair of tiles once and apply ``reduce_fn`` to the resulting blocks."""

    def correlate_bands(tiles: pd.DataFrame) -> pd.DataFrame:
        is_single_band = tiles["band"].nunique() == 1
        pairs = combinations_with_replacement(tiles.sort_values("tile").itertuples(), 2)
        return pd.concat(
            reduce_fn(list(_correlate_tiles(a, b)))
            for a, b in pairs
            if is_single_band or a.band != b.band
        )

    eligible = series.where(f"size(returns) >= {MIN_SHARED_DAYS}").selectExpr(
        "*", "sessions[0] AS first_session"
    )
    n_symbols = eligible.count()
    n_bands = max(1, math.ceil(n_symbols / tile_size / TILES_PER_BAND))
    # Put histories of similar length in the same tile, so most matrix products span few days.
    numbered = with_global_row_number(eligible, ["first_session", "symbol"], n_symbols)
    # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing by size.
    n_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        numbered.selectExpr(
            "symbol", "sessions", "returns", f"(place - 1) DIV {tile_size} AS tile"
        )
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInPandas(
            _pack_tile,
            "tile BIGINT, symbols ARRAY<STRING>, first BIGINT, returns BINARY",
        )
        .select(
            "*",
            *aliased_columns(
                band=f"tile DIV {TILES_PER_BAND}",
                partner=f"explode(sequence(0, {n_bands - 1}))",
            ),
        )
        .selectExpr(
            "* EXCEPT (partner)",
            f"least(band, partner) * {n_bands} + greatest(band, partner) AS pair",
        )
        .repartition(n_partitions, "pair")
        .groupBy("pair")
        .applyInPandas(correlate_bands, schema)
    )


def _top_peers(block: _CorrelationBlock, n: int) -> Iterator[pd.DataFrame]:
    remaining = block.correlation.copy()
    rows = np.arange(len(block.symbols))
    for _ in range(n):
        best_idx = remaining.argmax(axis=1)
        candidates = pd.DataFrame(
            {
                "symbol": block.symbols,
                "peer": block.peers[best_idx],
                "correlation": remaining[rows, best_idx],
                "n_days": block.n_days[rows, best_idx].astype(np.int64),
            }
        )
        yield candidates[np.isfinite(candidates["correlation"])]
        remaining[rows, best_idx] = -np.inf


def correlated_peers(
    series: DataFrame, n: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``n`` most correlated peers of each symbol in the output of ``build_return_series``."""

    def select_candidates(views: list[_CorrelationBlock]) -> pd.DataFrame:
        return pd.concat([peers for block in views for peers in _top_peers(block, n)])

    candidates = _map_tile_pairs(
        series,
        select_candidates,
        "symbol STRING, peer STRING, correlation DOUBLE, n_days BIGINT",
        tile_size,
    )
    rank_expr = "row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS place"
    return candidates.selectExpr(
        "symbol", rank_expr, "peer", "correlation", "n_days"
    ).where(f"place <= {n}")


def _spanning_edges(views: list[_CorrelationBlock], threshold: float) -> pd.DataFrame:
    """Return each linked symbol's link count within a tile pair and the smallest symbol in its local component."""
    symbols = np.unique(np.concatenate([block.symbols for block in views]))
    sources, targets = [], []
    for block in views:
        rows, columns = np.nonzero(block.correlation >= threshold)
        sources.append(np.searchsorted(symbols, block.symbols)[rows])
        targets.append(np.searchsorted(symbols, block.peers)[columns])
    source = np.concatenate(sources)
    target = np.concatenate(targets)
    labels = np.arange(len(symbols))
    while (labels[source] > labels[target]).any():
        np.minimum.at(labels, source, labels[target])
        labels = labels[labels]
    links = pd.DataFrame(
        {
            "symbol": symbols,
            "reaches": symbols[labels],
            "n_links": np.bincount(source, minlength=len(symbols)),
        }
    )
    return links[links["n_links"] > 0]


def correlation_clusters(
    series: DataFrame, threshold: float = 0.7, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster ``build_return_series`` symbols into connected components, linked by correlation >= ``threshold``."""
    reduce_fn = partial(_spanning_edges, threshold=threshold)
    links = _map_tile_pairs(
        series, reduce_fn, "symbol STRING, reaches STRING, n_links BIGINT", tile_size
    )
    links = materialize(links, "links")
    parents = connected_components(links.select("symbol", "reaches"))
    members = (
        series.selectExpr("symbol", "symbol AS reaches", "0L AS n_links")
        .unionByName(links)
        .unionByName(
            parents.selectExpr("node AS symbol", "parent AS reaches", "0L AS n_links")
        )
        .groupBy("symbol")
        .agg(*aliased_columns(cluster_symbol="min(reaches)", n_links="sum(n_links)"))
    )
    cluster_sizes = members.groupBy("cluster_symbol").agg(
        *aliased_columns(cluster_size="count(*)")
    )
    return lookup_join(members, cluster_sizes, ["cluster_symbol"], "inner").select(
        "symbol", "cluster_symbol", "cluster_size", "n_links"
    )
