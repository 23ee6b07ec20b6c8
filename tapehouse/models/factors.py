"""Extract the leading common factors from daily returns using PCA.

With X the sessions-by-symbols matrix, the factors are eigenvectors of the symbols-by-symbols matrix
X'X. The Gram matrix XX' has the same nonzero eigenvalues but is only sessions by sessions, and it is
a sum over symbols. Spark aggregates that sum, the driver decomposes the small matrix, and each
symbol's loadings are computed by projecting its own returns.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.operators.correlation import MIN_SHARED_DAYS, to_dense_matrices

_LOADINGS_SCHEMA = "symbol STRING, factor INT, loading DOUBLE, variance_share DOUBLE"
# Eigenvalues below this fraction of the trace are discarded as rounding error.
_RANK_TOLERANCE = 1e-10


def _standardise_returns(series: pd.DataFrame, n_sessions: int) -> np.ndarray:
    centred, is_observed = to_dense_matrices(series, n_sessions)
    return (
        centred / np.sqrt((centred**2).sum(axis=1) / is_observed.sum(axis=1))[:, None]
    )


def _session_gram_matrix(
    series: DataFrame, n_sessions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower triangle of XX' and each session's sum of standardised returns over all symbols."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((n_sessions + 1, n_sessions))
        for batch in batches:
            z_scores = _standardise_returns(batch, n_sessions)
            sums += np.vstack([z_scores.T @ z_scores, z_scores.sum(axis=0)])
        rows, columns = np.nonzero(np.tril(sums))
        yield pd.DataFrame(
            {"row": rows, "column": columns, "value": sums[rows, columns]}
        )

    partial_sums = series.mapInPandas(
        aggregate_partition, "row INT, column INT, value DOUBLE"
    )
    entries = (
        partial_sums.groupBy("row", "column")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    total = np.zeros((n_sessions + 1, n_sessions))
    total[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return total[:-1], total[-1]


def compute_factor_loadings(series: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each symbol's loadings on the leading factors, with each factor's explained variance ratio.

    ``series`` is the output of ``build_return_series``. Symbols with constant or too few returns are excluded.
    Each factor's sign is chosen so that its loadings have a positive sum.
    """
    valid_series = series.where(
        f"size(returns) >= {MIN_SHARED_DAYS} AND array_min(returns) < array_max(returns)"
    )
    last_session = valid_series.selectExpr("max(array_max(sessions))").first()[0]
    if last_session is None:
        return series.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    n_sessions = last_session + 1

    gram_matrix, session_sums = _session_gram_matrix(valid_series, n_sessions)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="L")
    variance_shares = eigenvalues / np.trace(gram_matrix)
    top_indices = [
        index
        for index in np.argsort(-variance_shares)[:n_factors]
        if variance_shares[index] > _RANK_TOLERANCE
    ]
    weights = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    weights *= np.where(session_sums @ weights < 0, -1, 1)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = _standardise_returns(batch, n_sessions) @ weights
            for factor_index, eigen_index in enumerate(top_indices):
                yield batch[["symbol"]].assign(
                    factor=factor_index + 1,
                    loading=loadings[:, factor_index],
                    variance_share=variance_shares[eigen_index],
                )

    return valid_series.mapInPandas(project, _LOADINGS_SCHEMA)
