"""Prefix signatures of token combinations, based on Wang et al., "Local Similarity Search for Unstructured Text" (2016).

Tokens are ordered from rare to frequent and grouped into classes by frequency. A rare token is a signature by itself.
In a class of arity ``k``, tokens are hashed into buckets, and every ``k``-combination within a bucket is a signature.
A set that shares no signature with another therefore contains at most ``k - 1`` of the other's prefix tokens per bucket.
The prefix is extended until the implied number of missing tokens exceeds what two similar sets can differ by.

Larger sets get more buckets, which keeps the number of signatures proportional to set size. A pair is matched using the
smaller set's bucket count, which is low enough that similar sets must share ``k`` tokens in at least one bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    assign_buckets,
    changes,
    positions_in_runs,
    concat_ranges,
    mix64,
)


@dataclass(frozen=True)
class TokenClass:
    """The tokens that occur in at least ``min_count`` sets, but in fewer than the next class's ``min_count``."""

    min_count: int
    arity: int


TOKEN_CLASSES = (TokenClass(1, 1), TokenClass(64, 2), TokenClass(4096, 2))


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to be at least ``percent`` percent similar."""
    return -(-sizes * percent // 100)


def _size_levels(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _hash_combinations(
    tokens: np.ndarray, last_idx: np.ndarray, bucket_pos: np.ndarray, arity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash each token at ``last_idx`` with every combination of ``arity - 1`` earlier tokens in its bucket.

    Returns the hashes and the index of each combination's last token.
    """
    hashes, first_idx = tokens[last_idx], last_idx
    for n_chosen in range(1, arity.max(initial=1)):
        is_incomplete = arity[last_idx] > n_chosen
        n_choices = np.where(is_incomplete, bucket_pos[first_idx], 1)
        first_idx = concat_ranges(
            first_idx - is_incomplete * bucket_pos[first_idx], n_choices
        )
        hashes, last_idx, is_incomplete = (
            np.repeat(column, n_choices) for column in (hashes, last_idx, is_incomplete)
        )
        hashes = np.where(
            is_incomplete, mix64(hashes * HASH_MULTIPLIER + tokens[first_idx]), hashes
        )
    return hashes, last_idx


def prefix_signatures(
    shared_tokens: RaggedArray,
    counts: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    classes: Sequence[TokenClass],
) -> tuple[RaggedArray, np.ndarray]:
    """Return each set's signatures and, per signature, the maximum size of a similar set that first matches on it.

    ``shared_tokens`` holds the sorted hashes of the tokens that also occur in other sets, ``counts`` their frequencies,
    and ``sizes`` each set's total token count. Tokens unique to one set sort first and need no signature.
    """
    min_counts, arities = np.array([(c.min_count, c.arity) for c in classes]).T
    token_class = np.searchsorted(min_counts, counts, "right") - 1
    sort_key = np.where(arities[token_class] == 1, counts, min_counts[token_class])
    order = RaggedArray(
        np.argsort(shared_tokens.rows() << 32 | sort_key, stable=True),
        shared_tokens.offsets,
    )

    min_level = _size_levels(min_overlap(sizes, percent))
    n_levels = _size_levels(sizes) - min_level + 1
    row_to_set = np.repeat(np.arange(len(sizes)), n_levels)
    n_buckets = (
        min_overlap(1 << concat_ranges(min_level, n_levels), percent) - 1
    ) // max((arities - 1).sum(), 1)

    level_order = order.take(row_to_set)
    rows = level_order.rows()
    tokens = shared_tokens.values[level_order.values]
    token_class = token_class[level_order.values]
    arity = np.where(n_buckets[rows] > 0, arities[token_class], 1)
    bucket_pos = positions_in_runs(
        changes(rows, token_class, assign_buckets(tokens, n_buckets[rows]))
    )
    last_idx = np.flatnonzero(bucket_pos >= arity - 1)
    set_ids = row_to_set[rows[last_idx]]
    max_overlap = np.zeros(len(tokens), np.int64)
    max_overlap[last_idx] = shared_tokens.lengths[set_ids] - positions_in_runs(
        changes(rows[last_idx])
    )
    hashes, last_idx = _hash_combinations(
        tokens,
        last_idx[max_overlap[last_idx] >= min_overlap(sizes, percent)[set_ids]],
        bucket_pos,
        arity,
    )

    set_ids = row_to_set[rows[last_idx]]
    max_match_size = max_overlap[last_idx] * (100 + percent) // percent - sizes[set_ids]
    sorted_idx = np.lexsort((-max_match_size, hashes, set_ids))
    distinct_idx = sorted_idx[changes(set_ids[sorted_idx], hashes[sorted_idx])]
    return (
        RaggedArray.grouped(set_ids[distinct_idx], hashes[distinct_idx], len(sizes)),
        max_match_size[distinct_idx],
    )
