"""Suffix sorting by mergesort, using polynomial prefix hashes for comparisons.

Two prefix hashes give the hash of any substring, so binary search finds the longest common prefix (LCP) of two suffixes
in logarithmic time, and the next byte determines their order. All merges at each level are vectorized with NumPy.
"""

import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.arrays import changes, lengths_to_offsets, concat_ranges

PRIME = (1 << 31) - 1
_VERIFY_BATCH_SIZE = 1 << 15


class SuffixSorter:
    """Sorts suffixes of ``data``. Each result is verified, and retried with a new hash base if a collision broke it."""

    def __init__(self, data: np.ndarray, longest: int, prime: int = PRIME):
        self._data = np.append(data, np.zeros(longest + 1, np.uint8))
        self._longest, self._prime = longest, prime
        self._bases = random.Random(0)
        self._rehash()

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        return values - values // self._prime * self._prime

    def _rehash(self) -> None:
        base = self._bases.randrange(2, self._prime)
        powers = np.ones(len(self._data), np.int64)
        n_computed = 1
        while n_computed < len(powers):
            batch_size = min(n_computed, len(powers) - n_computed, 1 << 15)
            powers[n_computed : n_computed + batch_size] = self._reduced(
                powers[:batch_size] * pow(base, n_computed, self._prime)
            )
            n_computed += batch_size
        self._powers = powers.astype(np.int32)
        powers *= self._data
        # The prefix sums may overflow, but the difference between two nearby sums is still exact.
        self._prefixes = lengths_to_offsets(powers)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length in bytes of each pair of suffixes, capped at ``limit``."""

        def hashes_match(
            a: np.ndarray, b: np.ndarray, length: np.ndarray
        ) -> np.ndarray:
            hash_a = self._reduced(self._prefixes[a + length] - self._prefixes[a])
            hash_b = self._reduced(self._prefixes[b + length] - self._prefixes[b])
            return (
                self._reduced(hash_a * self._powers[b] - hash_b * self._powers[a]) == 0
            )

        lcp = limit.copy()
        mismatched = np.flatnonzero(~hashes_match(left, right, limit))
        left = left[mismatched]
        right = right[mismatched]
        low = np.zeros(len(mismatched), np.int64)
        high = limit[mismatched]
        while (high - low > 1).any():
            middle = (low + high) >> 1
            is_match = hashes_match(left, right, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatched] = low
        return lcp

    def _true_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        suffixes = sliding_window_view(self._data, self._longest + 1)
        is_mismatch = suffixes[left] != suffixes[right]
        is_mismatch[:, -1] = True
        return np.minimum(is_mismatch.argmax(axis=1), limit)

    def _compare(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        lcp_fn,
    ) -> np.ndarray:
        """Compare suffixes pairwise: negative if ``a`` sorts before ``b``, zero if equal, positive if after."""
        left = starts[a]
        right = starts[b]
        min_lengths = np.minimum(lengths[a], lengths[b])
        lcp = lcp_fn(left, right, min_lengths)
        byte_diff = self._data[left + lcp].astype(np.int64) - self._data[right + lcp]
        return np.where(lcp < min_lengths, byte_diff, lengths[a] - lengths[b])

    def _mergesort(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        order: np.ndarray,
        group_starts: np.ndarray,
    ) -> np.ndarray:
        def is_greater(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (
                self._compare(
                    starts, lengths, order[a], order[b], self.common_extension
                )
                > 0
            )

        order, sizes, width = order.copy(), np.diff(group_starts, append=len(order)), 1
        while (is_unsorted := sizes > width).any():
            group_starts = group_starts[is_unsorted]
            sizes = sizes[is_unsorted]
            # A split is the index where a right run starts. Skip merging runs that are already ordered across it.
            n_splits = (sizes + width - 1) // (2 * width)
            splits = np.repeat(group_starts, n_splits) + width * (
                1 + 2 * concat_ranges(np.zeros_like(n_splits), n_splits)
            )
            needs_merge = is_greater(splits - 1, splits)
            n_right = np.minimum(
                width, np.repeat(group_starts + sizes, n_splits) - splits
            )[needs_merge]
            splits = splits[needs_merge]

            right_indices = concat_ranges(splits, n_right)
            right_starts = np.repeat(splits, n_right)
            low = right_starts - width
            high = right_starts.copy()
            high[right_indices == right_starts] -= 1
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                is_before = is_greater(middle, right_indices[active])
                high[active[is_before]], low[active[~is_before]] = (
                    middle[is_before],
                    middle[~is_before] + 1,
                )

            right_targets = np.maximum.accumulate(low) + right_indices - right_starts
            is_left_target = np.zeros(len(order), bool)
            is_left_target[concat_ranges(splits - width, width + n_right)] = True
            is_left_target[right_targets] = False
            order[right_targets], order[is_left_target] = (
                order[right_indices],
                order[concat_ranges(splits - width, np.full(len(splits), width))],
            )
            width *= 2
        return order

    def sort(
        self, starts: np.ndarray, lengths: np.ndarray, group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a suffix array per group for the suffixes at ``starts``, truncated to ``lengths`` (at most ``longest``).

        Returns the stable sort order by group and suffix, and a mask of the suffixes that differ from their predecessor.
        """
        starts, lengths = starts.astype(np.int64), lengths.astype(np.int64)
        group_order = np.argsort(group_keys, stable=True)
        is_first = changes(group_keys[group_order])
        group_starts = np.flatnonzero(is_first)
        non_first_indices = np.flatnonzero(~is_first)
        while True:
            order = self._mergesort(starts, lengths, group_order, group_starts)
            comparisons = np.concatenate(
                [
                    self._compare(
                        starts,
                        lengths,
                        order[indices - 1],
                        order[indices],
                        self._true_extension,
                    )
                    for indices in np.array_split(
                        non_first_indices,
                        len(non_first_indices) // _VERIFY_BATCH_SIZE + 1,
                    )
                ]
            )
            if (comparisons <= 0).all():
                is_first[non_first_indices] = comparisons < 0
                return order, is_first
            self._rehash()
