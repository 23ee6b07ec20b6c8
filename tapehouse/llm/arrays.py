"""Ragged arrays and NumPy helpers that let a task process a batch of rows with vectorized operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Odd multiplier with well-distributed bits, used to combine a sequence of 64-bit values into one hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_buckets(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Assign hashes to uniform buckets by their high bits, so that sorted hashes are also sorted by bucket."""
    return ((hashes >> np.uint64(32)).astype(np.int64) * n_buckets) >> 32


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ..., start + length - 1`` of each range."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode rows as dense zero-based codes that are equal only for equal rows. Values must be in ``[0, 2**31)``."""
    codes = columns[0].astype(np.int64)
    for column in columns[1:]:
        codes = (
            pa.array((codes << 31) | column)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up the value of each query key by binary search in the sorted ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Positions must not decrease from one row to the next."""
    order = np.argsort(starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = changes(rows)
    is_first[1:] |= starts[1:] > max_ends[:-1]
    return rows[is_first], starts[is_first], max_ends[np.roll(is_first, -1)]


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive rows with at most ``max_size`` values in total. An oversized row is yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> Self:
        """Create a view of a string or binary column. Nulls must have zero length, as they do in batches from Spark."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offset_dtype = (
            np.int64
            if array.type in (pa.large_string(), pa.large_binary())
            else np.int32
        )
        offsets = np.frombuffer(
            offsets_buffer, offset_dtype, array.offset + len(array) + 1
        )[array.offset :].astype(np.int64)
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: type | str = np.uint8) -> Self:
        """Create an array with one row per bytes object."""
        values = np.frombuffer(b"".join(rows), dtype)
        return cls(
            values,
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
            // values.itemsize,
        )

    @classmethod
    def grouped(cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> Self:
        """Create an array from values that are already sorted by row index."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per value, within each row."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def spelled(self, lookup_table: Self) -> Self:
        """Replace each value with the row of ``lookup_table`` it indexes, concatenating the results within each row."""
        expanded = lookup_table.take(self.values)
        return type(self)(expanded.values, expanded.offsets[self.offsets])

    def slice(self, start: int, stop: int) -> Self:
        """Return a view of the rows in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the bytes of each row to an Arrow binary or string column."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            data_type,
            len(self),
            [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(self.values))],
        )

    def to_lists(self, elements: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list column, using ``elements`` instead of the values if given."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()),
            pa.array(self.values) if elements is None else elements,
        )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
