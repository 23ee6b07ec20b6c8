"""Exact substring deduplication with suffix arrays: remove passages that also occur in an earlier document.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its substrings
of half that length, so equal windows have equal anchors and one suffix array per anchor finds every duplicate. Adjacent
windows usually share an anchor and are shuffled together as one *excerpt* of the text.

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate and is not shuffled.
2. Sort and deduplicate the remaining excerpts within each block before the shuffle. Excerpts with a hot anchor are
   first split into single windows, keyed by a hash of their full content, so that no anchor is too large for one task.
3. Sort the suffixes of each anchor. Among equal suffixes, all but those from the earliest document are duplicates.
4. Send the matches back to their source blocks and remove the duplicate windows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    changes,
    merge_spans,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
    make_struct_array,
)
from tapehouse.llm.parcels import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    pack,
    receive,
    records,
    pack_by_hash,
    totals,
)
from tapehouse.llm.suffix_sort import SuffixSorter

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 10_000

_HASH_BATCH_SIZE = 1 << 16
_MATCH_BATCH_SIZE = 1 << 15
# A run of ``count`` consecutive windows, beginning at offset ``start`` within a block.
_RUN_DTYPE = np.dtype([("anchor", "<u8"), ("start", "<i4"), ("count", "<i4")])
# Marks a run's windows as duplicates or, if ``like`` is an offset, copies the duplicate flags of the run at that offset.
_MATCH_DTYPE = np.dtype(
    [("start", "<i4"), ("count", "<i4"), ("like", "<i4"), ("turn", "u1")]
)
_DUPLICATE_MARKER = -1
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def _max_run_length(length: int) -> int:
    return length - length // 2 + 1


def _excerpt_bytes(length: int) -> int:
    return _max_run_length(length) + length - 1


def _excerpt_dtype(length: int) -> np.dtype:
    return np.dtype(
        [
            *_RUN_DTYPE.descr,
            ("doc_id", "<i8"),
            ("text", "u1", (_excerpt_bytes(length),)),
        ]
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, using recursive doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray, current_width: int) -> np.ndarray:
        combined = left * np.uint64(pow(int(HASH_MULTIPLIER), current_width, 1 << 64))
        combined += right
        return combined

    return _sliding_reduce(data * HASH_MULTIPLIER, width, combine)


def _find_anchor_runs(docs: pa.Table, length: int) -> np.ndarray:
    """Group consecutive windows that share an anchor into runs, in offset order. Skip documents with a null id."""
    texts = RaggedArray.of_binary(docs["text"])
    max_run_length = _max_run_length(length)
    n_windows = (texts.lengths - length + 1).clip(0) * docs[
        "doc_id"
    ].is_valid().to_numpy()
    segment_lengths = np.stack([n_windows, texts.lengths - n_windows], 1).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(texts)), segment_lengths)
    run_batches = [np.empty(0, _RUN_DTYPE)]
    for batch_start in range(0, len(texts.values) - length + 1, _HASH_BATCH_SIZE):
        hashes = _rolling_hashes(
            texts.values[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1],
            length // 2,
        )
        anchors = _sliding_reduce(
            hashes, max_run_length, lambda left, right, _: np.minimum(left, right)
        )
        is_valid = is_window_start[batch_start : batch_start + len(anchors)]
        starts = np.flatnonzero(changes(anchors, is_valid))
        ends = np.append(starts[1:], len(anchors))
        n_runs = -((starts - ends) // max_run_length) * is_valid[starts]
        run_starts = np.repeat(starts, n_runs) + max_run_length * concat_ranges(
            np.zeros_like(starts), n_runs
        )
        counts = np.minimum(np.repeat(ends, n_runs) - run_starts, max_run_length)
        run_batches.append(
            records(
                _RUN_DTYPE,
                anchor=mix64(anchors[run_starts]),
                start=batch_start + run_starts,
                count=counts,
            )
        )
    return np.concatenate(run_batches)


def _sort_excerpts(
    sorter: SuffixSorter, runs: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    return sorter.sort(
        starts,
        runs["count"] + length - 1,
        runs["anchor"] + runs["count"].astype(np.uint64),
    )


def _split_runs_into_windows(
    data: np.ndarray, runs: np.ndarray, length: int
) -> np.ndarray:
    starts = np.sort(concat_ranges(runs["start"], runs["count"]))
    content_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        content_hashes = content_hashes * HASH_MULTIPLIER + data[starts + offset]
    return records(_RUN_DTYPE, anchor=mix64(content_hashes), start=starts, count=1)


def _partition_excerpts(
    block: int,
    docs: pa.Table,
    counts: pa.Table,
    length: int,
    common: int,
    n_blocks: int,
) -> pa.Table:
    texts = RaggedArray.of_binary(docs["text"])
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    sorter = SuffixSorter(texts.values, _excerpt_bytes(length))
    match_batches = []

    def deduplicate_runs(runs: np.ndarray, resolve_pass: int) -> np.ndarray:
        """Return the index of the first occurrence of each distinct excerpt, and record matches for the rest."""
        order, is_first = _sort_excerpts(sorter, runs, runs["start"], length)
        copies = runs[order[~is_first]]
        source_starts = runs["start"][order[is_first]][
            np.cumsum(is_first)[~is_first] - 1
        ]
        source_starts[
            doc_ids[texts.rows_at(source_starts)]
            < doc_ids[texts.rows_at(copies["start"])]
        ] = _DUPLICATE_MARKER
        match_batches.append(
            records(
                _MATCH_DTYPE,
                start=copies["start"],
                count=copies["count"],
                like=source_starts,
                turn=resolve_pass,
            )
        )
        return order[is_first]

    runs = _find_anchor_runs(docs, length)
    frequency = totals(counts)[np.unique(runs["anchor"], return_inverse=True)[1]]
    runs, is_hot = runs[frequency > 1], frequency[frequency > 1] > common
    first_indices = deduplicate_runs(runs, resolve_pass=2)
    windows = _split_runs_into_windows(
        texts.values, runs[first_indices[is_hot[first_indices]]], length
    )
    runs = np.append(
        runs[first_indices[~is_hot[first_indices]]],
        windows[deduplicate_runs(windows, resolve_pass=1)],
    )

    width = _excerpt_bytes(length)
    text = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.values, (0, width)), width
    )[runs["start"]]
    text *= np.arange(width) < runs["count"][:, None] + length - 1
    fields = {name: runs[name] for name in _RUN_DTYPE.names}
    excerpts = records(
        _excerpt_dtype(length),
        **fields,
        doc_id=doc_ids[texts.rows_at(runs["start"])],
        text=text,
    )
    local_matches = np.concatenate(match_batches)
    local_packets = pack(local_matches, np.full(len(local_matches), ~block), block)
    return pa.concat_tables(
        [pack_by_hash(excerpts, runs["anchor"], n_blocks, block), local_packets]
    )


def _min_per_group(
    values: np.ndarray, order: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(values[order], np.flatnonzero(is_first))


def _find_duplicates(
    excerpts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given all excerpts for a set of anchors, return the duplicate matches and the excerpt index of each match."""
    width = _excerpt_bytes(length)
    data = excerpts["text"].ravel()
    sorter = SuffixSorter(data, width)
    order, is_first = _sort_excerpts(
        sorter, excerpts, np.arange(len(excerpts)) * width, length
    )
    first_indices = order[is_first]
    counts = excerpts["count"][order[is_first]]
    min_doc_ids = RaggedArray(
        np.repeat(_min_per_group(excerpts["doc_id"], order, is_first), counts),
        lengths_to_offsets(counts),
    )

    # Distinct excerpts with the same anchor may still share some of their windows.
    _, anchor_indices, n_variants = np.unique(
        excerpts["anchor"][first_indices], return_inverse=True, return_counts=True
    )
    variants = np.flatnonzero(n_variants[anchor_indices] > 1)
    starts = concat_ranges(first_indices[variants] * width, counts[variants])
    windows = concat_ranges(min_doc_ids.offsets[variants], counts[variants])
    group_keys = np.repeat(anchor_indices[variants], counts[variants])
    for offset in range(min(length, 3)):
        group_keys = group_keys << 8 | data[starts + offset]
    window_order, is_first_window = sorter.sort(
        starts, np.full(len(starts), length), group_keys
    )
    window_min_ids = _min_per_group(
        min_doc_ids.values[windows], window_order, is_first_window
    )
    min_doc_ids.values[windows[window_order]] = window_min_ids[
        np.cumsum(is_first_window) - 1
    ]

    min_ids_by_excerpt = min_doc_ids.take(np.cumsum(is_first) - 1)
    rows = min_ids_by_excerpt.rows()
    is_duplicate = min_ids_by_excerpt.values < excerpts["doc_id"][order][rows]
    boundaries = np.flatnonzero(changes(rows, is_duplicate))
    run_lengths = np.diff(boundaries, append=len(rows))[is_duplicate[boundaries]]
    boundaries = boundaries[is_duplicate[boundaries]]
    excerpt_indices = order[rows[boundaries]]
    starts = (
        excerpts["start"][excerpt_indices]
        + boundaries
        - min_ids_by_excerpt.offsets[rows[boundaries]]
    )
    return (
        records(_MATCH_DTYPE, start=starts, count=run_lengths, like=_DUPLICATE_MARKER),
        excerpt_indices,
    )


def _find_bucket_duplicates(parcels: pa.Table, length: int) -> pa.Table:
    if (bucket := parcels["target"][0].as_py()) < 0:
        # Matches found locally within a block are forwarded back to that block unchanged.
        return pack(*receive(parcels, _MATCH_DTYPE), ~bucket)
    excerpts, source_blocks = receive(parcels, _excerpt_dtype(length))
    order = np.argsort(excerpts["anchor"])
    anchor_groups = RaggedArray(
        order, np.append(np.flatnonzero(changes(excerpts["anchor"][order])), len(order))
    )
    match_batches, targets = [], []
    for start, stop in iter_chunk_ranges(anchor_groups.offsets, _MATCH_BATCH_SIZE):
        batch_indices = anchor_groups.slice(start, stop).values
        matches, excerpt_indices = _find_duplicates(
            excerpts.take(batch_indices), length
        )
        match_batches.append(matches)
        targets.append(source_blocks[batch_indices[excerpt_indices]])
    return pack(np.concatenate(match_batches), np.concatenate(targets), bucket)


def _trim_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to UTF-8 character boundaries and drop any that become empty."""
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    return starts[starts < ends], ends[starts < ends]


def _remove_duplicate_spans(
    block: int, docs: pa.Table, parcels: pa.Table, length: int, whole_characters: bool
) -> pa.Table:
    texts = RaggedArray.of_binary(docs["text"])
    matches = receive(parcels, _MATCH_DTYPE)[0]
    is_duplicate = np.zeros(len(texts.values), bool)
    is_confirmed = matches["like"] == _DUPLICATE_MARKER
    is_duplicate[
        concat_ranges(matches["start"][is_confirmed], matches["count"][is_confirmed])
    ] = True
    for resolve_pass in (1, 2):
        copies = matches[~is_confirmed & (matches["turn"] == resolve_pass)]
        is_duplicate[concat_ranges(copies["start"], copies["count"])] = is_duplicate[
            concat_ranges(copies["like"], copies["count"])
        ]

    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    rows, starts, ends = merge_spans(
        texts.rows_at(boundaries[::2]), boundaries[::2], boundaries[1::2] + length - 1
    )
    if whole_characters:
        starts, ends = _trim_to_char_boundaries(texts.values, starts, ends)
        rows = texts.rows_at(starts)
    spans = RaggedArray.grouped(rows, ends - starts, len(texts))
    n_removed = spans.total(spans.values)
    segment_lengths = np.diff(
        np.stack([starts, ends], 1).ravel(), prepend=0, append=len(texts.values)
    )
    retained_bytes = texts.values[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": n_removed,
            "removed": spans.to_lists(
                make_struct_array(
                    start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
                )
            ),
            "kept": RaggedArray(
                retained_bytes, lengths_to_offsets(texts.lengths - n_removed)
            ).to_binary(),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    *,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` spans as ``start, end`` and
    the ``kept`` bytes, which may contain partial characters. Matches are computed on the original input and never cross
    document boundaries. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. With ``whole_characters``, a character is removed only if all of its bytes are duplicates.
    ``block_bytes`` and ``hot_anchor_threshold`` affect only partitioning, not the result. Null texts are treated as
    empty, long texts are never truncated, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    blocks = DocumentBlocks.of(docs, block_bytes)
    counts = blocks.tally(
        lambda block_docs: np.unique(
            _find_anchor_runs(block_docs, min_length)["anchor"], return_counts=True
        )
    )
    partition_fn = partial(
        _partition_excerpts,
        length=min_length,
        common=hot_anchor_threshold,
        n_blocks=blocks.count,
    )
    grouped_excerpts = blocks.visit(counts, partition_fn, PACKET_SCHEMA).groupBy(
        "target"
    )
    matches_df = grouped_excerpts.applyInArrow(
        lambda parcels: _find_bucket_duplicates(parcels, min_length), PACKET_SCHEMA
    )
    return blocks.visit(
        matches_df,
        partial(
            _remove_duplicate_spans,
            length=min_length,
            whole_characters=whole_characters,
        ),
        _RESULT_SCHEMA,
    )


def deduplicate_texts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id, text`` with duplicate substrings removed at character boundaries. Null texts become empty."""
    return remove_duplicate_substrings(
        docs, min_length, whole_characters=True
    ).selectExpr("doc_id", "cast(kept AS string) AS text")
