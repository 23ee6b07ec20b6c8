"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.
Each benchmark item is split into word n-grams; an item with fewer than ``n`` words forms a single, shorter n-gram.
The n-grams are broadcast as a hash index, so the corpus is scanned without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    changes,
    merge_spans,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
    make_struct_array,
)
from tapehouse.llm.spans import replace_spans
from tapehouse.llm.staging import broadcast, stage, unique_column_name
from tapehouse.llm.words import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    Words,
    lower_ascii,
    split_words,
)

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Maximum size of the benchmark text per broadcast. The resulting index is about eight times as large.
MAX_BROADCAST_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


def _tokenize(texts: RaggedArray) -> Words:
    return split_words(lower_ascii(texts), ALPHANUMERIC)


def _rolling_hashes(
    word_ids: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram width in ``widths`` with the rolling hashes of that width at every start position."""
    word_hashes = mix64(word_ids + 2)
    hashes = word_hashes
    for width in range(1, widths.max(initial=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[width:]


@dataclass(frozen=True)
class _NgramIndex:
    """Distinct benchmark n-grams, sorted by hash. ``occupied`` is a bitmap prefilter that rejects most misses."""

    vocabulary: pa.Array
    item_words: np.ndarray
    item_ids: pa.Array
    hashes: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    items: RaggedArray
    occupied: np.ndarray
    distinct_widths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, n: int) -> Self:
        words = _tokenize(RaggedArray.of_binary(items["text"]))
        word_ids = words.ids.values
        lengths = words.ids.lengths
        starts = concat_ranges(
            words.ids.offsets[:-1], np.where(lengths < n, lengths > 0, lengths - n + 1)
        )
        item_rows = words.ids.rows_at(starts)
        widths = np.minimum(lengths, n)[item_rows]
        distinct_widths = np.unique(widths)
        hashes = np.empty(len(starts), np.uint64)
        for width, window_hashes in _rolling_hashes(word_ids, distinct_widths):
            hashes[widths == width] = window_hashes[starts[widths == width]]

        order = np.argsort(hashes)
        hashes, starts, widths = hashes[order], starts[order], widths[order]
        is_first = changes(
            widths,
            *(word_ids[starts + np.minimum(offset, widths - 1)] for offset in range(n)),
        )
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        return cls(
            vocabulary=words.distinct,
            item_words=word_ids,
            item_ids=items["item_id"].combine_chunks(),
            hashes=hashes[is_first],
            starts=starts[is_first],
            widths=widths[is_first],
            items=RaggedArray(
                item_rows[order], np.append(np.flatnonzero(is_first), len(is_first))
            ),
            occupied=occupied,
            distinct_widths=distinct_widths,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and n-gram id of each match, comparing words to rule out hash collisions."""
        word_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids.values]
        )
        matches = [np.empty((2, 0), np.int64)]
        for width, hashes in _rolling_hashes(word_ids, self.distinct_widths):
            positions = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            positions, ngram_ids = np.repeat(positions, high - low), concat_ranges(
                low, high - low
            )
            is_match = (self.widths[ngram_ids] == width) & (
                words.ids.rows_at(positions) == words.ids.rows_at(positions + width - 1)
            )
            for offset in range(width):
                is_match &= word_ids[positions + offset] == self.item_words.take(
                    self.starts[ngram_ids] + offset, mode="clip"
                )
            matches.append(np.stack([positions[is_match], ngram_ids[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def findings(self, texts: RaggedArray, previous_spans: pa.Array) -> pa.Array:
        """Return the n-gram matches for each text, merged with the spans from previous scans."""
        words = _tokenize(texts)
        positions, ngram_ids = self.occurrences(words)
        rows = words.ids.rows_at(positions)
        row_ngram_pairs = np.unique((rows << 32) | ngram_ids)
        ngram_items = self.items.take(row_ngram_pairs & 0xFFFFFFFF)
        row_item_pairs = np.unique(
            ((row_ngram_pairs >> 32)[ngram_items.rows()] << 32) | ngram_items.values
        )
        items = RaggedArray.grouped(
            row_item_pairs >> 32, row_item_pairs & 0xFFFFFFFF, len(texts)
        )

        previous = previous_spans.flatten()
        previous_rows = previous_spans.value_parent_indices().to_numpy()
        rows, first_word, end_word = merge_spans(
            np.append(rows, previous_rows),
            np.append(
                positions,
                previous.field("first_word").to_numpy()
                + words.ids.offsets[previous_rows],
            ),
            np.append(
                positions + self.widths[ngram_ids],
                previous.field("end_word").to_numpy()
                + words.ids.offsets[previous_rows],
            ),
        )
        spans = RaggedArray.grouped(rows, end_word - first_word, len(texts))
        bounds = make_struct_array(
            first_word=first_word - words.ids.offsets[rows],
            end_word=end_word - words.ids.offsets[rows],
            start=words.starts[first_word] - texts.offsets[rows],
            end=words.ends[end_word - 1] - texts.offsets[rows],
        )
        return make_struct_array(
            n_words=words.ids.lengths,
            n_hit=spans.total(spans.values),
            item_ids=items.to_lists(self.item_ids.take(items.values)),
            spans=spans.to_lists(bounds),
        )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into buckets of at most ``max_bytes``, not counting each bucket's longest item."""
    items = (
        benchmark.selectExpr("cast(item_id AS string) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    size_expr = "octet_length(text) + 16"
    n_buckets = 1
    while True:
        bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_buckets))
        bucket_sizes = items.groupBy(bucket).agg(
            F.expr(f"sum({size_expr}) - max({size_expr}) AS n_bytes")
        )
        max_bucket_bytes = bucket_sizes.selectExpr("coalesce(max(n_bytes), 0)").first()[
            0
        ]
        if max_bucket_bytes <= max_bytes:
            return [items.filter(bucket == bucket_id) for bucket_id in range(n_buckets)]
        n_buckets = math.ceil(n_buckets * max_bucket_bytes / max_bytes)


def _match_ngrams(ngram_index: Broadcast, previous_matches: Column) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, spans in batches:
            texts = RaggedArray.of_binary(batch)
            for start, stop in iter_chunk_ranges(texts.offsets, CHUNK_BYTES):
                yield ngram_index.value.findings(
                    texts.slice(start, stop), spans[start:stop]
                )

    matches = find_matches("text", previous_matches.spans)
    item_ids = F.array_union(
        matches.item_ids, F.coalesce(previous_matches.item_ids, F.array())
    )
    return matches.withField("item_ids", F.sort_array(F.array_compact(item_ids)))


def mark(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "findings",
    n: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a struct column ``output_col`` with each document's matches against ``benchmark`` (``item_id, text``).

    The struct contains ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; the distinct
    ``item_ids`` of those n-grams, sorted as strings; and the matched ``spans``, as end-exclusive word and byte offsets.

    Rows are processed independently, so ids may be null or duplicated. Null texts have no words. An item with a null
    id still matches but is omitted from ``item_ids``. A benchmark larger than ``max_broadcast_bytes`` is split into
    buckets of that size, each requiring one scan. Texts are never truncated. An existing ``output_col`` is
    overwritten, and all other columns are preserved.
    """
    previous_matches = F.lit(None).cast(_MATCHES_SCHEMA)
    for bucket_id, bucket in enumerate(
        _split_benchmark(benchmark, max_broadcast_bytes)
    ):
        if bucket_id:
            docs = stage(docs, "decontamination")
            previous_matches = F.col(output_col)
        ngram_index = broadcast(docs.sparkSession, _NgramIndex.of(bucket.toArrow(), n))
        docs = docs.withColumn(output_col, _match_ngrams(ngram_index, previous_matches))
    return docs


def is_contaminated(
    matches: Column, percent: float = CONTAMINATION_THRESHOLD_PERCENT
) -> Column:
    """Return whether a document has matches and they cover at least ``percent`` of its words."""
    return (matches.n_hit > 0) & (100 * matches.n_hit >= percent * matches.n_words)


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    matches_col = unique_column_name(docs, "findings")
    return (
        mark(docs, benchmark, matches_col)
        .filter(~is_contaminated(F.col(matches_col), percent))
        .drop(matches_col)
    )


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the matched spans from each document's text. All rows are kept, and null texts stay null."""
    matches_col = unique_column_name(docs, "findings")
    return (
        mark(docs, benchmark, matches_col)
        .withColumn("text", F.expr(replace_spans("text", f"{matches_col}.spans", "")))
        .drop(matches_col)
    )
