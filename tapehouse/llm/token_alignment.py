"""Token alignment between two tokenizers on the same text: A, a byte-level BPE, and B, a SentencePiece model.

A *group* ends at each token boundary shared by both sides. A *link* pairs an A token with a B token that it overlaps.

Full texts are tokenized first. An *anchor* is a byte offset where both sides start a token with a space. No group or
link crosses an anchor, so anchors split a text into windows of about one word. Windows repeat often and their alignment
depends only on their token ids, so each distinct pair of id sequences is aligned once per batch and then looked up.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import aliased_columns
from tapehouse.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    factorize_rows,
    lengths_to_offsets,
    iter_chunk_ranges,
    make_struct_array,
)
from tapehouse.llm.bpe import Vocabulary
from tapehouse.llm.sentence_pieces import SPACE, SentencePieceEncoder
from tapehouse.llm.staging import broadcast, stage
from tapehouse.llm.words import make_text_udf

# Maximum number of id pair counts to broadcast, at about 16 bytes each. Counts for rarer pairs use a shuffle join.
MAX_BROADCAST_PAIRS = 1 << 21

_LINK_BATCH_SIZE = 1 << 21
# Delimiters in a serialized group: between ids of the same side, between the two sides, and between groups.
_SEPARATORS = ",|;"
_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"


def _gather_entries(indices: RaggedArray, table: RaggedArray) -> RaggedArray:
    """Equivalent to ``indices.spelled(table)``, but copies whole entries, which is much faster for long ones."""
    entries = RaggedArray.of_binary(
        table.to_binary().take(indices.values), table.values.dtype
    )
    return RaggedArray(entries.values, entries.offsets[indices.offsets])


@dataclass(frozen=True)
class _Side:
    """One tokenizer's ``ids`` for a batch of texts or windows, with each token's offset in the concatenated bytes."""

    ids: RaggedArray
    token_bytes: RaggedArray
    starts: np.ndarray

    @classmethod
    def of(cls, ids: RaggedArray, token_bytes: RaggedArray) -> "_Side":
        return cls(
            ids, token_bytes, lengths_to_offsets(token_bytes.lengths[ids.values])
        )

    def ends(self) -> np.ndarray:
        """Return a mask of the byte offsets where a token ends."""
        mask = np.zeros(self.starts[-1] + 1, bool)
        mask[self.starts[1:]] = True
        return mask

    def spaces(self) -> np.ndarray:
        """Return a mask of the byte offsets where a space-prefixed token starts. The final offset is always set."""
        has_leading_space = (
            self.token_bytes.values.take(self.token_bytes.offsets[:-1], mode="clip")
            == SPACE
        )
        mask = np.zeros(self.starts[-1] + 1, bool)
        mask[self.starts[np.append(has_leading_space[self.ids.values], True)]] = True
        return mask

    def windows(self, anchors: np.ndarray) -> RaggedArray:
        """Split the token ids into windows between consecutive anchors."""
        return RaggedArray(self.ids.values, np.flatnonzero(anchors[self.starts]))


def _deduplicate_windows(a: _Side, b: _Side) -> tuple[RaggedArray, _Side, _Side]:
    """Dictionary-encode the windows. Return each text's window ids and both sides of each distinct window."""
    anchors = a.spaces() & b.spaces()
    windows_a = a.windows(anchors)
    windows_b = b.windows(anchors)
    window_ids = factorize_rows(
        *(
            side.to_binary().dictionary_encode().indices.to_numpy()
            for side in (windows_a, windows_b)
        )
    )
    representatives = np.empty(window_ids.max(initial=-1) + 1, np.int64)
    representatives[window_ids] = np.arange(len(window_ids))
    window_ids_by_text = RaggedArray(
        window_ids, np.searchsorted(windows_a.offsets, a.ids.offsets)
    )
    return (
        window_ids_by_text,
        _Side.of(windows_a.take(representatives), a.token_bytes),
        _Side.of(windows_b.take(representatives), b.token_bytes),
    )


@dataclass(frozen=True)
class _TokenizerPair:
    a: Vocabulary
    b: SentencePieceEncoder
    # Lookup table of token ids as decimal strings, with one entry per id and trailing separator.
    numerals: RaggedArray
    link_type: np.dtype

    def _tokenized(self, texts: RaggedArray) -> list[_Side]:
        """Tokenize each text on both sides with a leading space. Texts that fail either round trip get no tokens."""
        is_non_empty = texts.lengths > 0
        offsets = texts.offsets + lengths_to_offsets(is_non_empty)
        prefixed_texts = RaggedArray(
            np.insert(texts.values, texts.offsets[:-1][is_non_empty], SPACE), offsets
        )
        sides = [
            (tokenizer.encode(prefixed_texts), tokenizer.token_bytes)
            for tokenizer in (self.a, self.b)
        ]
        decoded_sides = [
            _gather_entries(ids, token_bytes) for ids, token_bytes in sides
        ]
        rows = range(len(texts))
        is_lossless = np.array(
            [
                all(
                    np.array_equal(decoded[row], prefixed_texts[row])
                    for decoded in decoded_sides
                )
                for row in rows
            ]
        )
        return [
            _Side.of(
                RaggedArray(
                    ids.values[is_lossless.repeat(ids.lengths)],
                    lengths_to_offsets(ids.lengths * is_lossless),
                ),
                token_bytes,
            )
            for ids, token_bytes in sides
        ]

    def _links(self, a: _Side, b: _Side) -> RaggedArray:
        """Return each window's links. A span between consecutive token boundaries lies in exactly one token per side."""
        ends_a, ends_b = a.ends(), b.ends()
        boundaries = np.flatnonzero(ends_a | ends_b)
        indices_a = lengths_to_offsets(ends_a[boundaries])[:-1]
        indices_b = lengths_to_offsets(ends_b[boundaries])[:-1]
        pairs = (
            a.ids.values[indices_a].astype(np.int64) * len(self.b.token_bytes)
            + b.ids.values[indices_b]
        )
        return RaggedArray(
            pairs.astype(self.link_type), np.searchsorted(indices_a, a.ids.offsets)
        )

    def _groups(self, a: _Side, b: _Side) -> tuple[np.ndarray, RaggedArray]:
        """Return each window's group count and its serialized groups, each terminated by a semicolon."""
        is_group_end_a = b.ends()[a.starts[1:]]
        is_group_end_b = a.ends()[b.starts[1:]]
        # Serialize the ids in group order, with A before B within each group.
        group_ids = np.concatenate(
            [
                lengths_to_offsets(is_group_end_a)[:-1],
                lengths_to_offsets(is_group_end_b)[:-1],
            ]
        )
        ids = np.concatenate([a.ids.values, b.ids.values])
        separators = np.concatenate([is_group_end_a, 2 * is_group_end_b])
        lookup_indices = (ids * len(_SEPARATORS) + separators)[
            np.argsort(group_ids, stable=True)
        ]
        return a.ids.count(is_group_end_a), _gather_entries(
            RaggedArray(lookup_indices, a.ids.offsets + b.ids.offsets), self.numerals
        )

    def align(self, texts: RaggedArray) -> pa.Array:
        a, b = self._tokenized(texts)
        window_ids, *distinct_sides = _deduplicate_windows(a, b)
        n_groups, serialized_groups = self._groups(*distinct_sides)
        links = _gather_entries(window_ids, self._links(*distinct_sides))
        groups = _gather_entries(window_ids, serialized_groups)
        return make_struct_array(
            n_a=a.ids.lengths,
            n_b=b.ids.lengths,
            n_groups=window_ids.total(n_groups[window_ids.values]),
            n_links=links.lengths,
            groups=pa.array(
                [groups[row][:-1].tobytes() for row in range(len(groups))], pa.string()
            ),
            links=links.to_binary(),
        )


@dataclass(frozen=True)
class _BroadcastPairCounts:
    """The subset of ``pair_counts`` that is broadcast to every task, sorted by pair."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    def totals(self, links: RaggedArray) -> pa.StructArray:
        """Return per-row totals over the links found in the broadcast table, along with the remaining rare links."""
        encoded = pa.array(links.values).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy().astype(np.int64)
        indices = encoded.indices.to_numpy()
        counts = lookup_sorted(self.pairs, self.counts, distinct_pairs, 0)[indices]
        is_rare = counts == 0
        return make_struct_array(
            n_best=links.total(
                lookup_sorted(self.pairs, self.is_best, distinct_pairs, False)[indices]
            ),
            count_sum=links.total(counts),
            rare=RaggedArray(
                links.values[is_rare].astype(np.int64),
                lengths_to_offsets(links.count(is_rare)),
            ).to_lists(),
        )


class Aligner:
    """Aligns the byte-level BPE in ``bpe_path`` with the SentencePiece model in ``sentencepiece_path``. No text is shuffled."""

    def __init__(self, spark: SparkSession, bpe_path: str, sentencepiece_path: str):
        a = replace(Vocabulary.load(bpe_path), special_ids={})
        b = SentencePieceEncoder.load(sentencepiece_path)
        self._n_pieces = len(b.token_bytes)
        vocab_sizes = (len(a.token_bytes), len(b.token_bytes))
        self._link_type = np.dtype(
            "<u4" if vocab_sizes[0] * vocab_sizes[1] <= 1 << 32 else "<u8"
        )
        id_strings = RaggedArray.of_bytes(
            [
                f"{token_id}{separator}".encode()
                for token_id in range(max(vocab_sizes))
                for separator in _SEPARATORS
            ]
        )
        self._pair = broadcast(spark, _TokenizerPair(a, b, id_strings, self._link_type))

    def align(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` per row.

        ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. ``links`` packs ``a * vocabulary size of B + b`` for each link,
        in order, as little-endian unsigned integers of four bytes, or eight if four could overflow.

        Both tokenizers receive the text with one leading space, and special tokens are treated as plain text. A text
        that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens. Long
        texts are never truncated. Document ids may be null or duplicated, and other columns are ignored.
        """
        tokenizers_bc = self._pair
        align_udf = make_text_udf(
            lambda texts: tokenizers_bc.value.align(texts), _ALIGNMENT_SCHEMA
        )
        return docs.select("doc_id", align_udf("text").alias("aligned")).select(
            "doc_id", "aligned.*"
        )

    def pair_counts(self, aligned_df: DataFrame) -> DataFrame:
        """Count links per ``a_id`` and ``b_id``. ``is_best`` flags the pairs with the highest ``count`` for their ``b_id``.

        Pairs are pre-aggregated within each batch, and each ``b_id`` partition is bounded by the vocabulary size of A.
        """
        link_type = self._link_type

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, counts = (
                    pa.array(RaggedArray.of_binary(batch["links"], link_type).values)
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch({"pair": pairs.cast(pa.int64()), "n": counts})

        grouped_by_pair = (
            aligned_df.select("links")
            .mapInArrow(count_pairs, "pair bigint, n bigint")
            .groupBy("pair")
        )
        id_columns = aliased_columns(
            a_id=f"int(pair DIV {self._n_pieces})", b_id=f"int(pair % {self._n_pieces})"
        )
        counts_df = grouped_by_pair.agg(*aliased_columns(count="sum(n)")).select(
            *id_columns, "count"
        )
        return counts_df.selectExpr(
            "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
        )

    def link_totals(
        self,
        aligned_df: DataFrame,
        counts_df: DataFrame,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Replace each row's ``links`` with the aggregates ``n_best`` and ``count_sum``, using a ``pair_counts`` result.

        Pairs missing from ``counts_df`` contribute nothing. The most frequent pairs, which would be hot join keys, are
        broadcast; ``max_broadcast_pairs`` does not affect the result.
        """
        counts_df = stage(
            counts_df.selectExpr(
                f"a_id * {self._n_pieces}L + b_id AS pair", "count", "is_best"
            ),
            "pair-counts",
        )
        histogram = dict(
            counts_df.groupBy(*aliased_columns(bits="length(bin(count))"))
            .count()
            .collect()
        )
        over_limit_bits = [
            bits
            for bits in histogram
            if sum(n for other_bits, n in histogram.items() if other_bits >= bits)
            > max_broadcast_pairs
        ]
        is_frequent = f"count >= {1 << max(over_limit_bits, default=0)}"
        columns = counts_df.filter(is_frequent).toArrow().sort_by("pair").columns
        frequent_counts_bc = broadcast(
            aligned_df.sparkSession,
            _BroadcastPairCounts(*(column.to_numpy() for column in columns)),
        )
        link_type = self._link_type

        def aggregate_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = RaggedArray.of_binary(batch["links"], link_type)
                for start, stop in iter_chunk_ranges(links.offsets, _LINK_BATCH_SIZE):
                    totals = pa.RecordBatch.from_struct_array(
                        frequent_counts_bc.value.totals(links.slice(start, stop))
                    )
                    yield totals.append_column("row", batch["row"][start:stop])

        input_df = aligned_df.drop("n_best", "count_sum").selectExpr(
            "links", "struct(* EXCEPT (links)) AS row"
        )
        schema = f"n_best bigint, count_sum bigint, rare array<bigint>, {input_df.select('row').schema.toDDL()}"
        totals_df = input_df.mapInArrow(aggregate_links, schema)
        if over_limit_bits:
            totals_df = _add_rare_link_totals(
                totals_df, counts_df.filter(f"NOT {is_frequent}")
            )
        return totals_df.select("row.*", "n_best", "count_sum")


def _add_rare_link_totals(totals_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    indexed_df = stage(
        totals_df.selectExpr("*", "monotonically_increasing_id() AS place"),
        "link-totals",
    )
    rare_links_df = indexed_df.selectExpr("place", "explode(rare) AS pair").join(
        counts_df.hint("shuffle_hash"), "pair"
    )
    rare_totals_df = rare_links_df.groupBy("place").agg(
        *aliased_columns(more_best="count_if(is_best)", more_sum="sum(count)")
    )
    total_columns = aliased_columns(
        n_best="n_best + coalesce(more_best, 0)",
        count_sum="count_sum + coalesce(more_sum, 0)",
    )
    return indexed_df.join(rare_totals_df, "place", "left").select(
        "row", *total_columns
    )
