"""Exact Jaccard similarity self-join on word shingles, and clustering of near-duplicate documents.

1. Count shingle frequencies across the corpus. Prune documents with too many unique shingles to reach the threshold.
2. Deduplicate identical shingle sets, using the lowest document id as the representative.
3. Generate candidate pairs from sets that share a prefix signature (see ``signatures``) and verify them on the full sets.

A cluster of n near duplicates has O(n^2) edges, but n - 1 are enough to connect it. Clustering therefore first compares
the sets under each signature with only a few of them. A final pass compares all candidates still in different components.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import aliased_columns
from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    changes,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
    make_struct_array,
)
from tapehouse.llm.parcels import BLOCK_BYTES, DocumentBlocks, totals
from tapehouse.llm.signatures import (
    TOKEN_CLASSES,
    TokenClass,
    min_overlap,
    prefix_signatures,
)
from tapehouse.llm.staging import stage, store, unique_column_name
from tapehouse.llm.words import lower_ascii, split_words
from tapehouse.operators.components import connected_components
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.scratch import new_scratch_path, temporary_copies

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75

_SHINGLES_PER_BATCH = 1 << 18
_SHINGLES_PER_BAND = 1 << 21
_EDGES_PER_TASK = 1 << 20
_SETS_PER_SLICE = 512
_PARTNER_GROWTH_FACTOR = 16
_EDGE_SCHEMA = "doc_id bigint, partner bigint"


def _build_shingle_sets(
    docs: pa.Table, n: int
) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return a block's document ids, shingle sets and sorted 64-bit hashes. Sets hold sorted indices into the hashes."""
    has_id = docs["doc_id"].is_valid().to_numpy()
    docs = docs.filter(
        np.roll(changes(docs["doc_id"].fill_null(0).to_numpy(), has_id), -1) | ~has_id
    )
    words = split_words(lower_ascii(RaggedArray.of_binary(docs["text"])))
    word_hashes = words.hashes()[words.ids.values]
    lengths = words.ids.lengths
    n_windows = np.where(lengths < n, lengths > 0, lengths - n + 1)
    starts = concat_ranges(words.ids.offsets[:-1], n_windows)
    rows = np.repeat(np.arange(len(lengths)), n_windows)
    hashes = word_hashes[starts]
    n_words = lengths[rows]
    for offset in range(1, n):
        hashes = np.where(
            offset < n_words,
            hashes * HASH_MULTIPLIER + word_hashes.take(starts + offset, mode="clip"),
            hashes,
        )
    distinct_hashes, shingle_ids = np.unique(mix64(hashes), return_inverse=True)
    row_shingle_pairs = np.sort(rows << 32 | shingle_ids)
    row_shingle_pairs = row_shingle_pairs[changes(row_shingle_pairs)]
    return (
        docs["doc_id"],
        RaggedArray.grouped(
            row_shingle_pairs >> 32, row_shingle_pairs & 0xFFFFFFFF, len(lengths)
        ),
        distinct_hashes,
    )


def _count_shingles(docs: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    _, sets, distinct_hashes = _build_shingle_sets(docs, n)
    return distinct_hashes, np.bincount(sets.values)


def _build_shared_shingle_sets(
    block: int, docs: pa.Table, counts: pa.Table, n: int, percent: int
) -> pa.Table:
    doc_ids, sets, distinct_hashes = _build_shingle_sets(docs, n)
    hashes = RaggedArray(distinct_hashes[sets.values], sets.offsets)
    frequency = totals(counts)[sets.values]
    can_match = sets.count(frequency > 1) >= min_overlap(sets.lengths, percent).clip(1)
    can_match &= doc_ids.is_valid().to_numpy()
    shared_mask = (frequency > 1) & np.repeat(can_match, sets.lengths)
    offsets = lengths_to_offsets(sets.count(shared_mask))
    digests = [
        blake2b(hashes[row], digest_size=16).digest() if is_eligible else None
        for row, is_eligible in enumerate(can_match)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "shared": RaggedArray(hashes.values[shared_mask], offsets).to_binary(),
            "counts": RaggedArray(frequency[shared_mask], offsets).to_binary(),
        }
    )


def _compute_representative_signatures(
    sets: DataFrame, percent: int, classes: Sequence[TokenClass]
) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_ranges(
                RaggedArray.of_binary(batch["shared"], "<u8").offsets,
                _SHINGLES_PER_BATCH,
            ):
                rows = batch[start:stop]
                shared = RaggedArray.of_binary(rows["shared"], "<u8")
                counts = RaggedArray.of_binary(rows["counts"], "<u4")
                signatures, max_partner_sizes = prefix_signatures(
                    shared, counts.values, rows["size"].to_numpy(), percent, classes
                )
                entries = signatures.to_lists(
                    make_struct_array(
                        signature=signatures.values.view(np.int64),
                        largest_partner=max_partner_sizes,
                    )
                )
                yield rows.drop_columns("counts").append_column("entries", entries)

    representative_aggs = aliased_columns(
        doc_id="min(doc_id)",
        size="first(size)",
        shared="first(shared)",
        counts="first(counts)",
    )
    return (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*representative_aggs)
        .mapInArrow(
            add_signatures,
            "digest binary, doc_id bigint, size bigint, shared binary, "
            "entries array<struct<signature: bigint, largest_partner: bigint>>",
        )
    )


def _spanning_edges(links: pa.Table) -> pa.Table:
    """Reduce the edges to a spanning forest that connects each document to the lowest id in its component."""
    nodes, node_indices = np.unique(
        np.append(links["doc_id"], links["partner"]), return_inverse=True
    )
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"doc_id": nodes[has_parent], "partner": nodes[roots[has_parent]]})


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id").combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    sets = RaggedArray.of_binary(tile["shared"], "<u8")
    partner_lists = tile["partners"].chunk(0)
    left_rows = partner_lists.value_parent_indices().to_numpy()
    right_rows = np.searchsorted(doc_ids, partner_lists.flatten().to_numpy())
    candidates = RaggedArray.grouped(left_rows, right_rows, len(sets))
    overlaps = []
    for row in np.flatnonzero(candidates.lengths):
        left_set = sets[row].copy()
        right_sets = sets.take(candidates[row])
        overlaps.append(
            right_sets.count(
                left_set.take(np.searchsorted(left_set, right_sets.values), mode="clip")
                == right_sets.values
            )
        )
    intersection = np.concatenate(overlaps)
    union = sizes[left_rows] + sizes[right_rows] - intersection
    pairs = pa.table(
        {
            "doc_id": doc_ids[left_rows],
            "partner": doc_ids[right_rows],
            "similarity": intersection / union,
        }
    )
    return pairs.filter(100 * intersection >= percent * union)


def _total_shingles(sets: DataFrame) -> int:
    return sets.selectExpr("coalesce(sum(size), 0)").first()[0]


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` into tables that never split a tile."""
    buffered_batches, buffered_tile = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (buffered_batches and tiles[-1] != buffered_tile):
            yield pa.Table.from_batches([*buffered_batches, batch[:last_tile_start]])
            buffered_batches = []
        buffered_batches = [*buffered_batches, batch[last_tile_start:]]
        buffered_tile = tiles[-1]
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _by_tile(
    pairs: DataFrame, sets: DataFrame, n_shingles: int, task: Callable, schema: str
) -> DataFrame:
    """Apply ``task`` to tiles of shingle sets, each set listing its ``partners`` from ``pairs`` (``doc_id, partner``).

    Sets are hash-partitioned into bands, and a tile holds the candidate pairs between two bands. It contains each set
    once, regardless of how many pairs reference it, and at most two bands of sets. Tiles get sparser as the corpus
    grows, so each call receives as many complete tiles as fit in a record batch.
    """
    n_cores = sets.sparkSession.sparkContext.defaultParallelism
    n_bands = max(n_shingles // _SHINGLES_PER_BAND, math.isqrt(n_cores)) + 1
    tile_expr = f"pmod(xxhash64(doc_id), {n_bands}) * {n_bands} + pmod(xxhash64(partner), {n_bands}) AS tile"
    endpoints = pairs.distinct().selectExpr(
        tile_expr, "stack(2, doc_id, partner, partner, NULL) AS (member, other)"
    )
    members = endpoints.groupBy("tile", *aliased_columns(doc_id="member")).agg(
        *aliased_columns(partners="collect_list(other)")
    )
    members_with_sets = lookup_join(
        members, sets.select("doc_id", "size", "shared"), ["doc_id"], "inner"
    )

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for tiles in _iter_complete_tiles(batches)
            for batch in task(tiles).to_batches()
        )

    return (
        members_with_sets.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_tiles, schema)
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` in the graph to its root (``partner``), the lowest id in its component."""
    links = stage(links, "links")
    n_tasks = max(math.ceil(links.count() / _EDGES_PER_TASK), 1)
    edges_by_task = links.groupBy(
        F.pmod(F.xxhash64("doc_id", "partner"), F.lit(n_tasks)).alias("task")
    )
    spanning_edges = edges_by_task.applyInArrow(_spanning_edges, _EDGE_SCHEMA)
    return connected_components(stage(spanning_edges, "forest")).toDF(
        "doc_id", "partner"
    )


def _pairs_with_leaders(sets: DataFrame) -> DataFrame:
    """Pair each set with the leader of each of its signatures, which is the set with the fewest unique shingles."""
    entries = sets.selectExpr(
        "doc_id", "size", "size - length(shared) DIV 8 AS n_own", "inline(entries)"
    )
    leader_aggs = aliased_columns(
        leader="min(struct(n_own, doc_id, size, largest_partner))", n_sets="count(*)"
    )
    leaders = entries.groupBy("signature").agg(*leader_aggs).filter("n_sets > 1")
    return (
        lookup_join(entries, leaders, ["signature"], "inner")
        .filter(
            "doc_id != leader.doc_id AND size <= leader.largest_partner AND leader.size <= largest_partner"
        )
        .selectExpr("leader.doc_id", "doc_id AS partner")
    )


def _find_unresolved_signatures(entries: DataFrame) -> DataFrame:
    """Return the signatures whose sets span multiple components, with ``major`` as the component holding the most.

    ``n_seeking`` counts the sets outside ``major`` whose size filter for this signature accepts a partner of equal
    size. It is used to estimate the number of candidate pairs.
    """
    component_aggs = aliased_columns(
        n="count(*)", seeking="count_if(largest_partner >= size)", smallest="min(size)"
    )
    signature_aggs = aliased_columns(
        major="max_by(component, n)",
        n_sets="sum(n)",
        n_seeking="sum(seeking) - max_by(seeking, n)",
        smallest="min(smallest)",
        n_components="count(*)",
    )
    component_stats = entries.groupBy("signature", "component").agg(*component_aggs)
    return (
        component_stats.groupBy("signature")
        .agg(*signature_aggs)
        .filter("n_components > 1")
    )


def _pairs_across_components(
    entries: DataFrame, unresolved_signatures: DataFrame, n_partners: int | None = None
) -> DataFrame:
    """Return cross-component candidate pairs, optionally sampled to about ``n_partners`` per set and signature.

    The join key is salted with ``slice`` to avoid skew from signatures shared by many sets.
    """
    members = lookup_join(
        entries, unresolved_signatures, ["signature"], "inner"
    ).filter("largest_partner >= smallest")
    partner_pool = members
    n_slices_expr = f"n_sets DIV {_SETS_PER_SLICE} + 1"
    if n_partners is not None:
        partner_pool = members.filter(
            f"(xxhash64(doc_id, {n_partners}) / pow(2, 64) + 0.5) * n_sets <= {n_partners}"
        )
        n_slices_expr = f"least(n_sets, {n_partners}) DIV {_SETS_PER_SLICE} + 1"
    minor_members = members.filter("component != major").selectExpr(
        "*", f"explode(sequence(0, {n_slices_expr} - 1)) AS slice"
    )
    salted_partners = partner_pool.selectExpr(
        "signature",
        f"pmod(xxhash64(doc_id), {n_slices_expr}) AS slice",
        "struct(doc_id, size, largest_partner, component) AS other",
    )
    return (
        minor_members.join(salted_partners.hint("merge"), ["signature", "slice"])
        .filter("other.component = major OR other.component < component")
        .filter("size <= other.largest_partner AND other.size <= largest_partner")
        .selectExpr(
            "least(doc_id, other.doc_id) AS doc_id",
            "greatest(doc_id, other.doc_id) AS partner",
        )
    )


def _cluster_sets(sets: DataFrame, percent: int) -> DataFrame:
    n_shingles = _total_shingles(sets)

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _by_tile(
            pairs,
            sets,
            n_shingles,
            lambda tile: _spanning_edges(_verify_tile(tile, percent)),
            _EDGE_SCHEMA,
        )

    components = _connected_components(find_edges(_pairs_with_leaders(sets)))
    n_partners = 1
    while n_partners is not None:
        labelled_sets = sets.join(components, "doc_id", "left")
        entries = labelled_sets.selectExpr(
            "doc_id",
            "size",
            "coalesce(partner, doc_id) AS component",
            "inline(entries)",
        )
        unresolved_signatures = stage(
            _find_unresolved_signatures(entries), "unsettled-signatures"
        )
        n_partners *= _PARTNER_GROWTH_FACTOR
        pair_estimates = unresolved_signatures.selectExpr(
            "sum(double(n_seeking) * n_sets)",
            f"sum(n_seeking * least(n_sets, {n_partners}))",
        )
        n_all_pairs, n_sampled_pairs = pair_estimates.first()
        if n_all_pairs is None:
            break
        if n_all_pairs <= _PARTNER_GROWTH_FACTOR * n_sampled_pairs + n_shingles:
            n_partners = None
        components = _connected_components(
            find_edges(
                _pairs_across_components(entries, unresolved_signatures, n_partners)
            ).union(components)
        )
    return components


def _prepare_sets(
    docs: DataFrame,
    n: int,
    percent: int,
    classes: Sequence[TokenClass],
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return every document's shingle set, and one representative with signatures per distinct set that can match."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    blocks = DocumentBlocks.of(docs, block_bytes)
    counts = blocks.tally(partial(_count_shingles, n=n))
    schema = "doc_id bigint, size bigint, digest binary, shared binary, counts binary"
    sets = stage(
        blocks.visit(
            counts, partial(_build_shared_shingle_sets, n=n, percent=percent), schema
        ),
        "shingle-sets",
    )
    return sets, stage(
        _compute_representative_signatures(sets, percent, classes), "signed-sets"
    )


def _label_documents(sets: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Write ``doc_id, n_shingles`` and ``label_col`` per document. Pruned documents are labelled with their own id."""
    labelled_sets = lookup_join(
        sets.filter("digest IS NOT NULL"), labels, ["digest"], "inner"
    )
    singletons = sets.filter("digest IS NULL").withColumn(label_col, F.col("doc_id"))
    members = labelled_sets.unionByName(singletons).selectExpr(
        "doc_id", "size AS n_shingles", label_col
    )
    return store(members, new_scratch_path(sets.sparkSession, "members"))


@dataclass(frozen=True)
class SimilarPairs:
    """Result of a similarity join, with exact duplicates collapsed into equivalence classes.

    ``members`` has ``doc_id, n_shingles, class_id``, where ``class_id`` is the lowest id with the same shingle set.
    ``pairs`` has ``left_id < right_id`` and ``similarity`` for each pair of classes that meets the threshold.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    classes: Sequence[TokenClass] = TOKEN_CLASSES,
) -> SimilarPairs:
    """Return all matching pairs as defined in ``near_duplicate_groups``. Output can be quadratic in cluster size."""
    with temporary_copies():
        sets, representatives = _prepare_sets(docs, n, percent, classes, BLOCK_BYTES)
        entries = representatives.selectExpr(
            "doc_id", "size", "doc_id AS component", "inline(entries)"
        )
        candidates = _pairs_across_components(
            entries, stage(_find_unresolved_signatures(entries), "shared-signatures")
        )
        verified_pairs = _by_tile(
            candidates,
            representatives,
            _total_shingles(representatives),
            lambda tile: _verify_tile(tile, percent),
            f"{_EDGE_SCHEMA}, similarity double",
        )
        pairs = verified_pairs.toDF("left_id", "right_id", "similarity")
        members = _label_documents(
            sets, representatives.selectExpr("digest", "doc_id AS class_id"), "class_id"
        )
        return SimilarPairs(
            members, store(pairs, new_scratch_path(docs.sparkSession, "similar-pairs"))
        )


def near_duplicate_groups(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    classes: Sequence[TokenClass] = TOKEN_CLASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component) per document.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct word
    n-grams, or a single shingle of all its words if it has fewer than ``n``. Two documents match if their Jaccard
    similarity is at least ``percent``; shingles are compared by 64-bit hash. A text without words never matches.

    Rows with the same id are treated as one document, using the lexicographically greatest text. A row with a null id
    never matches and has a null ``component_id``. Texts are never truncated, and other columns are ignored. ``classes``
    and ``block_bytes`` do not affect the result.
    """
    with temporary_copies():
        sets, representatives = _prepare_sets(docs, n, percent, classes, block_bytes)
        clustered_sets = representatives.join(
            _cluster_sets(representatives, percent), "doc_id", "left"
        )
        component_labels = clustered_sets.selectExpr(
            "digest", "coalesce(partner, doc_id) AS component_id"
        )
        return _label_documents(sets, component_labels, "component_id")


def deduplicate_documents(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Keep one row for the lowest id in each near-duplicate cluster, plus all null-id rows, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, n, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    canonical_docs = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    deduplicated_docs = (
        canonical_docs.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated_docs)
