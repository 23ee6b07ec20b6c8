"""Perplexity-based quality filter: keep documents with low perplexity under a language model trained on trusted text.

Each document's n-grams are joined with the weights of a ``kneser_ney`` model of any size. The weights of the most
frequent words and higher-order n-grams are broadcast to avoid hot keys. The rest are joined shard by shard, after a
size-bounded Bloom filter has dropped most n-grams that are not in the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    assign_buckets,
    changes,
    lookup_sorted,
    lengths_to_offsets,
    iter_chunk_ranges,
    mix64,
)
from tapehouse.llm.kneser_ney import (
    END,
    INDEXED_BAND,
    FIXED_POINT_SCALE,
    WEIGHT_DTYPE,
    Model,
    in_portions,
    min_count_for_limit,
    train,
)
from tapehouse.llm.parcels import PACKET_SCHEMA, pack, receive, records, pack_by_hash
from tapehouse.llm.staging import (
    read_batches,
    broadcast,
    estimate_num_partitions,
    stage,
    store,
    total_text_bytes,
)
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.folders import HadoopPath
from tapehouse.sources.scratch import new_scratch_path, temporary_copies, new_temp_path

KEPT_QUANTILE = 0.9
MAX_BROADCAST_NGRAMS = 1 << 16
SHARD_NGRAMS = 1 << 20
# The Bloom filter uses two bytes per n-gram up to this limit. Beyond it, more false positives are sent to the shards.
BLOOM_FILTER_BYTES = 64 << 20

_TEXT_BYTES_PER_JOIN = 64 << 20
_JOIN_BATCH_BYTES = 2 << 20
# Thresholds are exact quantiles of the log-perplexity after quantizing it to this many steps per unit.
_STEPS = 1000
_STEPS_PER_BAND = 128
_NULL_ID = np.iinfo(np.int64).min
_REQUEST_DTYPE = np.dtype([("gram", "<i8"), ("doc_id", "<i8")])
_RESPONSE_DTYPE = np.dtype([("doc_id", "<i8"), ("weight", "<i8")])
_SUMS_SCHEMA = "doc_id bigint, weight bigint, n_tokens bigint, lang string"


@dataclass(frozen=True)
class _ShardRanges:
    """A model's shards, split into ``count`` contiguous ranges."""

    uri: str
    n_shards: int
    count: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard range id for each n-gram hash."""
        return assign_buckets(hashes, self.n_shards) * self.count // self.n_shards

    def entries(self, range_id: int) -> Iterator[np.ndarray]:
        """Yield the ``WEIGHT_DTYPE`` records of a shard range, file by file."""
        start, stop = (
            -(-boundary * self.n_shards // self.count)
            for boundary in (range_id, range_id + 1)
        )
        for shard in range(start, stop):
            yield from (
                receive(pa.table(batch), WEIGHT_DTYPE)[0]
                for batch in read_batches(f"{self.uri}/target={shard}")
            )


def _bloom_filter_bits(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram hash's word index within a Bloom filter slice, and the mask of its three bits in that word."""
    mixed = hashes * HASH_MULTIPLIER
    first, second, third = (
        np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        for shift in (14, 20, 26)
    )
    return assign_buckets(mixed, width), (first | second | third).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored at ``uri``, with one slice of ``width`` 64-bit words per shard range."""

    uri: str
    runs: _ShardRanges
    width: int

    def load(self) -> np.ndarray:
        """Load all slices into one flat array of 64-bit words."""
        slices = np.zeros((self.runs.count, self.width), np.int64)
        for batch in read_batches(self.uri):
            slices[batch["run"].to_numpy()] = RaggedArray.of_binary(
                batch["words"], np.int64
            ).values.reshape(-1, self.width)
        return slices.ravel()

    def may_hold(self, bitset: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that may be in the model."""
        hashes = mix64(ngrams)
        word_indices, masks = _bloom_filter_bits(hashes, self.width)
        return bitset[self.runs.of(hashes) * self.width + word_indices] & masks == masks


def bloom_filter(
    model: Model, n_ngrams: int, max_bytes: int = BLOOM_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter over all ``n_ngrams`` n-grams of a model. Tasks write disjoint slices."""
    n_words = max(min(2 * n_ngrams, max_bytes) // 8, 1)
    spark = model.shards.sparkSession
    shard_ranges = _ShardRanges(model.uri, model.n_shards, min(model.n_shards, n_words))
    width = n_words // shard_ranges.count
    path = new_temp_path(spark, "bloom-filter")

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            bitset = np.zeros(width, np.int64)
            for entries in shard_ranges.entries(range_id):
                np.bitwise_or.at(
                    bitset, *_bloom_filter_bits(mix64(entries["gram"]), width)
                )
            yield pa.record_batch({"run": [range_id], "words": [bitset.tobytes()]})

    store(
        spark.range(shard_ranges.count).mapInArrow(
            build_slices, "run bigint, words binary"
        ),
        path,
    )
    return BloomFilter(HadoopPath(spark, path).uri(), shard_ranges, width)


def _sorted_weights(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(entries["gram"])
    return entries["gram"][order], entries["weight"][order].astype(np.int64)


@dataclass(frozen=True)
class _BroadcastWeights:
    """The model weights that are broadcast to every task."""

    word_weights: np.ndarray
    grams: np.ndarray
    weights: np.ndarray

    def split(
        self, ngrams: RaggedArray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sum of broadcast weights, and the indices of the n-grams that need a shard lookup."""
        candidate_indices = np.flatnonzero(candidate_mask)
        candidate_weights = lookup_sorted(
            self.grams, self.weights, ngrams.values[candidate_indices], _NULL_ID
        )
        weights = np.zeros(len(ngrams.values), np.int64)
        weights[candidate_indices] = np.where(
            candidate_weights == _NULL_ID, 0, candidate_weights
        )
        return ngrams.total(weights), candidate_indices[candidate_weights == _NULL_ID]


def _build_broadcast_weights(model: Model, min_band: int) -> _BroadcastWeights:
    ngrams, weights = _sorted_weights(
        receive(model.shards.filter(f"sender >= {min_band}").toArrow(), WEIGHT_DTYPE)[0]
    )
    word_ids = np.arange(len(model.lexicon.value.ids) + END + 1)
    is_hashed = (ngrams < 0) | (ngrams >= len(word_ids))
    return _BroadcastWeights(
        lookup_sorted(ngrams, weights, word_ids, 0),
        ngrams[is_hashed],
        weights[is_hashed],
    )


def _build_lookup_requests(
    docs: DataFrame,
    model: Model,
    broadcast_weights: Broadcast,
    bloom: BloomFilter,
    shard_ranges: _ShardRanges,
    n_salts: int,
) -> DataFrame:
    """Build packets of n-gram lookup requests, plus a row with a null payload holding each document's partial sum.

    The requests for each shard range are salted across ``n_salts`` targets.
    """
    lexicon = model.lexicon
    token_weight = model.token_weight

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = bloom.load()
        for rows, texts in in_portions(batches):
            unigrams, *higher_order = lexicon.value.grams(texts)
            doc_ids = rows["doc_id"].fill_null(_NULL_ID).to_numpy()
            n_tokens = unigrams.lengths - 1
            weights = (
                unigrams.total(
                    broadcast_weights.value.word_weights[unigrams.values.clip(min=0)]
                )
                + n_tokens * token_weight
            )
            is_rare, packets = unigrams.values < 0, []
            for ngrams in (
                RaggedArray(
                    unigrams.values[is_rare],
                    lengths_to_offsets(unigrams.count(is_rare)),
                ),
                *higher_order,
            ):
                local_sums, lookup_indices = broadcast_weights.value.split(
                    ngrams, bloom.may_hold(bitset, ngrams.values)
                )
                weights += local_sums
                requests = records(
                    _REQUEST_DTYPE,
                    gram=ngrams.values[lookup_indices],
                    doc_id=doc_ids[ngrams.rows_at(lookup_indices)],
                )
                salts = assign_buckets(mix64(requests["doc_id"]), n_salts)
                packets.append(
                    pack(
                        requests,
                        shard_ranges.of(mix64(requests["gram"])) * n_salts + salts,
                    )
                )
            targets = assign_buckets(
                mix64(doc_ids), shard_ranges.count * n_salts
            ).astype(np.int32)
            partial_sums = {
                "target": targets,
                "doc_id": doc_ids,
                "weight": weights,
                "n_tokens": n_tokens,
                "lang": rows["lang"],
            }
            yield from pa.concat_tables(
                [*packets, pa.table(partial_sums)], promote_options="default"
            ).to_batches()

    return docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "lang", "text"
    ).mapInArrow(build_requests, f"{PACKET_SCHEMA}, {_SUMS_SCHEMA}")


def _serve_lookup_requests(
    received: pa.Table, shard_ranges: _ShardRanges, n_salts: int
) -> pa.Table:
    """Look up the requested n-grams in one shard range and sum their weights per document.

    Each response is routed to the same target as the document's partial-sum row. Those rows pass through unchanged.
    """
    entries = shard_ranges.entries(received["target"][0].as_py() // n_salts)
    ngrams, weights = _sorted_weights(
        np.concatenate([np.empty(0, WEIGHT_DTYPE), *entries])
    )
    packets = received.filter(received["payload"].is_valid()).combine_chunks()
    partial_sums = [
        pa.table({"doc_id": np.empty(0, np.int64), "weight": np.empty(0, np.int64)})
    ]
    for start, stop in iter_chunk_ranges(
        RaggedArray.of_binary(packets["payload"]).offsets, _JOIN_BATCH_BYTES
    ):
        requests = receive(packets[start:stop], _REQUEST_DTYPE)[0]
        doc_starts = np.flatnonzero(changes(requests["doc_id"]))
        doc_weights = np.add.reduceat(
            lookup_sorted(ngrams, weights, requests["gram"], 0), doc_starts
        )
        partial_sums.append(
            pa.table({"doc_id": requests["doc_id"][doc_starts], "weight": doc_weights})
        )
    totals = (
        pa.concat_tables(partial_sums)
        .group_by("doc_id", use_threads=False)
        .aggregate([("weight", "sum")])
    )
    responses = records(
        _RESPONSE_DTYPE, doc_id=totals["doc_id"], weight=totals["weight_sum"]
    )
    response_packets = pack_by_hash(
        responses, mix64(responses["doc_id"]), shard_ranges.count * n_salts
    )
    return pa.concat_tables(
        [received.filter(received["payload"].is_null()), response_packets],
        promote_options="default",
    )


def _sum_document_weights(received: pa.Table) -> pa.Table:
    responses = receive(
        received.filter(received["payload"].is_valid()), _RESPONSE_DTYPE
    )[0]
    partial_sums = [
        received.filter(received["payload"].is_null()),
        pa.table({name: responses[name] for name in _RESPONSE_DTYPE.names}),
    ]
    by_doc = pa.concat_tables(partial_sums, promote_options="default").group_by(
        "doc_id", use_threads=False
    )
    totals = by_doc.aggregate([("weight", "sum"), ("n_tokens", "sum"), ("lang", "min")])
    return totals.rename_columns(["doc_id", "weight", "n_tokens", "lang"])


def perplexities(
    docs: DataFrame,
    model: Model,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    shard_ngrams: int = SHARD_NGRAMS,
    bloom_filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` (words plus the end token) and ``perplexity`` for each document.

    A null or empty text is scored on the end token alone, and long texts are not truncated. Rows with the same id, or
    with a null id, are scored together as one document with their minimum ``lang``. Other columns are ignored, and the
    last three arguments do not affect the result.
    """
    histogram = (
        model.shards.filter(f"sender != {INDEXED_BAND}")
        .groupBy("sender")
        .sum("size")
        .collect()
    )
    n_ngrams = sum(size for _, size in histogram)
    broadcast_weights = broadcast(
        docs.sparkSession,
        _build_broadcast_weights(
            model, min_count_for_limit(histogram, max_broadcast_ngrams)
        ),
    )
    shard_ranges = _ShardRanges(
        model.uri, model.n_shards, min(n_ngrams // shard_ngrams + 1, model.n_shards)
    )
    n_salts = math.ceil(
        estimate_num_partitions(docs, total_text_bytes(docs), _TEXT_BYTES_PER_JOIN)
        / shard_ranges.count
    )

    requests = _build_lookup_requests(
        docs,
        model,
        broadcast_weights,
        bloom_filter(model, n_ngrams, bloom_filter_bytes),
        shard_ranges,
        n_salts,
    )
    responses = requests.groupBy("target").applyInArrow(
        lambda group: _serve_lookup_requests(group, shard_ranges, n_salts),
        f"{PACKET_SCHEMA}, {_SUMS_SCHEMA}",
    )
    totals = responses.groupBy("target").applyInArrow(
        _sum_document_weights, _SUMS_SCHEMA
    )
    return totals.selectExpr(
        f"nullif(doc_id, {_NULL_ID}) AS doc_id",
        "lang",
        "n_tokens",
        f"exp(-weight / {FIXED_POINT_SCALE} / n_tokens) AS perplexity",
    )


def held_out_perplexities(docs: DataFrame, trusted_docs: DataFrame) -> DataFrame:
    """Compute ``perplexities`` with two-fold cross-validation, for a corpus that contains the training texts.

    Both inputs are split into two folds by text hash, and each fold is scored by a separate model trained on the other
    fold's ``trusted_docs``. This prevents leakage: neither a trusted document nor an exact duplicate of it is scored by
    a model trained on it. Rows that share an id are scored together within a fold.
    """
    fold_scores = []
    for fold in (0, 1):
        in_fold = f"pmod(xxhash64(coalesce(text, '')), 2) = {fold}"
        with temporary_copies():
            scores = perplexities(
                docs.filter(in_fold), train(trusted_docs.filter(f"NOT {in_fold}"))
            )
            fold_scores.append(
                store(scores, new_scratch_path(docs.sparkSession, "perplexities"))
            )
    return DataFrame.union(*fold_scores)


def _cumulative_distribution(quantized: DataFrame) -> DataFrame:
    """Return, per ``lang`` and ``step``, the ``share`` of the language's documents at or below that step.

    Steps are pre-aggregated into bands, so the task that handles a whole language sees only one row per band.
    """
    histogram = (
        quantized.groupBy("lang", "step")
        .count()
        .selectExpr("*", f"floor(step / {_STEPS_PER_BAND}) AS band")
    )
    bands = histogram.groupBy("lang", "band").agg(*aliased_columns(n="sum(count)"))
    window_sums = aliased_columns(
        below="sum(n) OVER (PARTITION BY lang ORDER BY band) - n",
        total="sum(n) OVER (PARTITION BY lang)",
    )
    share_expr = "(below + sum(count) OVER (PARTITION BY lang, band ORDER BY step)) / total AS share"
    return lookup_join(
        histogram, bands.select("lang", "band", *window_sums), ["lang", "band"]
    ).selectExpr("lang", "step", share_expr)


def classify(scores: DataFrame, kept_quantile: float = KEPT_QUANTILE) -> DataFrame:
    """Add the per-language ``threshold``, a ``kept`` flag and a ``bucket`` to the output of ``perplexities``.

    The threshold is the ``kept_quantile`` over all documents of the language, with null treated as its own language.
    Documents at or below it are kept, so ties are never split. The buckets ``head``, ``middle`` and ``tail`` are the
    tertiles. Existing columns with the three output names are replaced, and all others pass through.
    """
    base_df = scores.drop("threshold", "kept", "bucket")
    quantized = stage(
        base_df.selectExpr(
            "struct(*) AS row", "lang", f"ceil(ln(perplexity) * {_STEPS}) AS step"
        ),
        "steps",
    )
    quantiles = {"head": 1 / 3, "middle": 2 / 3, "limit": kept_quantile}
    cutoff_columns = aliased_columns(
        **{
            name: f"min(step) FILTER (WHERE share >= {quantile}d)"
            for name, quantile in quantiles.items()
        }
    )
    with_cutoffs = lookup_join(
        quantized,
        _cumulative_distribution(quantized).groupBy("lang").agg(*cutoff_columns),
        ["lang"],
    )
    return with_cutoffs.select(
        "row.*",
        *aliased_columns(
            threshold=f"exp(limit / {_STEPS})",
            kept="step <= limit",
            bucket="CASE WHEN step <= head THEN 'head' WHEN step <= middle THEN 'middle' ELSE 'tail' END",
        ),
    )
