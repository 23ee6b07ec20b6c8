"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    p(w | context) = (count - discount(count)) / total + backoff(context) * p(w | context without its first word)

Lower orders use continuation counts: the number of distinct words that precede an n-gram. Each order has three
discounts, for counts of 1, 2 and 3+. No n-grams are pruned unless the caller sets ``min_count``, in which case the
probability mass of less frequent n-grams goes to the backoff.

Factored over the orders, a text's log-probability is a sum of one *weight* per n-gram it contains: the n-gram's log gain
over backing off, plus its own log backoff as the context of the next word. The model is this table of weights, so
scoring is a join between it and the n-gram counts. Its unigram rows form the vocabulary, which is unbounded in size.
Training writes the weights to the same shards that scoring joins on, so they are never shuffled or exploded into rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tapehouse.functions import aliased_columns
from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    assign_buckets,
    changes,
    lookup_sorted,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
)
from tapehouse.llm.parcels import PACKET_SCHEMA, pack, receive, records, stable_order
from tapehouse.llm.staging import broadcast, estimate_num_partitions, stage, store
from tapehouse.llm.words import CHUNK_BYTES, Words, lower_ascii, split_words
from tapehouse.sources.folders import HadoopPath
from tapehouse.sources.scratch import temporary_copies, new_temp_path

ORDER = 3
# Up to this many of the most frequent words get compact integer IDs to reduce shuffle size. Does not affect scores.
MAX_INDEXED_WORDS = 250_000
MIN_COUNT = 1
# Weights are natural logs stored as fixed-point integers, so their sums do not depend on summation order.
FIXED_POINT_SCALE = 1_000_000

START, END = 1, 2
_HASHED_KEY_FLAG = np.iinfo(np.int64).min
_NGRAMS_PER_SHARD = 1 << 19
# Discounts are quantized to multiples of this step so that their sums are also exact.
_QUANTIZATION_STEP = 2.0**-24
# Per n-gram: raw frequency (seen) and Kneser-Ney count (count). Over the n-grams that have it as their context: the
# sum of their counts (total) and the mass discounted for the backoff, in quantization steps (spare).
_STAT_FIELDS = ("seen", "count", "total", "spare")
_COUNT_FIELDS = ("count",)
# What an n-gram needs from the next lower order: its suffix probability and its context statistics.
_LOWER_ORDER_DTYPE = np.dtype([("p", "<f4"), ("total", "<i8"), ("spare", "<i8")])
WEIGHT_DTYPE = np.dtype([("gram", "<i8"), ("weight", "<i4"), ("seen", "<u4")])
# In weight packets, ``sender`` holds the band: the bit length of the n-grams' frequency, or this value for indexed words.
INDEXED_BAND = 99
_SHARD_SCHEMA = f"{PACKET_SCHEMA}, n int, size bigint"


def _tokenize(texts: RaggedArray) -> Words:
    return split_words(lower_ascii(texts))


@dataclass(frozen=True)
class Lexicon:
    """Maps words and n-grams to 64-bit keys. The most frequent words have IDs, looked up by their sorted hashes.

    An n-gram of indexed words is keyed by their IDs, bit-packed into one integer. Any other word, and any n-gram
    containing one, is keyed by a 64-bit hash with the sign bit set.
    """

    hashes: np.ndarray
    ids: np.ndarray
    order: int

    @property
    def bits(self) -> int:
        """The number of bits per word ID in a packed n-gram key."""
        return 63 // self.order

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return the key of each n-gram, given one row of word keys per n-gram."""
        keys = words[:, 0]
        for word in words.T[1:]:
            hashed_idx = np.flatnonzero(keys | word < 0)
            hashes = mix64(
                mix64(keys[hashed_idx]) * HASH_MULTIPLIER
                + word[hashed_idx].view(np.uint64)
            )
            keys = keys << self.bits | word
            keys[hashed_idx] = hashes.view(np.int64) | _HASHED_KEY_FLAG
        return keys

    def windows(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's highest-order n-grams (see ``grams``) as rows of word keys."""
        words = _tokenize(texts)
        lengths = words.ids.lengths
        hashes = words.hashes()
        padded_offsets = lengths_to_offsets(lengths + self.order + 1)
        tokens = np.full(padded_offsets[-1], START, np.int64)
        ids = lookup_sorted(self.hashes, self.ids, hashes, 0)
        keys = np.where(ids > 0, ids, hashes.view(np.int64) | _HASHED_KEY_FLAG)
        tokens[concat_ranges(padded_offsets[:-1] + self.order, lengths)] = keys[
            words.ids.values
        ]
        tokens[padded_offsets[1:] - 1] = END
        window_starts = concat_ranges(padded_offsets[:-1], lengths + 2)
        return RaggedArray(
            np.stack(
                [tokens[window_starts + offset] for offset in range(self.order)]
            ).T,
            lengths_to_offsets(lengths + 2),
        )

    def grams(self, texts: RaggedArray) -> list[RaggedArray]:
        """Return, for each order from 1, the keys of the n-grams ending at each text's ``START``, words and ``END``."""
        windows = self.windows(texts)
        return [
            RaggedArray(self.keys(windows.values[:, -n:]), windows.offsets)
            for n in range(1, self.order + 1)
        ]


@dataclass(frozen=True)
class Model:
    """A trained model. ``shards`` holds packets of ``WEIGHT_DTYPE`` records, each with its order ``n`` and ``size``.

    N-grams are hash-partitioned into ``n_shards`` targets. Each target has its own partition directory under ``uri``,
    which tasks read through PyArrow. Every word of a text, and its end token, also adds ``token_weight`` to the score.
    """

    lexicon: Broadcast
    shards: DataFrame
    uri: str
    n_shards: int
    token_weight: int

    @property
    def weights(self) -> DataFrame:
        """The model as rows of ``n, gram, weight, seen``, for inspection."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packet in (
                pa.table(batch[i : i + 1])
                for batch in batches
                for i in range(len(batch))
            ):
                entries = receive(packet, WEIGHT_DTYPE)[0]
                orders = packet["n"].to_numpy().repeat(len(entries))
                yield pa.record_batch(
                    {
                        "n": orders,
                        **{name: entries[name] for name in WEIGHT_DTYPE.names},
                    }
                ).cast(output_schema)

        output_schema = pa.schema(
            {"n": pa.int32(), **dict.fromkeys(WEIGHT_DTYPE.names, pa.int64())}
        )
        return self.shards.mapInArrow(
            unpack, "n int, gram bigint, weight bigint, seen bigint"
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet tables in a new directory. ``settings`` is written last, as the commit marker."""
        spark = self.weights.sparkSession
        lexicon = self.lexicon.value
        store(self.shards, f"{path}/shards", ["target"])
        lexicon_table = pa.table(
            {"hash": lexicon.hashes.view(np.int64), "id": lexicon.ids}
        )
        store(spark.createDataFrame(lexicon_table), f"{path}/lexicon")
        settings = {
            "order": lexicon.order,
            "n_shards": self.n_shards,
            "token_weight": self.token_weight,
        }
        store(
            spark.createDataFrame(pa.Table.from_pylist([settings])), f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Only the lexicon, whose size is capped by ``train``, is collected to the driver."""
        settings = spark.read.parquet(f"{path}/settings").first()
        if "n_shards" not in settings:
            raise ValueError(
                "This model was saved in an older layout, and has to be trained again."
            )
        lexicon_df = spark.read.parquet(f"{path}/lexicon")
        hashes, ids = (
            column.to_numpy()
            for column in lexicon_df.select("hash", "id").toArrow().columns
        )
        sort_idx = np.argsort(hashes.view(np.uint64))
        lexicon = Lexicon(
            hashes.view(np.uint64)[sort_idx], ids[sort_idx], settings.order
        )
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        uri = HadoopPath(spark, f"{path}/shards").uri()
        return cls(
            broadcast(spark, lexicon),
            shards_df,
            uri,
            settings.n_shards,
            settings.token_weight,
        )


def in_portions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Split batches into chunks of bounded text size, yielding each chunk's rows and texts."""
    for batch in batches:
        texts = RaggedArray.of_binary(batch["text"])
        for start, stop in iter_chunk_ranges(texts.offsets, CHUNK_BYTES):
            yield batch[start:stop], texts.slice(start, stop)


def min_count_for_limit(histogram: list[tuple[int, int]], limit: int) -> int:
    """Return the lowest count threshold that keeps at most ``limit`` items, given ``(count, n_items)`` pairs."""
    n_kept = 0
    for count, n_items in sorted(histogram, reverse=True):
        n_kept += n_items
        if n_kept > limit:
            return count + 1
    return 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in in_portions(batches):
        words = _tokenize(texts)
        yield pa.record_batch(
            {
                "word": words.hashes().view(np.int64),
                "seen": np.bincount(words.ids.values),
            }
        )


def _record_dtype(n: int, stat_fields: Sequence[str]) -> np.dtype:
    return np.dtype([("words", "<i8", (n,)), *((name, "<i8") for name in stat_fields)])


class _DistinctNgrams:
    """Deduplicates n-grams given as rows of word keys. The distinct n-grams are sorted by ``keys``."""

    def __init__(self, lexicon: Lexicon, words: np.ndarray):
        keys = lexicon.keys(words)
        self._given, self._order = words, np.argsort(keys)
        sorted_keys = keys[self._order]
        self._is_first = changes(sorted_keys)
        self._firsts = np.flatnonzero(self._is_first)
        self.keys = sorted_keys[self._firsts]

    def words(self) -> np.ndarray:
        return self._given.take(self._order[self._firsts], axis=0)

    def places(self) -> np.ndarray:
        """Return the inverse index, which maps each input row to its distinct n-gram."""
        inverse_idx = np.empty(len(self._order), np.int64)
        inverse_idx[self._order] = np.cumsum(self._is_first) - 1
        return inverse_idx

    def sizes(self) -> np.ndarray:
        return np.diff(self._firsts, append=len(self._order))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self._order], self._firsts)

    def shards(self, n_shards: int) -> np.ndarray:
        return assign_buckets(mix64(self.keys), n_shards)

    def by_kind(self) -> np.ndarray:
        """Return a sort order that compresses well: by which of an n-gram's words are hashed, then by its row count."""
        sort_keys = (self.words() < 0).astype(np.uint8) @ (
            4 << np.arange(self._given.shape[1])
        ) + self.sizes().clip(max=3)
        return np.argsort(sort_keys.astype(np.uint8), stable=True)

    def counted(self, n_shards: int) -> pa.Table:
        """Pack the distinct n-grams and their row ``count`` into packets by target shard."""
        counts = records(
            _record_dtype(self._given.shape[1], _COUNT_FIELDS),
            words=self.words(),
            count=self.sizes(),
        )
        sort_idx = self.by_kind()
        return pack(counts.take(sort_idx), self.shards(n_shards)[sort_idx])


class _Shard:
    """The distinct n-grams (``grams``) of one order sent to one target, and their aggregated statistics (``sums``)."""

    def __init__(
        self,
        packets: pa.Table,
        lexicon: Lexicon,
        n: int,
        stat_fields: Sequence[str] = _COUNT_FIELDS,
    ):
        self.number = packets["target"][0].as_py()
        self.received, self.senders = receive(packets, _record_dtype(n, stat_fields))
        self.grams = _DistinctNgrams(lexicon, self.received["words"])
        sums = {name: self.grams.sums(self.received[name]) for name in stat_fields}
        # At the highest order, an n-gram's count equals its raw frequency and it is never a context.
        self.sums = (
            dict.fromkeys(_STAT_FIELDS, np.zeros_like(sums["count"]))
            | {"seen": sums["count"]}
            | sums
        )
        # Exclude n-grams made of start padding, which occur only as contexts.
        self.counted = np.flatnonzero(sums["count"])


def _longest(texts_df: DataFrame, lexicon: Broadcast, n_shards: int) -> GroupedData:
    """Count the highest-order n-grams and group them by shard.

    At every order, n-grams are pre-aggregated before the shuffle and partitioned by their own hash to avoid hot keys.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in in_portions(batches):
            words = lexicon.value.windows(chunk).values
            yield from _DistinctNgrams(
                lexicon.value, words[words[:, -1] != START]
            ).counted(n_shards).to_batches()

    return texts_df.mapInArrow(count_ngrams, PACKET_SCHEMA).groupBy("target")


def _counts_of_counts(
    top_order_shards: GroupedData, lexicon: Broadcast, n_shards: int
) -> tuple[np.ndarray, int]:
    """Return the number of n-grams with count ``k`` at ``[n, k]`` (5 means 5 or more), and the sum of unigram counts.

    Each shard's statistics are forwarded with its suffixes as null-payload rows, so the shard is decoded only once.
    """

    def aggregate_order(shards: GroupedData, n: int) -> DataFrame:
        def aggregate_shard(table: pa.Table) -> pa.Table:
            packets = table.filter(table["payload"].is_valid())
            outputs = [table.filter(table["payload"].is_null())]
            if len(packets):
                shard = _Shard(packets, lexicon.value, n)
                counts, n_grams = np.unique(shard.sums["count"], return_counts=True)
                stats = {
                    "n": np.full(len(counts), n),
                    "k": counts.clip(max=5),
                    "grams": n_grams,
                }
                target = np.full(len(counts), shard.number, np.int32)
                outputs.append(
                    pa.table({"target": target, **stats, "mass": counts * n_grams})
                )
                if n > 1:
                    outputs.append(
                        _DistinctNgrams(
                            lexicon.value, shard.grams.words()[:, 1:]
                        ).counted(n_shards)
                    )
            return pa.concat_tables(outputs, promote_options="default")

        return shards.applyInArrow(
            aggregate_shard,
            f"{PACKET_SCHEMA}, n bigint, k bigint, grams bigint, mass bigint",
        )

    order = lexicon.value.order
    stats_df = aggregate_order(top_order_shards, order)
    for n in range(order - 1, 0, -1):
        stats_df = aggregate_order(stats_df.groupBy("target"), n)
    totals_df = stats_df.groupBy("n", "k").agg(
        *aliased_columns(grams="sum(grams)", mass="sum(mass)")
    )
    rows = stage(totals_df, "counts-of-counts").collect()
    counts_of_counts = np.zeros((order + 1, 6), np.int64)
    for row in rows:
        counts_of_counts[row.n, row.k] = row.grams
    return counts_of_counts, sum(row.mass for row in rows if row.n == 1)


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count when the corpus is too small or too regular to give a discount between 0 and the count.
    """
    if not all(counts_of_counts):
        return [0.5, 1.0, 1.5]
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = {
        k: k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    }
    return [
        estimate if 0 < estimate < k else k / 2 for k, estimate in estimates.items()
    ]


@dataclass(frozen=True)
class _OrderEstimator:
    """Estimates probabilities and weights for the shards of order ``n``.

    Each shard sends its aggregated suffix and context statistics to the next lower order, which returns one response
    per record. A frequent word therefore costs one response per shard, however many n-grams contain it.
    """

    n: int
    lexicon: Broadcast
    n_shards: int
    # The discounts, in units of ``_QUANTIZATION_STEP``.
    taken: np.ndarray
    min_count: int
    # The uniform distribution that unigrams back off to, as a single ``_LOWER_ORDER_DTYPE`` record.
    uniform: np.ndarray

    def _opened(self, packets: pa.Table) -> _Shard:
        lexicon = self.lexicon.value
        return _Shard(
            packets,
            lexicon,
            self.n,
            _COUNT_FIELDS if self.n == lexicon.order else _STAT_FIELDS,
        )

    def _spared(self, shard: _Shard) -> np.ndarray:
        frequency = shard.sums["seen"][shard.counted]
        count = shard.sums["count"][shard.counted]
        return np.where(
            frequency >= self.min_count,
            self.taken[count.clip(max=3) - 1],
            count * round(1 / _QUANTIZATION_STEP),
        )

    def _parts(
        self, shard: _Shard
    ) -> tuple[_DistinctNgrams, _DistinctNgrams, np.ndarray, np.ndarray]:
        """Return a shard's distinct suffixes and contexts, their combined send order, and their target shards."""
        words = shard.grams.words().take(shard.counted, axis=0)
        suffixes, contexts = (
            _DistinctNgrams(self.lexicon.value, ngrams)
            for ngrams in (words[:, 1:], words[:, :-1])
        )
        targets = np.append(
            suffixes.shards(self.n_shards), contexts.shards(self.n_shards)
        )
        send_order = np.append(
            suffixes.by_kind(), len(suffixes.keys) + contexts.by_kind()
        )
        send_order = send_order[stable_order(targets[send_order])]
        return suffixes, contexts, send_order, targets[send_order]

    def _interpolated(
        self, shard: _Shard, responses: pa.Table | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's interpolated probability and its log gain over backing off."""
        lower_order = self.uniform
        suffix_idx = 0
        context_idx = 0
        if self.n > 1:
            suffixes, contexts, send_order, _ = self._parts(shard)
            lower_order = receive(responses, _LOWER_ORDER_DTYPE)[0]
            response_idx = np.empty(len(send_order), np.int64)
            response_idx[send_order] = np.arange(len(send_order))
            suffix_idx = response_idx[suffixes.places()]
            context_idx = response_idx[len(suffixes.keys) + contexts.places()]
        discounted_count = (
            shard.sums["count"][shard.counted]
            - self._spared(shard) * _QUANTIZATION_STEP
        )
        backoff_mass = (
            lower_order["spare"][context_idx]
            * _QUANTIZATION_STEP
            * lower_order["p"][suffix_idx]
        )
        probs, log_gain = np.zeros((2, len(shard.grams.keys)))
        probs[shard.counted] = (discounted_count + backoff_mass) / lower_order["total"][
            context_idx
        ]
        log_gain[shard.counted] = np.log1p(discounted_count / backoff_mass)
        return probs, log_gain

    def passed_down(self, packets: pa.Table) -> pa.Table:
        """Pack a shard's suffix and context statistics for the next lower order."""
        shard = self._opened(packets)
        request_dtype = _record_dtype(self.n - 1, _STAT_FIELDS)
        suffixes, contexts, send_order, targets = self._parts(shard)
        frequency = suffixes.sums(shard.sums["seen"][shard.counted])
        total = contexts.sums(shard.sums["count"][shard.counted])
        requests = [
            records(
                request_dtype,
                words=suffixes.words(),
                seen=frequency,
                count=suffixes.sizes(),
            ),
            records(
                request_dtype,
                words=contexts.words(),
                total=total,
                spare=contexts.sums(self._spared(shard)),
            ),
        ]
        return pack(np.concatenate(requests).take(send_order), targets, shard.number)

    def passed_up(
        self, packets: pa.Table, responses: pa.Table | None = None
    ) -> pa.Table:
        """Pack one response per record the shard received, in the same order, with unrequested fields set to zero."""
        shard = self._opened(packets)
        probs = self._interpolated(shard, responses)[0]
        inverse_idx = shard.grams.places()
        is_context = shard.received["total"] > 0
        context_stats = {
            name: shard.sums[name][inverse_idx] * is_context
            for name in ("total", "spare")
        }
        return pack(
            records(
                _LOWER_ORDER_DTYPE, p=probs[inverse_idx] * ~is_context, **context_stats
            ),
            shard.senders,
            shard.number,
        )

    def weights(self, packets: pa.Table, responses: pa.Table | None = None) -> pa.Table:
        """Compute a shard's rows of ``Model.shards``, one per band."""
        shard = self._opened(packets)
        keys = shard.grams.keys
        log_weights = self._interpolated(shard, responses)[1]
        frequency, count, total, discount_mass = (
            shard.sums[name] for name in _STAT_FIELDS
        )
        log_weights[total > 0] += np.log(
            discount_mass[total > 0] * _QUANTIZATION_STEP / total[total > 0]
        )
        entries = records(
            WEIGHT_DTYPE,
            gram=keys,
            weight=np.rint(log_weights * FIXED_POINT_SCALE),
            seen=frequency.clip(max=(1 << 32) - 1),
        )
        bands = np.where(
            (self.n == 1) & (keys > 0), INDEXED_BAND, np.frexp(frequency)[1]
        )
        unpruned_idx = np.flatnonzero((frequency >= self.min_count) | (count == 0))
        band_packets = pack(
            entries[unpruned_idx], bands[unpruned_idx], shard.number
        ).rename_columns({"target": "sender", "sender": "target"})
        sizes = np.bincount(bands[unpruned_idx])[band_packets["sender"].to_numpy()]
        return band_packets.append_column(
            "n", [np.full(len(band_packets), self.n, np.int32)]
        ).append_column("size", [sizes])


def _apply_to_shards(
    shards: GroupedData,
    responses: GroupedData | None,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    if responses is None:
        return shards.applyInArrow(lambda packets: func(packets), schema)
    return shards.cogroup(responses).applyInArrow(
        lambda packets, shard_responses: func(packets, shard_responses), schema
    )


def _compute_weights(
    texts_df: DataFrame, lexicon: Broadcast, n_shards: int, min_count: int
) -> tuple[DataFrame, int]:
    """Compute the weights and token weight. N-grams are counted twice, first for the discounts, and never persisted."""
    top_order_shards = _longest(texts_df, lexicon, n_shards)
    max_order = lexicon.value.order
    counts_of_counts, total = _counts_of_counts(top_order_shards, lexicon, n_shards)
    discounts = np.ceil(
        np.array([estimate_discounts(row[1:5].tolist()) for row in counts_of_counts])
        / _QUANTIZATION_STEP
    ).astype(np.int64)
    discount_mass = int(counts_of_counts[1, 1:] @ discounts[1, [0, 1, 2, 2, 2]])
    # Uniform over the vocabulary, the end token and one out-of-vocabulary word.
    uniform_prob = 1 / (max(counts_of_counts[1].sum(), 1) + 1)
    uniform = np.array([(uniform_prob, total, discount_mass)], _LOWER_ORDER_DTYPE)
    estimators = [
        _OrderEstimator(
            n, lexicon, n_shards, discounts[n], min_count if n > 1 else 1, uniform
        )
        for n in range(1, max_order + 1)
    ]

    shards = {max_order: top_order_shards}
    responses = None
    weight_dfs = []
    for estimator in reversed(estimators[1:]):
        shards[estimator.n - 1] = _apply_to_shards(
            shards[estimator.n], None, estimator.passed_down, PACKET_SCHEMA
        ).groupBy("target")
    for estimator in estimators:
        weight_dfs.append(
            _apply_to_shards(
                shards[estimator.n], responses, estimator.weights, _SHARD_SCHEMA
            )
        )
        if estimator.n < max_order:
            responses = _apply_to_shards(
                shards[estimator.n], responses, estimator.passed_up, PACKET_SCHEMA
            ).groupBy("target")
    return reduce(DataFrame.union, weight_dfs), round(
        math.log(
            uniform_prob * (discount_mass * _QUANTIZATION_STEP / total if total else 1)
        )
        * FIXED_POINT_SCALE
    )


def train(
    corpus_df: DataFrame,
    order: int = ORDER,
    max_indexed_words: int = MAX_INDEXED_WORDS,
    min_count: int = MIN_COUNT,
) -> Model:
    """Train a model on the ``text`` column. Texts are split on ASCII whitespace, and only A-Z is lowercased.

    Every word has its own counts and n-grams, however rare it is and regardless of ``max_indexed_words``. An
    out-of-vocabulary word gets only its uniform share of the discounted mass. Null texts are treated as empty. If the
    input has no rows, every word is as likely as the end token.
    """
    if order < 2 or max_indexed_words + END >= 1 << 63 // order:
        raise ValueError(
            "The order must be at least 2, and so many numbered words must fit into 63 bits."
        )
    spark = corpus_df.sparkSession
    texts_df = corpus_df.select("text")
    with temporary_copies():
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "word bigint, seen bigint"
        )
        word_counts_df = stage(
            partial_counts_df.groupBy("word").agg(*aliased_columns(seen="sum(seen)")),
            "word-counts",
        )
        histogram = [
            tuple(row) for row in word_counts_df.groupBy("seen").count().collect()
        ]
        min_frequency = max(min_count_for_limit(histogram, max_indexed_words), 2)
        indexed_words = (
            word_counts_df.filter(f"seen >= {min_frequency}")
            .toArrow()
            .sort_by([("seen", "descending"), ("word", "ascending")])
        )
        hashes = indexed_words["word"].to_numpy().view(np.uint64)
        ranks = np.argsort(hashes)
        lexicon = broadcast(spark, Lexicon(hashes[ranks], ranks + END + 1, order))

    n_shards = estimate_num_partitions(
        texts_df,
        sum(frequency * n_words for frequency, n_words in histogram),
        _NGRAMS_PER_SHARD,
    )
    weights_df, token_weight = _compute_weights(texts_df, lexicon, n_shards, min_count)
    path = new_temp_path(spark, "weights")
    return Model(
        lexicon,
        store(weights_df, path, ["target"]),
        HadoopPath(spark, path).uri(),
        n_shards,
        token_weight,
    )
