"""Exact top-k BM25 search over all documents for a set of queries, using integer arithmetic.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``N`` is the number of documents
with at least one term, ``df`` is a term's document frequency, and ``L`` is the total number of terms in the corpus.
For a document of ``n`` terms

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 100 - b + b * n * N div L
    impact = 1000000000 * tf div (1000 * tf + k1 * m)

with ``b`` in hundredths and ``k1`` in tenths. The document's score is the sum of weight times impact over the query's
terms, including repeats, which is the inner product of two sparse vectors.

Queries are processed in blocks of bounded size, with one scan of the documents per block. Only a block's terms can
contribute to its scores, so documents are projected onto that vocabulary. Each task then builds ball trees of bounded
size over its documents and searches them sequentially, using the results so far to prune the next tree. Only each
task's top-k documents are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import aliased_columns
from tapehouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_chunk_ranges,
    make_struct_array,
)
from tapehouse.llm.ball_tree import BallTree, TopK, SparseVectors
from tapehouse.llm.staging import broadcast, stage, store
from tapehouse.llm.words import (
    ALPHANUMERIC,
    Words,
    lower_ascii,
    split_words,
    make_text_udf,
)
from tapehouse.operators.timeline import Timeline, total
from tapehouse.sources.scratch import new_scratch_path, temporary_copies

TOP_K = 10
# Maximum bytes of text in a query block, excluding its first query.
BLOCK_BYTES = 2 << 20

_MAX_DOCS_PER_TREE = 1 << 13
_MAX_ENTRIES_PER_TREE = 1 << 21
_QUERY_BATCH_SIZE = 1 << 10


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``, in tenths) and length normalization (``b``, in percent)."""

    k1: int = 8
    b: int = 75


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus-wide statistics needed to score the terms of one query block."""

    n_documents: int
    n_terms: int
    document_counts: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(
            1000 * np.log((2 * self.n_documents + 2) / (2 * self.document_counts + 1))
        ).astype(np.int64)

    def impacts(
        self, term_freqs: SparseVectors, doc_lengths: np.ndarray, params: Bm25Params
    ) -> SparseVectors:
        m = 100 - params.b + params.b * doc_lengths * self.n_documents // self.n_terms
        saturation = params.k1 * m.repeat(term_freqs.axes.lengths)
        return SparseVectors(
            term_freqs.axes,
            1_000_000_000
            * term_freqs.values
            // (1000 * term_freqs.values + saturation),
        )


def _tokenize(texts: RaggedArray) -> Words:
    return split_words(lower_ascii(texts), ALPHANUMERIC)


def _term_frequencies(term_ids: RaggedArray) -> SparseVectors:
    """Count the occurrences of each term per row. Negative ids mark out-of-vocabulary terms and are skipped."""
    in_vocabulary = term_ids.values >= 0
    keys, counts = np.unique(
        term_ids.rows()[in_vocabulary] << 32 | term_ids.values[in_vocabulary],
        return_counts=True,
    )
    return SparseVectors(
        RaggedArray.grouped(keys >> 32, keys.astype(np.int32), len(term_ids)), counts
    )


def _reduced(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length in terms, ``n``, and its term frequencies restricted to ``vocabulary``."""
    broadcast_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def count_terms(texts: RaggedArray) -> pa.Array:
        words = _tokenize(texts)
        term_ids = (
            pc.index_in(words.distinct, broadcast_vocabulary.value)
            .fill_null(-1)
            .to_numpy()
        )
        term_freqs = _term_frequencies(
            RaggedArray(term_ids[words.ids.values], words.ids.offsets)
        )
        counts = RaggedArray(
            term_freqs.values.astype(np.int32), term_freqs.axes.offsets
        )
        return make_struct_array(
            n=words.ids.lengths,
            terms=term_freqs.axes.to_binary(),
            counts=counts.to_binary(),
        )

    term_counts_col = make_text_udf(
        count_terms, "n bigint, terms binary, counts binary"
    )("text")
    return docs.select(
        F.col("doc_id").cast("bigint"), term_counts_col.alias("counted")
    ).select("doc_id", "counted.*")


def _compute_corpus_stats(doc_terms: DataFrame, vocab_size: int) -> _CorpusStats:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                RaggedArray.of_binary(batch["terms"], np.int32).values,
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts = doc_terms.select("terms").mapInArrow(
        count_doc_freqs, "term bigint, df bigint"
    )
    doc_freqs = (
        partial_counts.groupBy("term").agg(*aliased_columns(df="sum(df)")).toArrow()
    )
    document_counts = np.zeros(vocab_size, np.int64)
    document_counts[doc_freqs["term"].to_numpy()] = doc_freqs["df"].to_numpy()
    return _CorpusStats(
        *doc_terms.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first(),
        document_counts,
    )


def _build_trees(
    batch: pa.RecordBatch, stats: _CorpusStats, params: Bm25Params
) -> Iterator[BallTree]:
    terms, counts = (
        RaggedArray.of_binary(batch[name], np.int32) for name in ("terms", "counts")
    )
    doc_ids = batch["doc_id"].to_numpy()
    doc_lengths = batch["n"].to_numpy()
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(
            terms.lengths.clip(min=_MAX_ENTRIES_PER_TREE // _MAX_DOCS_PER_TREE)
        ),
        _MAX_ENTRIES_PER_TREE,
    ):
        term_freqs = SparseVectors(
            terms.slice(start, stop), counts.slice(start, stop).values.astype(np.int64)
        )
        impacts = stats.impacts(term_freqs, doc_lengths[start:stop], params)
        yield BallTree(impacts, doc_ids[start:stop], len(stats.document_counts))


def _top_k_per_task(
    doc_terms: DataFrame,
    query_freqs: SparseVectors,
    stats: _CorpusStats,
    k: int,
    params: Bm25Params,
) -> DataFrame:
    query_vectors = SparseVectors(
        query_freqs.axes, query_freqs.values * stats.weights()[query_freqs.axes.values]
    )
    broadcast_inputs = broadcast(doc_terms.sparkSession, (query_vectors, stats))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus_stats = broadcast_inputs.value
        top_k = TopK.empty(len(queries), k)
        query_indices = np.arange(len(queries))
        query_slices = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in query_indices[::_QUERY_BATCH_SIZE]
        ]
        for batch in batches:
            for tree in _build_trees(batch, corpus_stats, params):
                for query_slice in query_slices:
                    tree.search(
                        queries.take(query_indices[query_slice]),
                        TopK(top_k.scores[query_slice], top_k.ids[query_slice]),
                    )
        hit_indices = np.nonzero(top_k.scores)
        yield pa.record_batch(
            {
                "query": hit_indices[0],
                "doc_id": top_k.ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
        )

    candidates = doc_terms.filter("doc_id IS NOT NULL AND length(terms) > 0")
    return candidates.mapInArrow(
        search_partition, "query bigint, doc_id bigint, score bigint"
    )


def _search_block(
    docs: DataFrame, block: pa.Table, k: int, params: Bm25Params
) -> DataFrame:
    spark = docs.sparkSession
    words = _tokenize(RaggedArray.of_binary(block["text"]))
    item_lookup = spark.createDataFrame(
        pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
    )
    with temporary_copies():
        doc_terms = stage(_reduced(docs, words.distinct), "term-counts")
        hits = _top_k_per_task(
            doc_terms,
            _term_frequencies(words.ids),
            _compute_corpus_stats(doc_terms, len(words.distinct)),
            k,
            params,
        )
        ranked = hits.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank",
        )
        results = ranked.filter(f"rank <= {k}").join(F.broadcast(item_lookup), "query")
        return store(
            results.select("item_id", "rank", "doc_id", "score"),
            new_scratch_path(spark, "search-results"),
        )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    distinct_queries = (
        queries.selectExpr("item_id", "make_valid_utf8(text) AS text")
        .filter("text != ''")
        .distinct()
    )
    with_sort_key = distinct_queries.selectExpr(
        "*", "true AS everything", "xxhash64(item_id, text) AS place"
    )
    with_running_bytes = (
        Timeline.of(with_sort_key, ["everything"], ["place"])
        .running(n_bytes=total("octet_length(text) + 16L"))
        .rows
    )
    with_block_id = stage(
        with_running_bytes.selectExpr(
            "item_id", "text", f"n_bytes DIV {block_bytes} AS block"
        ),
        "queries",
    )
    for (block_id,) in sorted(with_block_id.select("block").distinct().collect()):
        yield with_block_id.filter(f"block = {block_id}").toArrow()


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    params: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents scoring above 0 for each ``item_id, text``.

    Ties are broken by ascending ``doc_id``. Null and empty texts have no terms, and texts are never truncated.
    ``docs`` is not deduplicated, so a repeated document can take two ranks; a document with a null id counts in the
    corpus statistics but is never returned. Each distinct row of ``queries`` is ranked once, regardless of its id.
    Other columns are ignored, empty input gives an empty result, and the result does not depend on ``block_bytes``.
    """
    empty_result = queries.selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    ).limit(0)
    results = (
        _search_block(docs, block, k, params)
        for block in _iter_query_blocks(queries, block_bytes)
    )
    return reduce(DataFrame.union, results, empty_result)
