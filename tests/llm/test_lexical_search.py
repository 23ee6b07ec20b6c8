"""Tests that search results match brute-force scoring of every document."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm import lexical_search
from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.ball_tree import BallTree, TopK, SparseVectors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_search(rows, items, k=10, k1=8, b=75):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    total_length = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)
    results = []
    for item_id, text in set(items):
        query_tf, scored_docs = Counter(terms(text)), []
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_tf
        }
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_length
            score = sum(
                n * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t, n in query_tf.items()
                if tf[t]
            )
            if score and doc_id is not None:
                scored_docs.append((-score, doc_id))
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        ]
    return results


def benchmark(spark, items, id_type="BIGINT"):
    return with_conflicting_columns(
        frame(spark, f"item_id {id_type}, text STRING", items)
    )


def to_sparse_vectors(matrix):
    rows, cols = np.nonzero(matrix)
    return SparseVectors(
        RaggedArray.grouped(rows, cols, len(matrix)), matrix[rows, cols]
    )


def assert_tree_search_exact(vectors, ids, queries, k, leaf_size):
    """Assert that the tree search matches the full matrix product, and return the number of leaves scored."""
    top_k = TopK.empty(len(queries), k)
    n_scored = BallTree(
        to_sparse_vectors(vectors), ids, vectors.shape[1], leaf_size
    ).search(to_sparse_vectors(queries), top_k)
    for scores, top_scores, top_ids in zip(
        queries @ vectors.T, top_k.scores, top_k.ids
    ):
        expected = sorted(
            (-score, doc_id) for score, doc_id in zip(scores, ids) if score
        )[:k]
        assert [
            (-score, doc_id) for score, doc_id in zip(top_scores, top_ids) if score
        ] == expected
    return n_scored


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize(("top_value", "top_weight"), [(3, 3), (10**6, 10**11)])
def test_rounding_never_prunes_a_result(seed, top_value, top_weight):
    rng = np.random.default_rng(seed)
    n_dims = rng.integers(1, 7)
    vectors = rng.integers(top_value, size=(150, n_dims)) * (
        rng.random((150, n_dims)) < 0.6
    )
    queries = rng.integers(top_weight, size=(40, n_dims))
    assert_tree_search_exact(
        vectors,
        rng.permutation(150) - 75,
        queries,
        k=rng.integers(1, 8),
        leaf_size=rng.integers(1, 6),
    )


def test_prunes_subtrees_of_unrelated_topics():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=np.int64), np.ones((1, 8), np.int64))
    vectors = topics.repeat(128, axis=0) * rng.integers(800, 1000, (2048, 128))
    assert (
        assert_tree_search_exact(vectors, np.arange(2048), topics, k=10, leaf_size=16)
        < 0.3 * 16 * 128
    )


def test_ball_bound_prunes_when_per_axis_bound_is_too_loose():
    axis_offsets = 50 * np.eye(64, dtype=np.int64)
    vectors = np.vstack([100 + axis_offsets, 90 + axis_offsets])
    assert (
        assert_tree_search_exact(
            vectors, np.arange(128), np.ones((1, 64), np.int64), k=10, leaf_size=64
        )
        == 1
    )


def test_prunes_duplicate_vectors_by_id():
    duplicates = np.full((4096, 3), 7)
    ids = np.random.default_rng(0).permutation(4096)
    assert (
        assert_tree_search_exact(
            duplicates, ids, np.array([[1, 2, 0]]), k=10, leaf_size=16
        )
        == 1
    )


@pytest.mark.parametrize("block_bytes", [1500, lexical_search.BLOCK_BYTES])
def test_matches_brute_force_with_edge_cases_ties_and_duplicates(spark, block_bytes):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randrange(1, 80), 150) for _ in range(250)]
    rows = [*enumerate(texts + texts[:1] * 120, -20), *make_edge_case_rows()]
    items = [
        *enumerate(
            [
                texts[0],
                *(random_prose(rng, 12, 200).upper() for _ in range(25)),
                *EDGE_CASE_TEXTS,
                "absent",
            ]
        )
    ]
    items += [items[0], (None, "one again"), (1, "w1x")]
    result = lexical_search.search(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert_rows_equal(result, reference_search(rows, items))


def test_supports_custom_bm25_params_and_string_item_ids(spark):
    rng = random.Random(2)
    rows = list(
        enumerate(random_prose(rng, rng.randrange(1, 30), 20) for _ in range(90))
    )
    items = [("first", "w1x w2x w1x")]
    params = lexical_search.Bm25Params(k1=12, b=100)
    result = lexical_search.search(
        documents(spark, rows), benchmark(spark, items, "STRING"), 40, params
    )
    assert_rows_equal(result, reference_search(rows, items, 40, 12, 100))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?")]),
    ],
)
def test_no_matches_returns_empty_result_with_schema(spark, rows, items):
    result = lexical_search.search(documents(spark, rows), benchmark(spark, items))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result.collect() == []
