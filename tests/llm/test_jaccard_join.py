import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tapehouse.llm import jaccard_join, queries
from tapehouse.llm.arrays import RaggedArray, lengths_to_offsets
from tapehouse.llm.jaccard_join import (
    deduplicate_documents,
    near_duplicate_groups,
    similar_pairs,
)
from tapehouse.llm.signatures import TOKEN_CLASSES, TokenClass, prefix_signatures
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose, stored, words
from tests.support import assert_rows_equal, collect_tuples

SMALL_CLASSES = (TokenClass(1, 1), TokenClass(3, 2), TokenClass(12, 3))


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, min(len(tokens), 1)))
    }


def is_similar(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_jaccard_join(rows, n=5, percent=75):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if components[left] is not components[right] and is_similar(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicates(rng, n_clusters, vocab_size=5000):
    """Generate texts through successive random edits, so that many pairs are close to the similarity threshold."""
    texts = []
    for _ in range(n_clusters):
        variants = [words(rng, rng.choice([3, 6, 9, 20, 36, 70, 140]), vocab_size)]
        for _ in range(rng.choice([1, 3, 25])):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(edited) // 25)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randint(0, 3)] = words(
                    rng, rng.randint(0, 3), vocab_size
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("classes", [SMALL_CLASSES, (TokenClass(1, 2),), TOKEN_CLASSES])
def test_similar_sets_share_a_signature_within_size_bounds(percent, classes):
    rng = random.Random(percent)
    sets = [
        {hash(shingle) % 2**64 for shingle in shingles(text, 1)}
        for text in make_near_duplicates(rng, 40, 300)
        if text
    ]
    counts = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        sorted(token for token in tokens if counts[token] > 1) for tokens in sets
    ]
    flat_tokens = [token for tokens in shared_tokens for token in tokens]
    signatures, max_sizes = prefix_signatures(
        RaggedArray(
            np.array(flat_tokens, np.uint64),
            lengths_to_offsets(list(map(len, shared_tokens))),
        ),
        np.array([counts[token] for token in flat_tokens]),
        np.array(list(map(len, sets))),
        percent,
        classes,
    )
    size_bounds = [
        dict(zip(signatures[row], RaggedArray(max_sizes, signatures.offsets)[row]))
        for row in range(len(sets))
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], percent)
    ]
    assert len(expected_pairs) > 50
    for a, b in expected_pairs:
        assert any(
            size >= len(sets[b]) and size_bounds[b].get(key, 0) >= len(sets[a])
            for key, size in size_bounds[a].items()
        )


@pytest.mark.parametrize(
    ("n", "percent", "classes"),
    [(5, 75, TOKEN_CLASSES), (5, 75, SMALL_CLASSES), (2, 90, SMALL_CLASSES)],
)
def test_matches_brute_force(spark, n, percent, classes):
    rows = list(
        enumerate(
            [
                *make_near_duplicates(random.Random(n + len(str(classes))), 60),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -5,
        )
    )
    groups = near_duplicate_groups(
        documents(spark, rows), n, percent, classes, block_bytes=40_000
    )
    assert_rows_equal(groups, reference_jaccard_join(rows, n, percent))


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = list(enumerate(make_near_duplicates(random.Random(5), 40)))
    sets = [frozenset(shingles(text, 5)) for _, text in rows]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if is_similar(sets[a], sets[b], 75)
    ]
    result = similar_pairs(documents(spark, rows), classes=SMALL_CLASSES)
    assert_rows_equal(
        result.members, zip(range(len(sets)), map(len, sets), canonical_ids)
    )
    assert_rows_equal(
        result.pairs,
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in expected_pairs
        ],
    )


def test_large_component_without_hub_needs_few_comparisons(spark, monkeypatch):
    rng, n_docs = random.Random(0), 1500
    rows = [
        (doc_id, " ".join(f"w{word}" for word in rng.sample(range(60), 50)))
        for doc_id in range(n_docs)
    ]
    original_by_tile = jaccard_join._by_tile
    pair_counts = []

    def spy_by_tile(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_by_tile(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_by_tile", spy_by_tile)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), n=1),
        reference_jaccard_join(rows, n=1),
    )
    assert sum(pair_counts) < 40 * n_docs


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    tokens = words(random.Random(0), 20)
    rows = [
        (1, " ".join(tokens[:13])),
        (2, "\n".join(tokens[:16]).upper()),
        (3, " ".join(tokens)),
        (4, " ".join(tokens[:10])),
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)),
        [(1, 9, 1), (2, 12, 1), (3, 16, 1), (4, 6, 4)],
    )


def test_handles_duplicate_and_null_ids(spark):
    text = random_prose(random.Random(0), 30)
    rows = [
        (1, text),
        (1, text),
        (2, "a"),
        (2, text),
        (None, text),
        (None, None),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        near_duplicate_groups(docs),
        [(1, 26, 1), (2, 26, 1), (None, 26, None), (None, 0, None), (3, 0, 3)],
    )
    deduplicated = deduplicate_documents(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        collect_tuples(deduplicated, "doc_id", "text"),
        [(1, text), (None, text), (None, None), (3, None)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        reference_jaccard_join(stored(data_dir, "documents", "doc_id", "text")),
    )
