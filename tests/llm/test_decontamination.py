import hashlib
import random
import re
from collections import defaultdict

import pytest

from tapehouse.llm import decontamination, queries
from tests.llm.corpora import documents, make_edge_case_rows, random_prose, stored
from tests.support import assert_rows_equal, get_executed_plan, frame, collect_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def normalize_tokens(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_decontaminate(rows, items, n=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = normalize_tokens(text)
        for start in range(max(len(tokens) - n + 1, min(len(tokens), 1))):
            ngram_index[tokens[start : start + n]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = normalize_tokens(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[tokens[start : start + size]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(("n", "max_bytes"), [(13, 1 << 20), (4, 1500)])
def test_matches_brute_force_with_single_or_multiple_broadcasts(spark, n, max_bytes):
    rng = random.Random(n)
    items = [
        (item_id, random_prose(rng, rng.randint(2, 30), 12)) for item_id in range(30)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "one"),
        (101, None),
        (102, "?!"),
        (103, "And, AGAIN"),
        (104, "ß"),
    ]
    rows = [
        (
            doc_id,
            f"{random_prose(rng, 20, 12)}--{rng.choice(items[:30])[1].upper()}. {random_prose(rng, 9, 12)}",
        )
        for doc_id in range(90)
    ]
    rows += make_edge_case_rows()
    result = decontamination.mark(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, items), "found", n, max_bytes
    )
    assert_rows_equal(
        result.select("doc_id", "found.n_words", "found.n_hit", "found.item_ids"),
        reference_decontaminate(rows, items, n),
    )


def test_drops_documents_at_five_percent_overlap(spark):
    docs = documents(
        spark, [(1, "needle" + " hay" * 19), (2, "needle" + " hay" * 20), (3, None)]
    )
    clean_docs = decontamination.drop_contaminated_documents(
        docs, frame(spark, ITEMS_SCHEMA, [(1, "Needle!")])
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        collect_tuples(clean_docs, "doc_id", "findings"), [(2, "theirs"), (3, "theirs")]
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = documents(
        spark,
        [
            (1, "Été: Two, words; two words. Fin? two  WORDS"),
            (2, "two"),
            (3, "words"),
            (4, None),
        ],
    )
    result = decontamination.remove_contaminated_spans(
        docs.coalesce(1), frame(spark, ITEMS_SCHEMA, [(1, "two words")])
    )
    assert_rows_equal(
        collect_tuples(result, "doc_id", "text"),
        [(1, "Été: . Fin? "), (2, "two"), (3, "words"), (4, None)],
    )


def test_handles_empty_tables(spark):
    assert (
        decontamination.drop_contaminated_documents(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        decontamination.drop_contaminated_documents(
            documents(spark, [(1, "a")]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    rows = stored(data_dir, "documents", "doc_id", "text")
    items = stored(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < n_hit >= n_words / 20,
        )
        for doc_id, n_words, n_hit, ids in reference_decontaminate(rows, items)
    ]
    result = queries.benchmark_contamination(spark, data_dir)
    assert_rows_equal(result, expected)
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
