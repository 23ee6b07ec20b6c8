import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.substring_dedup import deduplicate_texts, remove_duplicate_substrings
from tapehouse.llm.suffix_sort import PRIME, SuffixSorter
from tests.llm.corpora import documents, make_edge_case_rows, random_prose, stored
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def reference_substring_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), sum(duplicate_mask), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(deduplicated_df):
    return [
        (*row[:3], [tuple(span.values()) for span in row[3]], row[4])
        for row in collect_tuples(deduplicated_df)
    ]


@pytest.mark.parametrize("prime", [PRIME, 1009])
@given(
    text=st.text("ab\0", min_size=1, max_size=120),
    longest=st.integers(1, 20),
    n_groups=st.integers(1, 3),
)
@settings(deadline=None)
def test_suffix_sort_matches_byte_order_despite_hash_collisions(
    prime, text, longest, n_groups
):
    data, starts = text.encode(), np.arange(len(text))
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), longest, prime)
    order, is_new_key = sorter.sort(
        starts, np.minimum(len(data) - starts, longest), starts % n_groups
    )
    keys = [(start % n_groups, data[start : start + longest]) for start in starts]
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert is_new_key.tolist() == [
        rank == 0 or keys[order[rank]] != keys[order[rank - 1]] for rank in starts
    ]


def test_removes_duplicates_of_min_length_only_from_later_documents(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (7, f"!{passage}!{passage}"),
        (3, f"{passage} {passage}"),
        (9, passage[:49]),
        (10, passage[49:]),
    ]
    assert_rows_equal(
        collect_results(remove_duplicate_substrings(documents(spark, rows))),
        [
            (3, 101, 0, [], f"{passage} {passage}".encode()),
            (7, 102, 100, [(1, 51), (52, 102)], b"!!"),
            (9, 49, 0, [], passage[:49].encode()),
            (10, 1, 0, [], b"a"),
        ],
    )


@pytest.mark.parametrize(
    ("length", "block_bytes", "common"),
    [(50, 1 << 20, 10_000), (50, 9_000, 3), (9, 30_000, 20)],
)
def test_matches_brute_force(spark, length, block_bytes, common):
    rng = random.Random(length + common)
    passages = [random_prose(rng, rng.randint(3, 40)) for _ in range(12)] + [
        "ab" * 90,
        "é" * 70,
        "a" * 130,
    ]
    rows = [
        (
            rng.randrange(-50, 150),
            "".join(
                rng.choice(passages)[rng.randrange(9) :] + random_prose(rng, 1)
                for _ in range(4)
            ),
        )
        for _ in range(150)
    ]
    rows += [(200 + n, "".join(rng.choices("ab", [9, 1], k=300))) for n in range(30)]
    rows += [
        *make_edge_case_rows(),
        *make_edge_case_rows(2000),
        (None, passages[0] * 9),
    ]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), length, block_bytes, common
    )
    assert_rows_equal(
        collect_results(deduplicated_df), reference_substring_dedup(rows, length)
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_query_scans_documents_once(spark, data_dir):
    assert (
        get_executed_plan(queries.repeated_passages(spark, data_dir)).count("FileScan")
        == 1
    )


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    reference_rows = reference_substring_dedup(
        stored(data_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_rows
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_deduplication_respects_utf8_character_boundaries(spark):
    # In UTF-8, "é" shares its last byte with "ĩ" and its first with "è", so the duplicate span partially overlaps both.
    rows = [
        (1, "ésharedé"),
        (2, "ĩsharedè"),
        (3, "ésharedé"),
        (4, None),
        (5, "😀"),
        (6, "😁"),
    ]
    expected = [(1, "ésharedé"), (2, "ĩè"), (3, ""), (4, ""), (5, "😀"), (6, "😁")]
    assert_rows_equal(deduplicate_texts(documents(spark, rows), min_length=3), expected)
    assert deduplicate_texts(documents(spark, [])).count() == 0
