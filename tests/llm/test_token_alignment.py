"""Check token alignment against a pure-Python reference built on the tokenizers and sentencepiece libraries."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapehouse.llm import queries, stages
from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.inputs import tokenizer_path
from tapehouse.llm.sentence_pieces import SentencePieceEncoder
from tapehouse.llm.token_alignment import Aligner
from tests.llm.corpora import documents, make_edge_case_rows, stored
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = [
    *" \n\t'.é😀日 \x00",
    "  ",
    " " * 19,
    "the",
    "'s",
    "ing",
    "2024",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(tokenizer_path(stages.BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_TOKENIZER)
    )


def tokens(text):
    """Return a list of (token id, start byte, end byte) per tokenizer. Both are empty if the text does not round-trip."""
    if not text:
        return [], []
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(CHAR_TO_BYTE[symbol] for symbol in token) for token in a_encoding.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return [
        list(
            zip(
                ids,
                accumulate(map(len, token_bytes), initial=0),
                accumulate(map(len, token_bytes)),
            )
        )
        for ids, token_bytes in ((a_encoding.ids, a_bytes), (b_ids, b_bytes))
    ]


def reference_alignment(text):
    a_tokens, b_tokens = tokens(text)
    shared_boundaries = {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
    serialized = [
        "".join(
            f"{token_id}{';' if end in shared_boundaries else ','}"
            for token_id, _, end in side
        )
        for side in (a_tokens, b_tokens)
    ]
    groups = [
        f"{left}|{right}"
        for left, right in zip(*(side.split(";")[:-1] for side in serialized))
    ]
    tokens_by_byte = [
        [token for token in side for _ in range(token[1], token[2])]
        for side in (a_tokens, b_tokens)
    ]
    return (
        len(a_tokens),
        len(b_tokens),
        groups,
        [(left[0], right[0]) for left, right in dict.fromkeys(zip(*tokens_by_byte))],
    )


def reference_rows(rows):
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(link for *_, links in alignments for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    results = []
    for doc_id, n_a, n_b, groups, links in alignments:
        n_best = sum(pair_counts[link] == max_count_by_b_id[link[1]] for link in links)
        count_sum = sum(map(pair_counts.get, links))
        results.append(
            (
                doc_id,
                n_a,
                n_b,
                len(groups),
                len(links),
                ";".join(groups),
                n_best,
                count_sum,
            )
        )
    return results, [
        (*pair, count, count == max_count_by_b_id[pair[1]])
        for pair, count in pair_counts.items()
    ]


def random_texts(count, fragments=FRAGMENTS):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def aligner(spark):
    return Aligner(
        spark,
        tokenizer_path(stages.BYTE_TOKENIZER),
        tokenizer_path(queries.PIECE_TOKENIZER),
    )


def test_per_word_sentencepiece_encoding_matches_full_text_encoding():
    texts = random_texts(3000, [*FRAGMENTS, "▁"])
    encoder = SentencePieceEncoder.load(tokenizer_path(queries.PIECE_TOKENIZER))
    ids = encoder.encode(
        RaggedArray.of_bytes([f" {text}".encode() if text else b"" for text in texts])
    )
    assert [ids[row].tolist() for row in range(len(texts))] == libraries()[1].encode(
        texts
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 1 << 20])
def test_edge_case_rows_match_reference_for_any_broadcast_limit(
    spark, aligner, broadcast_pairs
):
    rows = [
        *enumerate(random_texts(600)),
        (700, "a▁b is not spelled out"),
        *make_edge_case_rows(),
    ]
    expected_totals, expected_pair_counts = reference_rows(rows)
    aligned_df = aligner.align(documents(spark, rows))
    pair_counts_df = aligner.pair_counts(aligned_df)
    assert_rows_equal(pair_counts_df, expected_pair_counts)
    assert_rows_equal(
        aligner.link_totals(aligned_df, pair_counts_df, broadcast_pairs),
        expected_totals,
    )
    assert (700, 0, 0, 0, 0, "", 0, 0) in expected_totals


def test_alignment_links_are_in_text_order(spark, aligner):
    text = "Unbelievably, 12345 naïve  cafés"
    [(links,)] = collect_tuples(aligner.align(documents(spark, [(1, text)])), "links")
    assert [
        divmod(link, 32000) for link in np.frombuffer(links, "<u4").tolist()
    ] == reference_alignment(text)[3]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_handles_corpus_without_tokens(spark, aligner, rows):
    aligned_df = aligner.align(documents(spark, rows))
    assert_rows_equal(
        aligner.link_totals(aligned_df, aligner.pair_counts(aligned_df)),
        reference_rows(rows)[0],
    )


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in reference_rows(stored(data_dir, "documents", "doc_id", "text"))[0]
    ]
    assert_rows_equal(queries.tokenizer_alignment(spark, data_dir), expected)
