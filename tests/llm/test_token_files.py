import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm import queries, stream_vbyte, token_files
from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.inputs import tokenizer_path
from tapehouse.llm.queries import WORD_TOKENIZER
from tapehouse.llm.stages import BYTE_TOKENIZER
from tapehouse.llm.word_encoder import WordEncoder
from tapehouse.session import configured
from tests.llm.corpora import documents, make_edge_case_rows, random_prose, stored
from tests.support import assert_rows_equal


def reference_layout(rows):
    """Yield (doc_id, start offset, token count, packed token ids) for each row, in file order."""
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_stream_vbyte_stores_lengths_in_control_bytes():
    assert stream_vbyte.encode(np.array([1, 256, 65536, 2**24, 255])) == (
        bytes([0b11100100, 0]),
        bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]),
    )


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_stream_vbyte_round_trips_any_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *"aStΣİJ..,,'  \n\x0b\x1c \x01́̌7日",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = WordEncoder(tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)
        ]
        ids = (
            encoder.encode(RaggedArray.of_bytes([text.encode() for text in texts]))
            .to_lists()
            .to_pylist()
        )
        assert ids == [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]


def test_edge_case_rows_round_trip_across_files_with_frequency_ranked_ids(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-(2**62), 2**62), random_prose(rng, rng.randrange(80)))
        for _ in range(200)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "a folder")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        manifest_df = token_files.write_tokens(
            documents(spark, rows), output_dir, tokenizer_file, 2, file_tokens=1500
        )
    expected = list(reference_layout(rows))
    assert_rows_equal(token_files.read_tokens(spark, output_dir), expected)

    files = sorted((tmp_path / "a folder").glob("*.tok"))
    assert len(files) == manifest_df.count() > spark.sparkContext.defaultParallelism
    written_ids = np.concatenate(
        [ids for file in files for _, ids in token_files.read_file(f"file:{file}")]
    )
    assert written_ids.tobytes() == b"".join(row[3] for row in expected)
    counts = Counter(written_ids.tolist())
    ids_by_rank = np.frombuffer(
        files[0].read_bytes(), "<u4", len(counts), offset=12
    ).tolist()
    assert ids_by_rank == sorted(counts, key=lambda token: (-counts[token], token))

    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, rows), output_dir, tokenizer_file, 2)
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(ValueError, match="cut short"):
        list(token_files.read_file(f"file:{files[0]}"))


def test_handles_empty_input(spark, tmp_path):
    token_files.write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 2
    )
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_layout(stored(data_dir, "documents", "doc_id", "text"))
    ]
    assert_rows_equal(queries.token_file_round_trip(spark, data_dir), expected)
