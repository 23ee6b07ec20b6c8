import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapehouse.llm.inputs import tokenizer_path
from tapehouse.llm.stages import BYTE_TOKENIZER, redact_secrets
from tests.llm.corpora import DOCS_SCHEMA, documents, make_edge_case_rows, random_prose
from tests.support import assert_rows_equal, frame, collect_tuples

# Fake credential, used only in tests.
SECRET = "password = hunter2hunter2"


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_text, duplicated_text, sensitive_text, benchmark_text = (
        random_prose(rng, 80) for _ in range(4)
    )
    rows = [
        (0, f"{duplicated_text} {'#' * 50}"),
        (1, clean_text),
        (1, clean_text),
        (2, duplicated_text),
        (3, f"{duplicated_text} and a little more"),
        (4, f"{random_prose(rng, 300)} {benchmark_text}"),
        (5, f"{sensitive_text} {SECRET}"),
        (6, "too short"),
        (7, None),
    ]
    frame(spark, DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, "item_id BIGINT, text STRING", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    result = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
    )
    assert_rows_equal(
        [(doc_id, tokenizer.decode(ids)) for doc_id, ids in result],
        [(1, clean_text), (2, duplicated_text), (5, f"{sensitive_text} [REDACTED]")],
    )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, step):
    docs = documents(spark, make_edge_case_rows())
    result = step(spark, docs, data_dir)
    n_dropped = {"quality_rules": len(make_edge_case_rows()), "near_duplicates": 1}.get(
        name, 0
    )
    assert len(result.collect()) == len(make_edge_case_rows()) - n_dropped
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert step(spark, documents(spark, []), data_dir).collect() == []


def test_n_chars_is_updated_only_for_redacted_texts(spark, data_dir):
    docs = frame(
        spark,
        f"{DOCS_SCHEMA}, n_chars BIGINT",
        [(1, f"é {SECRET}", 27), (2, "clean", None), (3, None, 4)],
    )
    assert_rows_equal(
        redact_secrets(spark, docs, data_dir),
        [(1, "é [REDACTED]", 12), (2, "clean", None), (3, None, 4)],
    )
