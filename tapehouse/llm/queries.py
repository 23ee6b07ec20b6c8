"""Queries that run each operator with its default settings on the ``NAME.parquet`` tables of a data directory.

Texts and ids are reported as digests, which keeps the results small enough to store and compare.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import aliased_columns
from tapehouse.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lexical_search,
    main_text,
    perplexity,
    quality_rules,
    secret_scan,
    stages,
    substring_dedup,
    token_files,
    warc,
)
from tapehouse.llm.inputs import read_table, tokenizer_path
from tapehouse.llm.staging import stage, filter_by_doc_ids
from tapehouse.llm.token_alignment import Aligner
from tapehouse.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    summary_columns = aliased_columns(
        n_spans="cast(size(removed) AS bigint)", kept_sha256="sha2(kept, 256)"
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark(docs, benchmark, "findings").select(
        "doc_id",
        "findings.n_words",
        "findings.n_hit",
        *aliased_columns(
            n_items="cast(size(findings.item_ids) AS bigint)",
            items_sha256="sha2(array_join(findings.item_ids, ','), 256)",
        ),
        decontamination.is_contaminated(F.col("findings")).alias("contaminated"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on other documents labelled as high quality."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = filter_by_doc_ids(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return perplexity.classify(perplexity.held_out_perplexities(docs, trusted_docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts per kind and a digest of the pattern matches."""

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_kind(kind: str) -> str:
        return f"cast(size(filter(secrets, span -> span.kind = '{kind}')) AS bigint) AS n_{kind}"

    pattern_matches = (
        f"filter(secrets, span -> span.kind != '{secret_scan.RANDOM_KIND}')"
    )
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *map(count_kind, secret_scan.PATTERNS),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_kind(secret_scan.RANDOM_KIND),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and of the decoded text."""
    return stages.tokenize(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger and evaluate each document against the minimal and current policies."""
    ledger_df = stage(
        quality_rules.ledger(read_table(spark, data_dir, "documents")), "quality-ledger"
    )
    return quality_rules.apply_policy(ledger_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.MINIMAL_POLICY.keeps(F.col("failure_bits"))).alias(
            "base_failed"
        ),
        *("kept", "failure_bits", "policy_version"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = main_text.extract_pages(read_table(spark, data_dir, "pages"))
    return articles.select(
        "*", *aliased_columns(n_chars="cast(length(text) AS bigint)")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives, then read back a summary of each page's record."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    return warc.resolve_revisits(warc.read_archives(spark, output_dir)).drop("url")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens, and report how frequent its links are."""
    aligner = Aligner(
        spark, tokenizer_path(stages.BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    )
    aligned = aligner.align(read_table(spark, data_dir, "documents"))
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    aligned = stage(aligned.selectExpr("* EXCEPT (groups)", digest_expr), "alignments")
    totals = aligner.link_totals(aligned, aligner.pair_counts(aligned))
    return totals.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return lexical_search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the third of the corpus marked ``held_out`` excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = "crc32(string(doc_id)) % 3 <=> 1"
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(f"NOT ({is_held_out})"))
    )
    return predictions.select(
        "doc_id",
        *aliased_columns(held_out=is_held_out),
        "lang_pred",
        "score",
        "accepted",
    )
