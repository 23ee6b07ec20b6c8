"""Pipeline stages that wrap the operators. Each takes a SparkSession, a documents DataFrame and the data directory.

All stages except ``tokenize`` preserve the input columns, and extra input columns never collide with temporary ones.
Null texts are treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import decontamination, jaccard_join, quality_rules, secret_scan
from tapehouse.llm.bpe import ByteBpe
from tapehouse.llm.inputs import read_table, tokenizer_path
from tapehouse.llm.staging import unique_column_name

BYTE_TOKENIZER = "byte_bpe_50k.json"


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text."""
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates, and all rows with a null id."""
    return jaccard_join.deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with the benchmark table in ``data_dir``."""
    return decontamination.drop_contaminated_documents(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Update ``n_chars``, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact(docs)
    original_text_col = unique_column_name(docs, "unredacted")
    redacted_df = secret_scan.redact(docs.withColumn(original_text_col, F.col("text")))
    redacted_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), redacted_length
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the token ids and decoded text, and ``token_ids`` per row."""
    tokenizer = ByteBpe(spark, tokenizer_path(BYTE_TOKENIZER))
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "cast(size(trip.token_ids) AS bigint) AS n_tokens",
        "trip.ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.token_ids",
    )
