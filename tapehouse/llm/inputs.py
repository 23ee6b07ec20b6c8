"""Locate the input tables and tokenizer files used by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    The available tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
    ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
