"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory must contain ``documents.parquet`` and ``benchmark.parquet``.
Set TOKENIZER_DIR to the tokenizer directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tapehouse.llm import stages
from tapehouse.llm.inputs import read_table
from tapehouse.llm.staging import stage
from tapehouse.session import get_spark_session

STAGES = [
    ("quality_rules", stages.filter_by_rules),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact_secrets),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the Parquet table of token ids")
    args = parser.parse_args()
    run(get_spark_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
