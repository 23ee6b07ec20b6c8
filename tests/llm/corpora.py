"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "block findings measured secrets place unredacted trip token n k size kept step digest record bytes".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x01 nul\x00 \x01",
    "İstanbul ǅ ß ΣΑΣ é KK no break line\u0085next　wide",
    "😀 👩‍👩‍👧 日本語のテキスト、です。 \U0010ffff",
    "a" * 70_000,
    "again and " * 20_000,
]


def words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}x" for _ in range(n)]


def random_prose(rng: random.Random, n: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, n, vocab_size))


def documents(spark, rows):
    """Create a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    return with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case texts, plus a duplicate row and rows with null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[3], (None, EDGE_CASE_TEXTS[5]), (None, None)]


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
