import duckdb
import pytest

from tapehouse.llm import queries, statements
from tests.support import assert_rows_equal, collect_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.warc_round_trip, statements.WARC_RECORDS),
        (queries.benchmark_search, statements.BENCHMARK_SEARCH),
    ],
    ids=["contamination", "warc", "search"],
)
def test_query_matches_duckdb_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    actual = query(spark, data_dir)
    expected = connection.sql(statement).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_tuples(expected))
