"""Queries with a SQL equivalent return the same results as that SQL run in DuckDB."""

import duckdb
import pytest

from tallyweek.llm import queries, queries_sql
from tests.support import assert_rows_equal, collect_rows

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, large_site, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_site.path}/pages.parquet").create_view("pages")
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, large_site.path)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))
