"""Test that every query with a SQL definition returns the same results as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfolio.catalog import discover_queries
from tallyfolio.definitions import has_sql_definition
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, messy_dir, empty_dir, name):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)

    # View names are session-scoped, so only one book can be live at a time.
    with ThreadPoolExecutor(1 if name == "publish_live_book" else 3) as pool:
        list(pool.map(check_dataset, [sample_dir, messy_dir, empty_dir]))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in QUERIES_WITH_SQL and name != "profile_tables_approx"
    ],
)
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
