import os

import pytest

from tallyfolio import Book, build_session
from tallyfolio.sources.schemas import INPUT_TABLES, Table
from tests import messy
from tests.support import to_multiset, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), [(table, []) for table in INPUT_TABLES]
    )


@pytest.fixture
def messy_book(spark, messy_dir, tmp_path) -> Book:
    return Book(spark, str(tmp_path / "book"), messy_dir)


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes (table, rows) pairs to a new directory. Omitted input tables are empty."""

    def make_input_dir(*table_rows: tuple[Table, list[dict]]) -> str:
        rows_by_table = {table.name: rows for table, rows in table_rows}
        input_dir = tmp_path_factory.mktemp("tables")
        return write_tables(
            input_dir,
            [(table, rows_by_table.get(table.name, [])) for table in INPUT_TABLES],
        )

    return make_input_dir


@pytest.fixture
def book_of(spark, folder_of, tmp_path_factory):
    """Return a factory that creates a Book with (table, rows) pairs as its initial data."""
    return lambda *table_rows: Book(
        spark, str(tmp_path_factory.mktemp("book")), folder_of(*table_rows)
    )


@pytest.fixture
def answer(spark, folder_of):
    """Return a function that runs a predefined query on (table, rows) pairs and collects the result as a multiset."""
    return lambda query, *table_rows: to_multiset(query(spark, folder_of(*table_rows)))
