"""Helpers to build small tables and to compare results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfolio.definitions import load_sql_definition
from tallyfolio.sources import schemas
from tallyfolio.sources.schemas import INPUT_TABLES, Table

AS_OF = datetime(2025, 1, 1)
EARLIER = AS_OF - timedelta(days=30)

_ARROW_TYPES = {
    schemas.ID: pa.int64(),
    schemas.CODE: pa.int32(),
    schemas.TEXT: pa.string(),
    schemas.MONEY: pa.decimal128(10, 2),
    schemas.TIME: pa.timestamp("us"),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_rows_by_stage(spark) -> dict[int, int]:
    """Return the shuffle write record count of each recent stage from Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(400)
    )
    return {
        (stage := stages.apply(i)).stageId(): stage.shuffleWriteRecords()
        for i in range(stages.size())
    }


def supplier(id=1, percent="5", cap="10", **other) -> dict:
    return {
        "id": id,
        "conciliation_tolerance_perc": percent,
        "conciliation_tolerance_max": cap,
        **other,
    }


def claim(id=1, **other) -> dict:
    """Build a pending claim, valid in either schema, that reconciles with the default order and supplier."""
    defaults = {
        "record_locator": "ABC123",
        "supplier_id": 1,
        "amount": "100",
        "currency": "USD",
    }
    return {
        "id": id,
        **defaults,
        "statement_locator": "S1",
        "status": "PENDING",
        **_audit_timestamps(),
        **other,
    }


def order(id=11, **other) -> dict:
    defaults = {
        "record_locator": "ABC123",
        "supplier_id": 1,
        "total_cost": "100",
        "total_cost_currency": "USD",
    }
    return {
        "id": id,
        **defaults,
        "checkout": EARLIER,
        "status": "PENDING",
        **_audit_timestamps(),
        **other,
    }


def decision(id=1, claim_id=1, order_id=11, status_id=5, **other) -> dict:
    """Build a ledger row that, by default, records payment of the default claim from the default order."""
    defaults = {
        "conciliated_amount": "100",
        "conciliated_amount_currency": "USD",
        "adjustment_amount": "0",
    }
    keys = {
        "id": id,
        "hotel_statement_id": claim_id,
        "payment_order_id": order_id,
        "status_id": status_id,
    }
    return {**keys, **defaults, **_audit_timestamps(), **other}


def message(message_id=1, claim_id=1, **other) -> dict:
    """Build a feed message with a claim version newer than the default claim."""
    keys = {"message_id": message_id, "hotel_statement_id": claim_id}
    return {**claim(modified=AS_OF), **keys, "received": AS_OF, **other}


def _audit_timestamps() -> dict:
    return {"created": EARLIER, "modified": EARLIER}


def to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Missing columns are null, and amounts may be strings."""

    def build_array(column: str, dtype: str) -> pa.Array:
        values = [row.get(column) for row in rows]
        if dtype == schemas.MONEY:
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {column: build_array(column, dtype) for column, dtype in table.columns.items()}
    )


def write_tables(data_dir: Path, table_rows: Iterable[tuple[Table, list[dict]]]) -> str:
    for table, rows in table_rows:
        pq.write_table(to_arrow(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.register(
                table.name, pq.read_table(f"{data_dir}/{table.name}.parquet")
            )
        return connection.sql(query).to_arrow_table()


def records(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def rows(*input_rows: Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in input_rows
    )


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return rows(*(row.values() for row in records(table)))


def collect_column_by_key(rows: DataFrame, key: str, column: str) -> dict:
    pairs = rows.select(key, column).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def assert_matches_sql(
    rows: DataFrame, data_dir: str, query_name: str, ignoring: Iterable[str] = ()
) -> None:
    """Check columns, types and rows against the query's SQL definition."""
    expected = run_sql(data_dir, load_sql_definition(query_name)).drop_columns(
        list(ignoring)
    )
    actual = rows.drop(*ignoring).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected), f"{query_name} on {data_dir}"
