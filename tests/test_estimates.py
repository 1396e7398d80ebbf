"""Test that sketch estimates stay within error bounds, on real tables and on data too large for exact results."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import expr
import pytest

from tallyfolio.profiling import bookings, columns, queries
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    ORDERS,
    SUPPLIERS,
    TEXT,
)
from tests.support import records, read_rows


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_approximate_profile(spark, request, tables):
    folder = request.getfixturevalue(tables)
    profile_rows = records(queries.profile_tables_approx(spark, folder))
    profile = {(row["table_name"], row["column_name"]): row for row in profile_rows}
    for table in (SUPPLIERS, CLAIMS, ORDERS, LEDGER):
        rows = read_rows(folder, table)
        for column, data_type in table.columns.items():
            stats = profile.pop((table.name, column))
            values = [row[column] for row in rows if row[column] is not None]
            max_bytes = (
                max((len(value.encode()) for value in values), default=None)
                if data_type == TEXT
                else None
            )
            assert (stats["row_count"], stats["null_count"]) == (
                len(rows),
                len(rows) - len(values),
            )
            assert stats["max_bytes"] == max_bytes
            assert stats["distinct_estimate"] == pytest.approx(
                len(set(values)), rel=0.05, abs=2 if values else 0
            )
    assert not profile


def test_frequent_values(spark, folder):
    claims = read_rows(folder, LEGACY_CLAIMS)
    result = records(queries.frequent_values_approx(spark, folder))
    cols = ("supplier_id", "record_locator", "statement_locator")
    counts = Counter(
        (name, str(row[name]).rstrip(" "))
        for row in claims
        for name in cols
        if row[name] is not None
    )
    estimates = {
        (row["column_name"], row["value"]): row["row_estimate"] for row in result
    }
    assert len(estimates) == len(result) and {row["table_rows"] for row in result} == {
        len(claims)
    }
    assert {
        key for key, count in counts.items() if count >= 0.004 * len(claims)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.002 * len(claims) and abs(
            estimate - counts[key]
        ) <= 0.001 * len(claims)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = expr(
        "CASE WHEN id % 250 = 0 THEN 'often' WHEN id % 550 = 1 THEN 'seldom' ELSE string(id) END"
    )
    (row,) = columns.find_frequent_values(
        spark.range(1_000_000), {"text": value}
    ).collect()
    assert row.value == "often" and abs(row.row_estimate - 4000) <= 1000


def test_locator_overlap(spark, folder):
    locators_by_supplier = defaultdict(lambda: ([], []))
    for side, table in enumerate((CLAIMS, ORDERS)):
        for row in read_rows(folder, table):
            if None not in (row["supplier_id"], row["record_locator"]):
                locators_by_supplier[row["supplier_id"]][side].append(
                    row["record_locator"].lower()
                )
    for row in queries.locator_overlap_approx(spark, folder).collect():
        claim_locators, order_locators = locators_by_supplier.pop(row.supplier_id)
        exact = (
            len(set(claim_locators)),
            len(set(order_locators)),
            len(set(claim_locators) & set(order_locators)),
        )
        assert row[1:3] == (len(claim_locators), len(order_locators))
        assert row[3:] == pytest.approx(
            exact, abs=max(2, 0.05 * len({*claim_locators, *order_locators}))
        )
    assert not locators_by_supplier


def test_locator_overlap_for_large_supplier(spark):
    key_exprs = "1L AS supplier_id", "hex(id) AS record_locator"
    claims = spark.range(400_000).selectExpr(*key_exprs)
    orders = spark.range(250_000, 900_000).selectExpr(*key_exprs)
    estimates = bookings.estimate_locator_overlap(claims, orders).first()[3:]
    assert estimates == pytest.approx((400_000, 650_000, 150_000), abs=45_000)


def assert_gap_bounds(
    claims: list[dict], orders: list[dict], estimates: list[dict]
) -> None:
    amounts = defaultdict(list)
    costs = defaultdict(list)
    gaps = defaultdict(list)
    sides = (amounts, claims, "currency", "amount"), (
        costs,
        orders,
        "total_cost_currency",
        "total_cost",
    )
    for cents_by_key, rows, currency_col, amount_col in sides:
        for row in rows:
            key = row["supplier_id"], row[currency_col], row["record_locator"]
            if None not in (*key, row[amount_col]):
                cents_by_key[key].append(int(row[amount_col] * 100))
    for key in amounts.keys() & costs.keys():
        gaps[key[:2]].append(np.subtract.outer(costs[key], amounts[key]).ravel())
    assert len(estimates) == len(gaps) > 0
    for row in estimates:
        exact = np.concatenate(gaps[row["supplier_id"], row["currency"]])
        assert row["pair_count"] == exact.size
        assert (row["min_gap"] * 100, row["max_gap"] * 100) == (
            int(exact.min()),
            int(exact.max()),
        )
        quantiles = [int(row[name] * 100) for name in bookings.QUANTILES]
        assert quantiles == sorted(quantiles)
        for gap, probability in zip(quantiles, bookings.QUANTILES.values()):
            assert gap in exact
            assert (exact <= gap).sum() >= (probability - 0.005) * exact.size - 1
            assert (exact < gap).sum() <= (probability + 0.005) * exact.size + 1


def test_gap_quantiles(spark, folder):
    estimates = records(queries.claim_gap_quantiles_approx(spark, folder))
    assert_gap_bounds(read_rows(folder, CLAIMS), read_rows(folder, ORDERS), estimates)


def test_gap_quantiles_with_placeholders_on_both_sides(spark):
    def make_df(size: int, currency_col: str, amount_col: str):
        return spark.range(size).selectExpr(
            "CASE WHEN id % 40 < 2 THEN id % 40 ELSE 2L END AS supplier_id",
            "if(id % 40 = 0 OR id % 3 = 0, string(id), if(id % 7 = 0, 'TBC', 'TBA')) AS record_locator",
            f"'USD' AS {currency_col}",
            f"CAST(pow(pmod(hash(id, {size}), 3000), 2) / 100 AS DECIMAL(10, 2)) AS {amount_col}",
        )

    claims = make_df(5000, "currency", "amount")
    orders = make_df(4000, "total_cost_currency", "total_cost")
    assert_gap_bounds(
        records(claims),
        records(orders),
        records(bookings.estimate_gap_quantiles(claims, orders)),
    )


def test_hot_key_on_both_sides_stays_within_row_limit_and_error_bounds(spark):
    def make_df(size: int, currency_col: str, amount_col: str):
        amount_expr = f"CAST(pow(pmod(hash(id, {size}), 9000), 2) / 100 AS DECIMAL(10, 2)) AS {amount_col}"
        return spark.range(size).selectExpr(
            "1L AS supplier_id",
            "'TBA' AS record_locator",
            f"'USD' AS {currency_col}",
            amount_expr,
        )

    claims = make_df(9000, "currency", "amount")
    orders = make_df(5000, "total_cost_currency", "total_cost")
    assert bookings.compute_weighted_gaps(claims, orders, stand_ins=500).count() <= 500
    assert_gap_bounds(
        records(claims),
        records(orders),
        records(bookings.estimate_gap_quantiles(claims, orders)),
    )
