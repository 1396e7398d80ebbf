"""Tests for the five reconciliation rules: precedence, boundary values and null handling."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, like, lit, pmod, substring
import pytest

from tallyfolio import Book, outcomes
from tallyfolio.functions.rules import is_currency_mismatch
from tallyfolio.functions.times import to_time_column
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.sources.schemas import CLAIMS, LEDGER, ORDERS, SUPPLIERS
from tests.support import AS_OF, claim, order, records, supplier, write_tables

JUST_AFTER_AS_OF = AS_OF + timedelta(microseconds=1)

# Each case is (claim overrides, order overrides, supplier overrides, expected outcome, expected adjustment).
CASES = {
    "exact match": ({}, {}, {}, "CONCILIATED", "0"),
    "just inside the percentage": (
        {},
        {"total_cost": "104.99"},
        {},
        "CONCILIATED",
        "4.99",
    ),
    "on the percentage": ({}, {"total_cost": "105"}, {}, "ERROR_TOLERANCE", None),
    "just inside the cap": (
        {"amount": "1000"},
        {"total_cost": "1009.99"},
        {},
        "CONCILIATED",
        "9.99",
    ),
    "on the cap": (
        {"amount": "1000"},
        {"total_cost": "1010"},
        {},
        "ERROR_TOLERANCE",
        None,
    ),
    "tenfold over-claim": ({"amount": "1000"}, {}, {}, "CONCILIATED", "-900"),
    "zero tolerance": ({}, {}, {"percent": "0"}, "ERROR_TOLERANCE", None),
    "bound that floating point misses": (
        {},
        {"total_cost": "107"},
        {"percent": "7"},
        "ERROR_TOLERANCE",
        None,
    ),
    "refund": ({"amount": "-100"}, {"total_cost": "-100"}, {}, "ERROR_TOLERANCE", None),
    "guest's price is ignored": (
        {},
        {"total_amount": "999", "total_amount_currency": "ARS"},
        {},
        "CONCILIATED",
        "0",
    ),
    "inactive supplier": ({}, {}, {"status": "INACTIVE"}, "CONCILIATED", "0"),
    "other locator": (
        {"currency": "EUR"},
        {"record_locator": "XYZ789"},
        {},
        "NOT_FOUND",
        None,
    ),
    "other case": ({"record_locator": "abc123"}, {}, {}, "NOT_FOUND", None),
    "other supplier": ({}, {"supplier_id": -1}, {}, "NOT_FOUND", None),
    "null locators": (
        {"record_locator": None},
        {"record_locator": None},
        {},
        "NOT_FOUND",
        None,
    ),
    "checkout before currency": (
        {"currency": "EUR"},
        {"checkout": JUST_AFTER_AS_OF},
        {},
        "CHECKOUT_PENDING",
        None,
    ),
    "checkout at run time": ({}, {"checkout": AS_OF}, {}, "CONCILIATED", "0"),
    "currency before tolerance": (
        {"currency": "EUR"},
        {"total_cost": "200"},
        {},
        "WRONG_CURRENCY",
        None,
    ),
    "currency in lower case": ({"currency": "usd"}, {}, {}, "WRONG_CURRENCY", None),
    "one-character wildcard": ({"currency": "US_"}, {}, {}, "CONCILIATED", "0"),
    "any-length wildcard": ({"currency": "%%D"}, {}, {}, "CONCILIATED", "0"),
    "short pattern is padded": ({"currency": "U%"}, {}, {}, "WRONG_CURRENCY", None),
    "short codes are padded": (
        {"currency": "€"},
        {"total_cost_currency": "€  "},
        {},
        "CONCILIATED",
        "0",
    ),
    "long code is not cut": ({"currency": "USDX"}, {}, {}, "WRONG_CURRENCY", None),
    "backslash escapes nothing": (
        {"currency": "U\\_"},
        {"total_cost_currency": "U\\D"},
        {},
        "CONCILIATED",
        "0",
    ),
    "dot is no wildcard": ({"currency": "U.D"}, {}, {}, "WRONG_CURRENCY", None),
    "many wildcards": (
        {"currency": "%a" * 20 + "b"},
        {"total_cost_currency": "a" * 60},
        {},
        "WRONG_CURRENCY",
        None,
    ),
    "blank currency": ({"currency": ""}, {}, {}, "WRONG_CURRENCY", None),
    "null currency": ({"currency": None}, {}, {}, "CONCILIATED", "0"),
    "null checkout": ({}, {"checkout": None}, {}, "CONCILIATED", "0"),
    "null amount": ({"amount": None}, {}, {}, "ERROR_TOLERANCE", None),
    "null cost": ({}, {"total_cost": None}, {}, "ERROR_TOLERANCE", None),
    "null cap": ({}, {}, {"cap": None}, "ERROR_TOLERANCE", None),
}


@pytest.fixture(scope="module")
def decisions(spark, tmp_path_factory) -> dict[str, dict]:
    """Reconcile all cases in one run, with one supplier per case, and return the ledger rows by case name."""
    indexed_cases = list(enumerate(CASES.values()))
    tables = [
        (
            CLAIMS,
            [claim(n, **{"supplier_id": n, **case[0]}) for n, case in indexed_cases],
        ),
        (
            ORDERS,
            [order(n, **{"supplier_id": n, **case[1]}) for n, case in indexed_cases],
        ),
        (SUPPLIERS, [supplier(n, **case[2]) for n, case in indexed_cases]),
        (LEDGER, []),
    ]
    book = Book.trial_copy(
        spark, write_tables(tmp_path_factory.mktemp("cases"), tables)
    )
    return {
        list(CASES)[row["hotel_statement_id"]]: row
        for row in records(reconcile(book, AS_OF))
    }


@pytest.mark.parametrize("case", CASES)
def test_outcome_and_ledger_columns(decisions, case):
    claim_overrides, _, _, outcome, adjustment = CASES[case]
    row = decisions[case]
    input_claim = claim(**claim_overrides)
    tolerance_checked = outcome in ("CONCILIATED", "ERROR_TOLERANCE")
    assert outcomes.NAMES[row["status_id"]] == outcome
    assert row["payment_order_id"] == (
        row["hotel_statement_id"] if tolerance_checked else None
    )
    assert row["conciliated_amount"] == (
        Decimal(input_claim["amount"])
        if tolerance_checked and input_claim["amount"]
        else None
    )
    assert row["conciliated_amount_currency"] == (
        input_claim["currency"] if tolerance_checked else None
    )
    assert row["adjustment_amount"] == (adjustment and Decimal(adjustment))
    assert row["adjustment_amount_currency"] == (
        input_claim["currency"] if adjustment else None
    )
    assert row["created"] == row["modified"] == AS_OF


def test_currency_patterns_follow_sql_like_semantics(spark):
    def generate_string(seed: int, alphabet: str) -> Column:
        chars = [
            substring(lit(alphabet), pmod(F.hash("id", lit(seed + n)), 9) + 1, 1)
            for n in range(5)
        ]
        return substring(concat(*chars), 1, pmod(F.hash("id", lit(-seed)), 3) + 3)

    pairs_df = spark.range(200_000).select(
        generate_string(10, "aab.\\$\n€_").alias("text"),
        generate_string(20, "a.\\$_%%%]").alias("pattern"),
    )
    matches_like = like("text", "pattern", lit("!"))
    match_counts = (
        pairs_df.groupBy(
            matches_like, ~is_currency_mismatch(col("text"), col("pattern"))
        )
        .count()
        .collect()
    )
    assert {row[:2] for row in match_counts} == {(True, True), (False, False)}


def test_rejects_timezone_aware_run_time(spark):
    with pytest.raises(ValueError, match="without a zone"):
        to_time_column(datetime(2025, 1, 1, tzinfo=timezone.utc))
