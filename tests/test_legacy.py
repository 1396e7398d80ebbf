"""Test the legacy-schema jobs against a reference model that processes claims sequentially."""

from fnmatch import fnmatchcase
from functools import partial

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pytest

from tallyfolio import Book
from tallyfolio.plans import legacy
from tallyfolio.quality.constraints import RuleViolation
from tallyfolio.sources.schemas import (
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    SUPPLIERS,
)
from tests import messy
from tests.support import (
    AS_OF,
    EARLIER,
    assert_matches_sql,
    to_multiset,
    claim,
    collect_column_by_key,
    order,
    records,
    supplier,
)

LEGACY_TABLES = (LEGACY_CLAIMS, LEGACY_ORDERS, LEGACY_LEDGER)


def get_expected_status(claim_row: dict, order_row: dict, supplier_row: dict) -> str:
    if order_row["checkout"] and order_row["checkout"] > AS_OF:
        return "CHECKOUT_PENDING"
    if None not in (claim_row["currency"], order_row["total_cost_currency"]):
        pattern = claim_row["currency"].ljust(3).translate(str.maketrans("_%", "?*"))
        if not fnmatchcase(order_row["total_cost_currency"].ljust(3), pattern):
            return "WRONG_CURRENCY"
    amount = claim_row["amount"]
    cost = order_row["total_cost"]
    percent = supplier_row["conciliation_tolerance_perc"]
    cap = supplier_row["conciliation_tolerance_max"]
    if None in (amount, cost, percent, cap):
        return "ERROR_TOLERANCE"
    return (
        "CONCILIATED"
        if cost - amount < min(amount * percent / 100, cap)
        else "ERROR_TOLERANCE"
    )


def run_reference_model(
    claims: list[dict], orders: list[dict], suppliers: list[dict], normalize_locator
) -> None:
    """Update claim and order statuses in place, processing claims in (statement locator, ID) order."""
    suppliers_by_id = {row["id"]: row for row in suppliers}

    def filter_pending(rows):
        return [row for row in rows if (row["status"] or "").strip(" ") == "PENDING"]

    def get_join_key(row):
        return row["record_locator"] is not None and (
            row["supplier_id"],
            normalize_locator(row["record_locator"]),
        )

    def find_orders(claim_row):
        return [
            row
            for row in filter_pending(orders)
            if get_join_key(row) and get_join_key(row) == get_join_key(claim_row)
        ]

    eligible_claims = [
        row for row in filter_pending(claims) if row["statement_locator"] is not None
    ]
    queue = sorted(
        (row["statement_locator"].rstrip(" "), row["id"], row)
        for row in eligible_claims
    )
    skipped = {
        statement
        for statement, _, row in queue
        if row["supplier_id"] not in suppliers_by_id or len(find_orders(row)) > 1
    }
    for claim_row in (row for statement, _, row in queue if statement not in skipped):
        claim_row["status"] = "NOT_FOUND"
        for order_row in find_orders(claim_row):
            claim_row.update(
                status=get_expected_status(
                    claim_row, order_row, suppliers_by_id[claim_row["supplier_id"]]
                ),
                modified=AS_OF,
            )
            if claim_row["status"] == "CONCILIATED":
                order_row.update(status="CONCILIATED", modified=AS_OF)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(seed=st.integers(0, 10**6), ignore_case=st.booleans())
def test_stored_tables_match_reference_model(spark, book_of, seed, ignore_case):
    book = book_of(*messy.tables(seed))
    claims, orders, suppliers = map(
        records, book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS, SUPPLIERS)
    )
    run_reference_model(claims, orders, suppliers, str.lower if ignore_case else str)
    legacy.reconcile_legacy(book, AS_OF, ignore_case)
    reopened_book = Book(spark, book.location)
    for table, expected in ((LEGACY_CLAIMS, claims), (LEGACY_ORDERS, orders)):
        assert records(reopened_book.read(table).orderBy("id")) == sorted(
            expected, key=lambda row: row["id"]
        )


def test_order_remains_available_after_dispute_but_not_after_payment(book_of):
    claims = [
        claim(3, amount="50"),
        claim(4, record_locator="abc123"),
        claim(5),
        claim(1, statement_locator="S2"),
    ]
    book = book_of(
        (SUPPLIERS, [supplier()]), (LEGACY_CLAIMS, claims), (LEGACY_ORDERS, [order()])
    )
    new_entries = legacy.reconcile_legacy(book, AS_OF)
    statuses = collect_column_by_key(new_entries, "hotel_statement_id", "status")
    assert statuses == {
        3: "ERROR_TOLERANCE",
        4: "CONCILIATED",
        5: "NOT_FOUND",
        1: "NOT_FOUND",
    }
    assert collect_column_by_key(book.read(LEGACY_CLAIMS), "id", "modified") == {
        3: AS_OF,
        4: AS_OF,
        5: EARLIER,
        1: EARLIER,
    }


@pytest.mark.parametrize("job", [legacy.reconcile_legacy, legacy.reconcile_by_status])
def test_job_updates_tables_atomically_and_is_idempotent(spark, messy_book, job):
    before = [to_multiset(df) for df in messy_book.read_all(*LEGACY_TABLES)]
    job(messy_book, AS_OF)
    reopened_book = Book(spark, messy_book.location)
    after = [to_multiset(df) for df in reopened_book.read_all(*LEGACY_TABLES)]
    assert reopened_book.version == 1 and all(
        old != new for old, new in zip(before, after)
    )
    assert (
        "SEVERAL_ORDERS"
        in collect_column_by_key(
            reopened_book.read(legacy.LOOKUP_FAILURES), "hotel_statement_id", "reason"
        ).values()
    )
    assert job(reopened_book, AS_OF).count() == 0
    assert [to_multiset(df) for df in reopened_book.read_all(*LEGACY_TABLES)] == after


@pytest.mark.parametrize(
    "job",
    [
        legacy.reconcile_legacy,
        legacy.reconcile_by_status,
        partial(legacy.reconcile_statement, statement_locator="S1"),
    ],
)
def test_audit_trail_records_each_decision_once_with_matched_order(book_of, job):
    claims = [
        claim(1, currency="EUR"),
        claim(2),
        claim(3, statement_locator="S1  "),
        claim(4, record_locator=None),
    ]
    book = book_of(
        (SUPPLIERS, [supplier()]), (LEGACY_CLAIMS, claims), (LEGACY_ORDERS, [order()])
    )
    for _ in range(2):
        job(book, as_of=AS_OF)
        assert sorted(book.read(legacy.LEGACY_AUDIT_TRAIL).collect()) == [
            (1, "S1", 1, "ABC123", 11, "Wrong Currency", AS_OF),
            (2, "S1", 1, "ABC123", 11, "Conciliated", AS_OF),
            (3, "S1", 1, "ABC123", None, "Not Found", AS_OF),
            (4, "S1", 1, None, None, "Not Found", AS_OF),
        ]


def test_skipped_statements_are_reported_or_raise_in_strict_mode(messy_book, messy_dir):
    with pytest.raises(RuleViolation):
        legacy.reconcile_legacy(messy_book, AS_OF, strict=True)
    assert messy_book.version == 0
    legacy.reconcile_legacy(messy_book, AS_OF)
    assert_matches_sql(
        messy_book.read(legacy.LOOKUP_FAILURES), messy_dir, "lookup_failures"
    )


def test_reconcile_statement_is_atomic(book_of):
    claims = [claim(1), claim(2, supplier_id=None)]
    claims += [claim(3, statement_locator="S2   "), claim(4, statement_locator="S22")]
    book = book_of(
        (SUPPLIERS, [supplier()]), (LEGACY_CLAIMS, claims), (LEGACY_ORDERS, [order()])
    )
    with pytest.raises(RuleViolation, match="NO_SUPPLIER"):
        legacy.reconcile_statement(book, "S1", AS_OF)
    assert book.version == 0
    new_entries = legacy.reconcile_statement(book, "S2 ", AS_OF)
    assert collect_column_by_key(
        new_entries, "hotel_statement_id", "statement_locator"
    ) == {3: "S2"}
    assert legacy.reconcile_statement(book, "S2", AS_OF).count() == 0
    statuses = collect_column_by_key(book.read(LEGACY_CLAIMS), "id", "status")
    assert statuses == {1: "PENDING", 2: "PENDING", 3: "CONCILIATED", 4: "PENDING"}
    assert collect_column_by_key(book.read(LEGACY_ORDERS), "id", "status") == {
        11: "CONCILIATED"
    }


@pytest.mark.parametrize(
    "write_back", [legacy.write_back_claims, legacy.write_back_orders]
)
def test_write_back_is_idempotent(messy_book, write_back):
    decisions = legacy.preview_statements(messy_book, AS_OF)
    assert to_multiset(write_back(messy_book, decisions, AS_OF)) == to_multiset(
        write_back(messy_book, decisions, AS_OF)
    )
