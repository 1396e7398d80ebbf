"""Tests for each report against hand-calculated results, covering nulls, ties and boundary values."""

from datetime import date, datetime, timedelta

from tallyfolio.linkage.queries import (
    statement_conflict_groups,
    supplier_identity_groups,
)
from tallyfolio.plans.queries import compare_rule_versions, migration_status_drift
from tallyfolio.profiling.queries import profile_tables
from tallyfolio.reports import queries
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    ORDERS,
    SUPPLIERS,
)
from tests.support import AS_OF, EARLIER, claim, decision, order, rows, supplier

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)


def test_pending_statements(answer):
    claims = [
        claim(1, status=" PENDING  ", created=AS_OF),
        claim(2, statement_locator="S1   "),
        claim(3, statement_locator="s1", created=None),
        claim(4, statement_locator=None),
        *(
            claim(id, status=status)
            for id, status in enumerate(["pending", "PENDING\t", None], 5)
        ),
    ]
    actual = answer(queries.pending_statements, (LEGACY_CLAIMS, claims))
    assert actual == rows(("S1", 2, EARLIER), ("s1", 1, None), (None, 1, EARLIER))


def test_statement_settlement(answer):
    claims = [
        *[claim(1), claim(2, statement_locator="S1 ", status="CONCILIATED  ")],
        *(
            claim(id, statement_locator="S2", status=status)
            for id, status in enumerate(["PENDING", "WRONG_CURRENCY", None], 3)
        ),
        *[
            claim(6, statement_locator="S3", supplier_id=None),
            claim(7, statement_locator="S3", status="conciliated"),
        ],
        claim(8, statement_locator=None),
    ]
    tables = (
        (SUPPLIERS, [supplier()]),
        (LEGACY_ORDERS, [order()]),
        (LEGACY_CLAIMS, claims),
    )
    assert answer(queries.statement_settlement, *tables) == rows(
        ("S1", 2, 2, 0, 0, 0, 0, "SETTLED"),
        ("S2", 3, 0, 1, 1, 0, 1, "OPEN"),
        ("S3", 2, 0, 0, 0, 1, 1, "BLOCKED"),
    )


def test_double_billed_bookings(answer):
    claims = [
        claim(3),
        claim(
            2,
            record_locator="abc123",
            statement_locator="S1  ",
            amount=None,
            status=" CONCILIATED",
        ),
        claim(4, statement_locator=None, amount="7", status="pending"),
        claim(1, record_locator="ABC123 "),
        *(claim(id, supplier_id=None) for id in (5, 6)),
        *(claim(id, record_locator=None) for id in (7, 8)),
    ]
    assert answer(queries.double_billed_bookings, (LEGACY_CLAIMS, claims)) == rows(
        (1, "abc123", 3, 2, 1, 2, 1, 1)
    )


def test_unclaimed_order_aging(answer):
    orders = [
        order(days, record_locator=None, checkout=AS_OF - timedelta(days))
        for days in (0, 30, 31, 90, 91, 180, 181)
    ]
    orders += [
        order(
            200,
            record_locator="LATER",
            checkout=AS_OF + timedelta(seconds=1),
            total_cost="-5",
        ),
        order(
            201,
            supplier_id=None,
            checkout=None,
            total_cost=None,
            total_cost_currency=None,
        ),
        order(202),
        order(203, record_locator="USED"),
    ]
    tables = (
        (CLAIMS, [claim(1), claim(2, record_locator=None)]),
        (LEDGER, [decision(1, 9, 203, None)]),
        (ORDERS, orders),
    )
    assert answer(queries.unclaimed_order_aging, *tables) == rows(
        *(
            (1, "USD", bucket, 2, 200)
            for bucket in ("DAYS_0_30", "DAYS_31_90", "DAYS_91_180")
        ),
        (1, "USD", "OVER_180", 1, 100),
        (1, "USD", "FUTURE", 1, -5),
        (None, None, "UNKNOWN", 1, 0),
    )


def test_not_found_causes(answer):
    locators = ["ABC123", None, "USED", "THEIRS", "abc123", "DECIDED"]
    claims = [
        *(claim(id, record_locator=locator) for id, locator in enumerate(locators)),
        claim(6, supplier_id=9),
    ]
    booking_keys = [
        ("ABC123", 1),
        ("ABC123", 1),
        ("USED", 2),
        ("USED", 1),
        ("USED", 1),
        ("THEIRS", None),
        ("THEIRS", 2),
        (None, 1),
    ]
    orders = [
        order(id, record_locator=locator, supplier_id=supplier_id)
        for id, (locator, supplier_id) in enumerate(booking_keys, 10)
    ]
    ledger = [decision(id, 5, id) for id in (10, 13, 14)]
    tables = (
        (SUPPLIERS, [supplier()]),
        (CLAIMS, claims),
        (ORDERS, orders),
        (LEDGER, ledger),
    )
    assert answer(queries.not_found_causes, *tables) == rows(
        (1, 1, "NO_LOCATOR", None),
        (2, 1, "ORDER_USED", 13),
        (3, 1, "OTHER_SUPPLIER", 15),
        (4, 1, "UNKNOWN_LOCATOR", None),
    )


def test_claim_backlog_by_day(answer):
    def make_march_timestamp(day: int | None) -> datetime | None:
        return day and datetime(2024, 3, day, 23, 59)

    claims = [
        claim(id, created=make_march_timestamp(day))
        for id, day in enumerate([1, 1, 3, None])
    ]
    decision_days = [(0, 3), (0, 9), (1, None), (2, 2), (3, 9)]
    ledger = [
        decision(id, claim_id, status_id=None, created=make_march_timestamp(day))
        for id, (claim_id, day) in enumerate(decision_days)
    ]
    assert answer(
        queries.claim_backlog_by_day, (CLAIMS, claims), (LEDGER, ledger)
    ) == rows(
        (date(2024, 3, 1), 2, 0, 2, None),
        (date(2024, 3, 2), 0, 0, 2, None),
        (date(2024, 3, 3), 1, 2, 1, 1.0),
    )


def test_locator_coverage(answer):
    claims = [
        claim(id, record_locator=locator)
        for id, locator in enumerate(["É", "é", "B ", None])
    ]
    orders = [
        order(id, record_locator=locator, supplier_id=2)
        for id, locator in enumerate(["É", "B", None])
    ]
    assert answer(
        queries.locator_coverage, (LEGACY_CLAIMS, claims), (LEGACY_ORDERS, orders)
    ) == rows(
        ("é", "BOTH", 2, 1), ("b ", "CLAIMS_ONLY", 1, 0), ("b", "ORDERS_ONLY", 0, 1)
    )


def test_locator_capacity(answer):
    locators = ["abc123", "ZZZZZZ", "000000", "SHORT ", "ÉBC123", "ABC123\n", None]
    claims = [
        claim(id, record_locator=locator, created=AS_OF)
        for id, locator in enumerate(locators)
    ]
    orders = [order(1), order(2, record_locator="UNDATE", created=None)]
    capacity = 36**6
    assert answer(queries.locator_capacity, (CLAIMS, claims), (ORDERS, orders)) == rows(
        (DECEMBER, 1, 1, 1 / capacity, (capacity - 1) / 1),
        (JANUARY, 2, 3, 3 / capacity, (capacity - 3) / 2),
    )


def test_outcome_totals(answer):
    ledger = [
        decision(1, adjustment_amount="-2"),
        decision(2, status_id=3, adjustment_amount=None),
        {"id": 3},
    ]
    assert answer(queries.outcome_totals, (LEDGER, ledger)) == rows(
        ("OUTCOME", "USD", DECEMBER, 5, 1, 1, 100, -2),
        ("OUTCOME", "USD", DECEMBER, 3, 1, 1, 100, 0),
        ("MONTH", "USD", DECEMBER, None, 2, 1, 200, -2),
        ("CURRENCY", "USD", None, None, 2, 1, 200, -2),
        *(
            (level, None, None, None, 1, 0, 0, 0)
            for level in ("OUTCOME", "MONTH", "CURRENCY")
        ),
        ("ALL", None, None, None, 3, 1, None, None),
    )


def test_supplier_balance_by_month(answer):
    claims = [claim(1, amount="70"), claim(2, amount="-20"), claim(3, currency=None)]
    claims += [
        claim(4, amount=None),
        claim(5, supplier_id=None),
        claim(6, created=None),
    ]
    ledger = [
        decision(1, created=AS_OF + timedelta(40)),
        decision(2, created=AS_OF),
        decision(3, 2, created=None),
    ]
    ledger += [decision(4, 3, status_id=3), decision(5, 6)]
    assert answer(
        queries.supplier_balance_by_month, (CLAIMS, claims), (LEDGER, ledger)
    ) == rows(
        (1, "USD", DECEMBER, 50, 0, 50),
        (1, "USD", JANUARY, 0, 70, -20),
        (1, None, DECEMBER, 100, 0, 100),
    )


def test_realized_margin(answer):
    sale_fields = {"total_amount": "120", "total_amount_currency": "USD"}
    orders = [
        order(1, **sale_fields),
        order(2, **sale_fields),
        order(3, supplier_id=9, **sale_fields),
        order(4, total_cost_currency="usd", **sale_fields),
    ]
    ledger_values = [
        (1, 3, "1"),
        (1, 5, "120"),
        (1, 5, "500"),
        (2, 5, "121"),
        (3, 5, "90"),
        (4, 5, "90"),
        (5, 5, None),
        (5, 5, "90"),
    ]
    ledger = [
        decision(id, 1, order_id, status_id, conciliated_amount=amount)
        for id, (order_id, status_id, amount) in enumerate(ledger_values)
    ]
    tables = (
        (SUPPLIERS, [supplier(country="ES")]),
        (ORDERS, [*orders, order(5, **sale_fields)]),
        (LEDGER, ledger),
    )
    assert answer(queries.realized_margin, *tables) == rows(
        ("ES", "USD", DECEMBER, 2, 240, 40, -1, 1),
        (None, "USD", DECEMBER, 1, 120, 20, 30, 0),
    )


def test_tolerance_sweep(answer):
    costs = ["102", "110", "96", None]
    claims = [claim(id, record_locator=str(id)) for id in range(len(costs) + 1)]
    orders = [
        order(id, record_locator=str(id), total_cost=cost)
        for id, cost in enumerate(costs)
    ]
    tables = (SUPPLIERS, [supplier(percent=None)]), (CLAIMS, claims), (ORDERS, orders)
    assert answer(queries.tolerance_sweep, *tables) == rows(
        *(("USD", percent, False, 4, 1, 100, -4) for percent in (0.5, 1, 2)),
        *(("USD", percent, True, 4, 0, 0, 0) for percent in (0.5, 1, 2)),
        *(
            ("USD", percent, two_sided, 4, 2, 200, -2)
            for percent in (5, 10, 20)
            for two_sided in (False, True)
        ),
    )


def test_audit_sample_by_value(answer):
    # With a total of 200, the sampling points fall at cumulative amounts 1, 3, 5 and so on.
    ledger = [
        decision(id, conciliated_amount=amount)
        for id, amount in enumerate(["1", "1", "0", "-5", None, "198"])
    ]
    ledger += [decision(6, status_id=3), decision(7, conciliated_amount_currency=None)]
    assert answer(queries.audit_sample_by_value, (LEDGER, ledger)) == rows(
        (0, 1, "USD", 1, 1, 1), (5, 1, "USD", 198, 200, 99), (7, 1, None, 100, 100, 100)
    )


def test_currency_mismatches(answer):
    claims = [
        claim(1, currency="usd"),
        claim(2, currency="usd", amount=None),
        claim(3, currency=None),
    ]
    claims += [claim(4, record_locator="NONE"), claim(5, currency="EUR")]
    ledger = [
        *(
            decision(id, claim_id, None, 2)
            for id, claim_id in enumerate([1, 1, 2, 3, 4])
        ),
        decision(9, 5, 11),
    ]
    tables = (
        (CLAIMS, claims),
        (ORDERS, [order(12, total_cost_currency="EUR"), order(11, total_cost="80")]),
        (LEDGER, ledger),
    )
    assert answer(queries.currency_mismatches, *tables) == rows(
        (1, "usd", "USD", 2, 100, 160, True), (1, None, "USD", 1, 100, 80, False)
    )


def test_inactive_supplier_exposure(answer):
    suppliers = [
        supplier(id, status=status)
        for id, status in enumerate([" ACTIVE  ", "active ", None, "SUSPENDED"])
    ]
    claims = [
        *(claim(id, supplier_id=id) for id in range(5)),
        claim(5, amount=None),
        claim(6, currency=None, amount="-3"),
    ]
    ledger = [
        decision(1, 1),
        decision(2, 1),
        decision(3, 1, status_id=3),
        decision(4, 3, status_id=None),
    ]
    assert answer(
        queries.inactive_supplier_exposure,
        (SUPPLIERS, suppliers),
        (CLAIMS, claims),
        (LEDGER, ledger),
    ) == rows(
        (1, "USD", "active", 1, 100, 1, 0),
        (1, None, "active", 0, 0, 1, -3),
        (2, "USD", None, 0, 0, 1, 100),
    )


def test_top_disputed_suppliers(answer):
    suppliers = [
        *(supplier(id, country="ES") for id in range(1, 12)),
        supplier(12),
        supplier(13),
    ]
    claims = [
        *(claim(id, supplier_id=id) for id in range(1, 15)),
        claim(20, supplier_id=11),
        claim(21, supplier_id=11),
    ]
    claim_outcomes = [
        *((id, 4) for id in range(1, 15)),
        (20, 2),
        (20, None),
        (21, 5),
        (12, 3),
        (13, 5),
    ]
    ledger = [
        decision(id, claim_id, status_id=status_id)
        for id, (claim_id, status_id) in enumerate(claim_outcomes)
    ]
    assert answer(
        queries.top_disputed_suppliers,
        (SUPPLIERS, suppliers),
        (CLAIMS, claims),
        (LEDGER, ledger),
    ) == rows(
        (11, "ES", 1, 3, 1, 0, 1, 2, 2 / 3),
        *((id, "ES", id + 1, 1, 0, 0, 1, 1, 1.0) for id in range(1, 10)),
        (12, None, 1, 1, 0, 1, 0, 1, 1.0),
    )


def test_migration_status_drift(answer):
    statuses = ["PENDING ", None, " PENDING", "ON_HOLD", "NOT_FOUND", "CONCILIATED"]
    claims = [claim(id, status=status) for id, status in enumerate(statuses)]
    ledger_statuses = [
        (2, "unknown"),
        (3, None),
        (4, "CONCILIATED"),
        (4, " NOT_FOUND"),
        (4, "conciliated"),
        (5, "WRONG_CURRENCY"),
    ]
    ledger = [
        decision(id, claim_id, None, status=status)
        for id, (claim_id, status) in enumerate(ledger_statuses)
    ]
    tables = (
        (LEGACY_CLAIMS, claims),
        (LEGACY_ORDERS, [order(status="CANCELLED")]),
        (LEGACY_LEDGER, ledger),
    )
    assert answer(migration_status_drift, *tables) == rows(
        (LEGACY_CLAIMS.name, 1, None, "PENDING", "REOPENED"),
        (LEGACY_CLAIMS.name, 2, "PENDING", "PENDING", "CLOSED"),
        (LEGACY_CLAIMS.name, 3, "ON_HOLD", "PENDING", "RELABELLED"),
        (LEGACY_CLAIMS.name, 5, "CONCILIATED", "WRONG_CURRENCY", "RELABELLED"),
        (LEGACY_ORDERS.name, 11, "CANCELLED", "PENDING", "REOPENED"),
    )


def test_compare_rule_versions(answer):
    claims = [
        claim(1),
        claim(2, record_locator="lower"),
        claim(3, record_locator="HELD", status="ON_HOLD", amount=None),
        claim(4, record_locator="GONE"),
        claim(5, record_locator="never", statement_locator=None),
    ]
    orders = [
        order(11),
        order(12, record_locator="LOWER"),
        order(14, record_locator="GONE", status="CANCELLED"),
    ]
    tables = (SUPPLIERS, [supplier()]), (LEGACY_CLAIMS, claims), (LEGACY_ORDERS, orders)
    assert answer(compare_rule_versions, *tables) == rows(
        (2, 5, None, 12, None, 100, "USD"),
        (3, None, 4, None, None, None, "USD"),
        (4, 4, 5, None, 14, 100, "USD"),
    )


def test_supplier_identity_groups(answer):
    identities = [
        ("Sol  Mar", "--"),
        (" SOL MAR ", "a-1"),
        ("Luna", "A 1"),
        ("Sól Mar", "-"),
        (" ", None),
        ("", None),
    ]
    suppliers = [
        supplier(id, legal_name=name, tax_payer_id=tax_id)
        for id, (name, tax_id) in enumerate(identities, 1)
    ]
    actual = answer(supplier_identity_groups, (SUPPLIERS, suppliers))
    assert actual == rows(
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)
    )


def test_statement_conflict_groups(answer):
    locator_pairs = [
        ("a", "X"),
        ("Z  ", "x"),
        ("Z", "Y"),
        ("c", "y"),
        ("c", None),
        ("d", None),
        ("d", "X "),
        (None, "X "),
    ]
    claims = [
        claim(id, statement_locator=statement, record_locator=locator)
        for id, (statement, locator) in enumerate(locator_pairs)
    ]
    actual = answer(statement_conflict_groups, (LEGACY_CLAIMS, claims))
    assert actual == rows(
        ("a", "Z", 3, 5), ("Z", "Z", 3, 5), ("c", "Z", 3, 5), ("d", "d", 1, 2)
    )


def test_profile_tables(answer):
    claims = [
        claim(9, amount="-0.5", currency="usd"),
        claim(10, amount="9", currency="USD"),
        claim(11, amount=None),
    ]
    profile = {row[:2]: row[2:] for row in answer(profile_tables, (CLAIMS, claims))}
    assert len(profile) == sum(
        len(table.columns) for table in (SUPPLIERS, CLAIMS, ORDERS, LEDGER)
    )
    assert profile[CLAIMS.name, "id"] == (3, 0, 3, "9", "11")
    assert profile[CLAIMS.name, "amount"] == (3, 1, 2, "-0.50", "9.00")
    assert profile[CLAIMS.name, "currency"] == (3, 0, 2, "USD", "usd")
    assert profile[CLAIMS.name, "created"] == (
        3,
        0,
        1,
        "2024-12-02 00:00:00.000000",
        "2024-12-02 00:00:00.000000",
    )
    assert profile[LEDGER.name, "status_id"] == (0, 0, 0, None, None)
