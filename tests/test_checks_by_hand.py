"""Test each check and audit on small inputs against hand-computed results. All invalid values are synthetic."""

from datetime import timedelta
from decimal import Decimal

from tallyfolio.quality import queries
from tallyfolio.sources.schemas import (
    CLAIM_DUMP,
    CLAIMS,
    FEED,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    ORDER_DUMP,
    ORDERS,
    SUPPLIER_DUMP,
    SUPPLIERS,
)
from tests.support import (
    AS_OF,
    EARLIER,
    claim,
    decision,
    message,
    order,
    rows,
    supplier,
)


def lines(column: str, *values: str | None) -> list[dict]:
    return [
        {"line_no": line_no, column: value} for line_no, value in enumerate(values, 1)
    ]


def test_domain_violations(answer):
    cases = [
        ("id", " 0009999999999 ", None),
        ("id", "10000000000", "OUT_OF_RANGE"),
        ("id", "-1", "BAD_NUMBER"),
        ("supplier_id", "", None),
        ("supplier_id", " ", "BAD_NUMBER"),
        ("amount", "-99999999.994", None),
        ("amount", "-99999999.995", "OUT_OF_RANGE"),
        ("amount", "1e3", "BAD_NUMBER"),
        ("amount", "5.", "BAD_NUMBER"),
        ("created", " 2024-02-29 23:59:59.999999 ", None),
        ("created", "2023-02-29 00:00:00", "BAD_TIME"),
        ("created", "0000-01-01 00:00:00", "BAD_TIME"),
        ("modified", "2024-01-01", "BAD_TIME"),
        ("record_locator", "ÉÉÉ    ", None),
        ("record_locator", "ÉÉÉA", "TOO_LONG"),
        ("status", "x" * 21, None),
    ]
    dump_lines = [
        {"line_no": line_no, column: value}
        for line_no, (column, value, _) in enumerate(cases)
    ]
    actual = answer(
        queries.domain_violations,
        (CLAIM_DUMP.lines, dump_lines),
        (ORDER_DUMP.lines, lines("status", "x" * 21)),
    )
    assert actual == rows(
        *(
            (CLAIM_DUMP.name, line_no, *case)
            for line_no, case in enumerate(cases)
            if case[-1]
        ),
        (ORDER_DUMP.name, 1, "status", "x" * 21, "TOO_LONG"),
    )


def test_primary_key_violations(answer):
    dump_lines = lines(
        "id", "7", " 007 ", None, "", " ", "x", "x", "10000000000", "10000000000", "8"
    )
    actual = answer(
        queries.primary_key_violations,
        (CLAIM_DUMP.lines, dump_lines),
        (ORDER_DUMP.lines, lines("id", "8")),
    )
    assert actual == rows(
        (CLAIM_DUMP.name, 1, "REPEATED_ID", 7, 2),
        (CLAIM_DUMP.name, 2, "REPEATED_ID", 7, 2),
        (CLAIM_DUMP.name, 3, "NULL_ID", None, None),
        (CLAIM_DUMP.name, 4, "NULL_ID", None, None),
    )


def test_foreign_key_violations(answer):
    assert answer(
        queries.foreign_key_violations,
        (SUPPLIER_DUMP.lines, lines("id", "05", "5", "x")),
        (ORDER_DUMP.lines, lines("supplier_id", " 5", "001", "", None, "x")),
        (SUPPLIERS, [supplier(1)]),
        (CLAIMS, [claim(1), claim(2, supplier_id=5), claim(3, supplier_id=None)]),
        (
            LEDGER,
            [
                decision(id, status_id=code)
                for id, code in enumerate([0, 1, 5, 6, None])
            ],
        ),
    ) == rows(
        (ORDER_DUMP.name, 2, "supplier_id", 1),
        (CLAIMS.name, 2, "supplier_id", 5),
        (LEDGER.name, 0, "status_id", 0),
        (LEDGER.name, 3, "status_id", 6),
    )


def test_uppercase_violations(answer):
    claims = [
        claim(id, record_locator=locator)
        for id, locator in enumerate(["ABC", "aBC ", None, "123", "ÄÖ"])
    ]
    actual = answer(
        queries.uppercase_violations,
        (LEGACY_CLAIMS, claims),
        (LEGACY_ORDERS, [order(record_locator="ißé")]),
    )
    assert actual == rows(
        (LEGACY_CLAIMS.name, 1, "aBC ", "ABC "), (LEGACY_ORDERS.name, 11, "ißé", "ISSÉ")
    )


def test_duplicate_locators(answer):
    locators = ["a", "A", "A ", None, None, "A"]
    claims = [
        claim(id, record_locator=locator, supplier_id=id)
        for id, locator in enumerate(locators)
    ]
    actual = answer(
        queries.duplicate_locators,
        (LEGACY_CLAIMS, claims),
        (LEGACY_ORDERS, [order(record_locator="a")]),
    )
    assert actual == rows(
        (LEGACY_CLAIMS.name, 1, "A", 1, 2, 1), (LEGACY_CLAIMS.name, 5, "A", 5, 2, 1)
    )


def test_check_merged_book(answer):
    feed = [
        message(1, 2),
        message(2, 3, record_locator="too long", supplier_id=9),
        message(3, 4, record_locator=None),
    ]
    tables = (SUPPLIERS, [supplier()]), (
        CLAIMS,
        [claim(1), claim(4, record_locator="mended")],
    )
    assert answer(
        queries.check_merged_book,
        *tables,
        (FEED, feed),
        (LEDGER, [decision(status_id=6)]),
    ) == rows(
        (CLAIMS.name, 1, "REPEATED_LOCATOR", "record_locator"),
        (CLAIMS.name, 2, "REPEATED_LOCATOR", "record_locator"),
        (CLAIMS.name, 3, "TOO_LONG", "record_locator"),
        (CLAIMS.name, 3, "NOT_UPPER_CASE", "record_locator"),
        (CLAIMS.name, 3, "UNKNOWN_SUPPLIER", "supplier_id"),
        (LEDGER.name, 1, "UNKNOWN_OUTCOME", "status_id"),
    )


def test_unchecked_approvals(answer):
    claims = [claim(1), claim(2, currency=None), claim(3, currency="US_")]
    orders = [
        order(11),
        order(12, checkout=None, total_cost_currency=None),
        order(13, total_cost_currency="US_"),
    ]
    decision_args = [
        (1, 11, 5),
        (2, 11, 5),
        (3, 11, 5),
        (3, 12, 5),
        (3, 13, 5),
        (2, 11, 3),
        (2, 99, 5),
        (99, 12, 5),
        (2, 11, 5),
    ]
    ledger = [decision(id, *row) for id, row in enumerate(decision_args)]
    assert answer(
        queries.unchecked_approvals,
        (CLAIMS, claims),
        (ORDERS, orders),
        (LEDGER, ledger),
    ) == rows(
        (1, 2, 11, 1, 100, False, True, False),
        (2, 3, 11, 1, 100, False, False, True),
        (3, 3, 12, 1, 100, True, True, False),
        (8, 2, 11, 1, 100, False, True, False),
    )


def test_overpaid_claims(answer):
    payments = [
        ("100", "-4.99"),
        ("100", "-5"),
        ("-100", "-5"),
        ("1000", "-10"),
        ("1000", "-9.99"),
        (None, "-50"),
        ("9", "50"),
    ]
    ledger = [
        decision(id, conciliated_amount=amount, adjustment_amount=adjustment)
        for id, (amount, adjustment) in enumerate(payments)
    ]
    ledger += [
        decision(7, 2, adjustment_amount="-50"),
        decision(8, adjustment_amount="-6", conciliated_amount_currency=None),
    ]
    tables = (SUPPLIERS, [supplier(1), supplier(2, None, None)]), (
        CLAIMS,
        [claim(1), claim(2, supplier_id=2)],
    )
    assert answer(queries.overpaid_claims, *tables, (LEDGER, ledger)) == rows(
        (3, 1, 1, "USD", 1000, 10, 1),
        (1, 1, 1, "USD", 100, 5, 2),
        (2, 1, 1, "USD", -100, 5, 3),
        (8, 1, 1, None, 100, 6, 1),
    )


def test_ledger_integrity_audit(answer):
    ledger = [
        decision(1, 1, 11, 3),
        decision(2, 1, 11),
        decision(3, 2, 11, adjustment_amount="0.01"),
        decision(4, None, None, None),
        decision(5, None, 99),
        decision(6, 3, 12, adjustment_amount=None),
        decision(7, 4, None, 4),
    ]
    tables = (CLAIMS, [claim(id) for id in range(1, 5)]), (
        ORDERS,
        [order(11), order(12)],
    )
    assert answer(queries.ledger_integrity_audit, *tables, (LEDGER, ledger)) == rows(
        (2, "DECIDED_TWICE", 1, 11),
        (3, "PAID_TWICE", 2, 11),
        (3, "UNBALANCED", 2, 11),
        (4, "NO_CLAIM", None, None),
        (4, "NO_OUTCOME", None, None),
        (5, "NO_CLAIM", None, 99),
        (5, "UNKNOWN_ORDER", None, 99),
        (6, "UNBALANCED", 3, 12),
    )


def test_ledger_replay_audit(answer):
    orders = [
        order(11, record_locator="OTHER", supplier_id=9, total_cost="104.99"),
        order(12, total_cost="105"),
        order(13, checkout=EARLIER + timedelta(seconds=1)),
        order(14, total_cost=None, total_cost_currency="EUR"),
    ]
    ledger = [
        decision(1, 1, 11),
        decision(2, 1, 11, 3),
        decision(3, 1, 12),
        decision(4, 1, 13),
        decision(5, 1, 14),
    ]
    ledger += [
        decision(6, 1, 13, created=None),
        decision(7, 1, 13, created=AS_OF),
        decision(8, 1, 11, 2),
        decision(9, 2, 12),
    ]
    tables = (
        (SUPPLIERS, [supplier()]),
        (CLAIMS, [claim(1), claim(2, supplier_id=9)]),
        (ORDERS, orders),
    )
    assert answer(queries.ledger_replay_audit, *tables, (LEDGER, ledger)) == rows(
        (2, 1, 11, 3, 5, Decimal("4.99")),
        (3, 1, 12, 5, 3, 5),
        (4, 1, 13, 5, 1, 0),
        (5, 1, 14, 5, 2, None),
    )
