"""Test locator repair, order linking and migration of a legacy-schema book."""

import pytest

from tallyfolio import Book, outcomes
from tallyfolio.operators.views import claims_with_status
from tallyfolio.plans import legacy, locators, migrate
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.quality.constraints import RuleViolation
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    ORDERS,
    OUTCOME_NAMES,
    SUPPLIERS,
)
from tests.support import (
    AS_OF,
    to_multiset,
    claim,
    collect_column_by_key,
    order,
    supplier,
)


def test_every_row_is_migrated_or_quarantined_unchanged(messy_book):
    for _ in range(2):
        migrate.migrate(messy_book)
        for legacy_table, table in ((LEGACY_CLAIMS, CLAIMS), (LEGACY_ORDERS, ORDERS)):
            dfs = messy_book.read_all(
                legacy_table, table, migrate.get_quarantine_table(legacy_table)
            )
            source, migrated, quarantined = (
                to_multiset(df.select(*table.columns)) for df in dfs
            )
            assert migrated and quarantined and migrated + quarantined == source
    legacy_ledger = messy_book.read(LEGACY_LEDGER).drop("statement_locator", "status")
    assert to_multiset(messy_book.read(LEDGER).drop("status_id")) == to_multiset(
        legacy_ledger
    )
    assert (
        collect_column_by_key(messy_book.read(OUTCOME_NAMES), "id", "name")
        == outcomes.NAMES
    )


def test_strict_migration_succeeds_only_after_repair(messy_book):
    with pytest.raises(RuleViolation):
        migrate.migrate(messy_book, strict=True)
    assert messy_book.version == 0
    locators.repair(messy_book)
    migrate.migrate(messy_book, strict=True)
    assert (
        messy_book.read(CLAIMS).count() == messy_book.read(LEGACY_CLAIMS).count() == 600
    )


def test_repair_is_complete_and_reversible(messy_book):
    before = [
        to_multiset(df) for df in messy_book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS)
    ]
    repair_id = locators.repair(messy_book).first().repair
    assert locators.repair(messy_book).count() == 0
    locators.undo_repair(messy_book, repair_id)
    assert [
        to_multiset(df) for df in messy_book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS)
    ] == before


def test_repair_uses_unicode_uppercase_mapping(book_of):
    raw_locators = {1: "straß", 2: "STRASS", 3: "ıi"}
    book = book_of(
        (
            LEGACY_CLAIMS,
            [claim(id, record_locator=locator) for id, locator in raw_locators.items()],
        )
    )
    assert collect_column_by_key(locators.repair(book), "id", "new_locator") == {
        1: "STRASS",
        2: None,
        3: "II",
    }


def test_cutover_rerun_preserves_decisions(spark, messy_book):
    new_entry_count = migrate.cut_over(messy_book, AS_OF).count()
    reopened_book = Book(spark, messy_book.location)
    assert new_entry_count > 0 and migrate.cut_over(reopened_book, AS_OF).count() == 0
    assert (
        reopened_book.read(LEDGER).count()
        == reopened_book.read(LEGACY_LEDGER).count() + new_entry_count
    )
    with pytest.raises(RuleViolation, match="since it was migrated"):
        migrate.migrate(reopened_book)


@pytest.mark.parametrize(
    "backfill, status", [(True, "CONCILIATED"), (False, "PENDING")]
)
def test_claims_reconciled_by_legacy_job_are_not_reprocessed(book_of, backfill, status):
    book = book_of(
        (SUPPLIERS, [supplier()]),
        (LEGACY_CLAIMS, [claim()]),
        (LEGACY_ORDERS, [order()]),
    )
    legacy.reconcile_legacy(book, AS_OF)
    migrate.migrate(book, backfill_status=backfill)
    assert reconcile(book, AS_OF).count() == 0
    assert collect_column_by_key(
        claims_with_status(*book.read_all(CLAIMS, LEDGER)), "id", "status"
    ) == {1: status}


def test_orders_matching_multiple_claims_are_reported_and_not_linked(book_of):
    claims = [
        claim(1),
        claim(2, record_locator="abc123", supplier_id=2),
        claim(3, record_locator="once"),
    ]
    book = book_of(
        (LEGACY_CLAIMS, claims),
        (LEGACY_ORDERS, [order(11), order(12, record_locator="ONCE")]),
    )
    assert collect_column_by_key(
        locators.write_linked_orders(book), "id", "claim_count"
    ) == {11: 2}
    assert collect_column_by_key(
        book.read(locators.LINKED_ORDERS), "id", "hotel_statement_id"
    ) == {11: None, 12: 3}
