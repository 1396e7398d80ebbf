"""Test invariants for any book whose locators are uppercase and unique, as the table constraints require."""

from pyspark.sql.functions import col
import pytest

from tallyfolio import outcomes
from tallyfolio.plans import legacy
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.quality import audits
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    ORDERS,
    SETTLEMENT_COLUMNS,
    SUPPLIERS,
)
from tests import messy
from tests.support import AS_OF, to_multiset, collect_column_by_key


@pytest.fixture(params=[21, 22])
def clean_book(request, book_of) -> Book:
    """Build the same pending claims and orders in both schemas, with edge-case values, valid keys and no ledger."""
    tables = {table.name: rows for table, rows in messy.tables(request.param)}
    supplier_ids = {row["id"] for row in tables[SUPPLIERS.name]}

    def clean_rows(rows: list[dict]) -> list[dict]:
        deduplicated = {
            (row["record_locator"] or "").upper(): row
            for row in rows
            if row["supplier_id"] in supplier_ids
        }
        overrides = {"status": "PENDING", "statement_locator": "S"}
        return [
            {**row, **overrides, "record_locator": locator}
            for locator, row in deduplicated.items()
        ]

    claims = clean_rows(tables[CLAIMS.name])
    orders = clean_rows(tables[ORDERS.name])
    return book_of(
        (SUPPLIERS, tables[SUPPLIERS.name]),
        *((table, claims) for table in (CLAIMS, LEGACY_CLAIMS)),
        *((table, orders) for table in (ORDERS, LEGACY_ORDERS)),
    )


def test_current_and_legacy_jobs_produce_same_results(clean_book):
    current_df = reconcile(clean_book, AS_OF)
    statuses = {
        id: outcomes.NAMES[code]
        for id, code in collect_column_by_key(
            current_df, "hotel_statement_id", "status_id"
        ).items()
    }
    assert set(statuses.values()) == set(outcomes.NAMES.values())
    for job in (legacy.reconcile_legacy, legacy.reconcile_by_status):
        legacy_df = job(Book.trial_copy(clean_book.spark, clean_book.location), AS_OF)
        assert (
            collect_column_by_key(legacy_df, "hotel_statement_id", "status") == statuses
        )
        assert to_multiset(legacy_df.select("id", *SETTLEMENT_COLUMNS)) == to_multiset(
            current_df.select("id", *SETTLEMENT_COLUMNS)
        )


def test_incremental_runs_match_full_run_and_pass_audits(clean_book):
    claims = clean_book.read(CLAIMS)
    in_first_batch = col("id") < 2_200_000_600
    full_run_entries = to_multiset(reconcile(clean_book, AS_OF))
    clean_book.commit(
        Replace(LEDGER, LEDGER.empty(clean_book.spark)),
        Replace(CLAIMS, claims.filter(in_first_batch)),
    )
    assert 0 < reconcile(clean_book, AS_OF).count() < claims.count()
    clean_book.commit(Append(CLAIMS, claims.filter(~in_first_batch)))
    reconcile(clean_book, AS_OF)

    ledger, orders, suppliers = clean_book.read_all(LEDGER, ORDERS, SUPPLIERS)
    assert (
        to_multiset(ledger) == full_run_entries
        and len(full_run_entries) == claims.count()
    )
    assert audits.find_integrity_violations(ledger, claims, orders).isEmpty()
    assert audits.find_replay_differences(ledger, claims, orders, suppliers).isEmpty()
