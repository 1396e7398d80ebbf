"""Tests for archiving, outcome code backfills, and keeping views in sync with commits."""

from datetime import date, timedelta

import pytest

from tallyfolio import Book
from tallyfolio.operators import views
from tallyfolio.plans import archive, backfill, service
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import (
    CLAIMS,
    DECISION_COLUMNS,
    LEDGER,
    ORDERS,
    SUPPLIERS,
)
from tests.support import (
    AS_OF,
    EARLIER,
    assert_matches_sql,
    to_multiset,
    claim,
    collect_column_by_key,
    decision,
    order,
    get_shuffle_rows_by_stage,
    session_settings,
    supplier,
)

TABLES = (CLAIMS, ORDERS, LEDGER)


def test_archiving_preserves_all_rows_and_does_not_affect_reconciliation(
    spark, sample_dir
):
    book = Book.trial_copy(spark, sample_dir)
    rows_before = [to_multiset(df) for df in book.read_all(*TABLES)]
    for _ in range(2):
        archive.archive_settled(book, AS_OF)
        archived = [
            to_multiset(
                book.read(archive.get_archive_table(table)).select(*table.columns)
            )
            for table in TABLES
        ]
        assert (
            all(archived)
            and [
                to_multiset(book.read(table)) + rows
                for table, rows in zip(TABLES, archived)
            ]
            == rows_before
        )
    assert_matches_sql(
        reconcile(book, AS_OF).select(*DECISION_COLUMNS),
        sample_dir,
        "reconcile_claims",
        ignoring=["id"],
    )


def test_archives_only_undisputed_payments_before_cutoff_without_reusing_ids(book_of):
    ledger = [
        decision(90, 1, 1),
        decision(2, 2, 2, created=AS_OF),
        decision(3, 3, 3, created=None),
        *[decision(4, 4, 4), decision(5, 4, None, status_id=4)],
        *[decision(6, 5, 5), decision(7, None, 5, status_id=None)],
        decision(8, 6, 99),
    ]
    claims = [claim(id) for id in range(1, 8)]
    orders = [order(id) for id in range(1, 8)]
    book = book_of(
        (SUPPLIERS, [supplier()]), (CLAIMS, claims), (ORDERS, orders), (LEDGER, ledger)
    )
    archive.archive_settled(book, AS_OF)
    archived_df = archive.get_archive_status(book).filter("archived").drop("archived")
    month = date(2024, 12, 1)
    assert sorted(to_multiset(archived_df)) == [
        (LEDGER.name, 90, 90, month),
        (CLAIMS.name, 1, 90, month),
        (ORDERS.name, 1, 90, month),
    ]
    assert book.version == 1
    assert collect_column_by_key(
        reconcile(book, AS_OF), "hotel_statement_id", "id"
    ) == {7: 91}


@pytest.mark.parametrize(
    ("broadcast_limit", "rows_per_booking"), [("16k", 11), ("-1", 16)]
)
def test_archiving_shuffles_few_rows_per_booking(
    spark, book_of, broadcast_limit, rows_per_booking
):
    ids = range(20_000)
    ledger = [decision(id, id, id, status_id=4 + id % 2) for id in ids]
    book = book_of(
        (CLAIMS, [claim(id) for id in ids]),
        (ORDERS, [order(id) for id in ids]),
        (LEDGER, ledger),
    )
    last_stage = max(get_shuffle_rows_by_stage(spark), default=-1)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        archive.archive_settled(book, AS_OF)
    shuffled_rows = sum(
        rows
        for stage, rows in get_shuffle_rows_by_stage(spark).items()
        if stage > last_stage
    )
    assert shuffled_rows < rows_per_booking * len(ids)
    status_df = archive.get_archive_status(book).selectExpr(
        "id % 2", "archived", "conciliation_id - id"
    )
    assert to_multiset(status_df) == {(0, False, None): 30_000, (1, True, 0): 30_000}


def test_backfill_infers_outcome_codes_from_columns_or_historical_order_state(book_of):
    def make_null_status_decision(id: int, claim_id: int, **overrides) -> dict:
        return decision(id, claim_id, None, None, adjustment_amount=None, **overrides)

    claims = [claim(1, currency="EUR"), claim(2), claim(3, supplier_id=9)]
    orders = [order(11), order(12, created=None, checkout=AS_OF)]
    ledger = [
        make_null_status_decision(1, 1),
        make_null_status_decision(2, 1, created=EARLIER - timedelta(seconds=1)),
        make_null_status_decision(3, 2),
        decision(4, 2, 11, None),
        make_null_status_decision(5, 1),
        decision(6, 2, 12, None, adjustment_amount=None),
        decision(7, 2, 12, 9),
        make_null_status_decision(8, 1),
        make_null_status_decision(9, 3),
        make_null_status_decision(10, 1, created=None),
    ]
    book = book_of(
        (SUPPLIERS, [supplier()]), (CLAIMS, claims), (ORDERS, orders), (LEDGER, ledger)
    )
    other_columns_before = to_multiset(book.read(LEDGER).drop("status_id"))
    for _ in range(2):
        backfill.backfill_outcomes(book)
        status_by_id = collect_column_by_key(book.read(LEDGER), "id", "status_id")
        assert status_by_id == {
            1: 2,
            2: 1,
            3: None,
            4: 5,
            5: 1,
            6: 3,
            7: 9,
            8: 4,
            9: None,
            10: None,
        }
        basis_by_id = collect_column_by_key(
            book.read(backfill.RECOVERED_OUTCOMES), "id", "basis"
        )
        assert basis_by_id == {
            **dict.fromkeys([1, 2, 5, 8], "REPLAY"),
            **dict.fromkeys([4, 6], "COLUMNS"),
        }
        assert sorted(
            row.id for row in book.read(backfill.UNKNOWN_OUTCOMES).collect()
        ) == [3, 9, 10]
        assert to_multiset(book.read(LEDGER).drop("status_id")) == other_columns_before


def test_registered_views_reflect_new_commits_and_ignore_failed_and_trial_runs(
    spark, messy_book, monkeypatch
):
    def assert_views_match(book: Book) -> None:
        claims_df, orders_df, ledger_df = book.read_all(*TABLES)
        assert to_multiset(spark.table("ledger_with_status")) == to_multiset(
            views.ledger_with_status(ledger_df)
        )
        assert to_multiset(spark.table("claims_with_status")) == to_multiset(
            views.claims_with_status(claims_df, ledger_df)
        )
        assert to_multiset(spark.table("orders_with_status")) == to_multiset(
            views.orders_with_status(orders_df, ledger_df)
        )

    def crash_before_commit(*_):
        raise ConnectionError("lost with the run's files written")

    service.rebuild_and_register_views(messy_book)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "create_text", crash_before_commit)
        reconcile(Book(spark, messy_book.location), AS_OF)
    reconcile(Book.trial_copy(spark, messy_book.location), AS_OF)
    assert_views_match(messy_book)

    other_job_book = Book(spark, messy_book.location)
    assert reconcile(other_job_book, AS_OF).count() > 0
    assert_views_match(other_job_book)
