"""Tests for ledger-based jobs: persisted output, idempotency and failure recovery."""

from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.errors import SparkRuntimeException
import pytest

from tallyfolio import Book, outcomes
from tallyfolio.plans import instalments, payments
from tallyfolio.plans.reconcile import backfill_missed_runs, reconcile, retry_claims
from tallyfolio.quality.constraints import RuleViolation
from tallyfolio.reports import queries as reports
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
    assert_matches_sql,
    to_multiset,
    claim,
    collect_column_by_key,
    order,
    records,
    session_settings,
    supplier,
)

JOBS = {
    "reconcile": lambda book: reconcile(book, AS_OF),
    "catch up": lambda book: backfill_missed_runs(
        book, date(2024, 9, 1), date(2025, 1, 1)
    ),
    "retry": lambda book: retry_claims(book, AS_OF),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_is_append_only_and_idempotent(spark, messy_book, job):
    before = to_multiset(messy_book.read(LEDGER))
    appended_count = JOBS[job](messy_book).count()
    after = to_multiset(Book(spark, messy_book.location).read(LEDGER))
    assert not before - after
    last_id = max(row[0] for row in before)
    assert appended_count and sorted(row[0] for row in after - before) == list(
        range(last_id + 1, last_id + appended_count + 1)
    )

    reopened_book = Book(spark, messy_book.location)
    assert JOBS[job](reopened_book).count() == 0
    assert to_multiset(reopened_book.read(LEDGER)) == after


def test_reconcile_excludes_claims_and_orders_already_in_ledger(book_of):
    book = book_of(
        (SUPPLIERS, [supplier()]),
        (
            CLAIMS,
            [
                claim(1),
                claim(2, record_locator="USED"),
                claim(3),
                claim(4, supplier_id=None),
                claim(5),
            ],
        ),
        (ORDERS, [order(12), order(11), order(13, record_locator="USED")]),
        (
            LEDGER,
            [
                {
                    "id": 9_999_999_990,
                    "hotel_statement_id": 3,
                    "status_id": outcomes.CHECKOUT_PENDING,
                },
                {
                    "id": 2,
                    "hotel_statement_id": None,
                    "payment_order_id": 13,
                    "status_id": outcomes.ERROR_TOLERANCE,
                },
            ],
        ),
    )
    appended_df = reconcile(book, AS_OF).select(
        "id", "hotel_statement_id", "payment_order_id", "status_id"
    )
    assert sorted(to_multiset(appended_df)) == [
        (9_999_999_991, 1, 11, 5),
        (9_999_999_992, 2, None, 4),
        (9_999_999_993, 5, 11, 5),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_adjustment_overflow_fails_without_committing(spark, book_of, ansi):
    book = book_of(
        (SUPPLIERS, [supplier()]),
        (CLAIMS, [claim(1), claim(2, record_locator="HUGE", amount="99999999.99")]),
        (ORDERS, [order(11), order(12, record_locator="HUGE", total_cost="-0.01")]),
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SparkRuntimeException, match="adjustment of claim 2"):
            reconcile(book, AS_OF)
    book.refresh()
    assert book.read(LEDGER).count() == 0


def test_result_is_independent_of_partitioning_and_join_strategy(
    spark, messy_book, messy_dir
):
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert_matches_sql(
            reconcile(messy_book, AS_OF).select(*DECISION_COLUMNS),
            messy_dir,
            "reconcile_claims",
        )


def test_clearing_cache_before_commit_does_not_change_result(
    spark, messy_book, messy_dir, monkeypatch
):
    original_commit = messy_book.commit

    def clear_cache_and_commit(*changes, notes):
        spark.catalog.clearCache()
        original_commit(*changes, notes=notes)

    monkeypatch.setattr(messy_book, "commit", clear_cache_and_commit)
    assert_matches_sql(
        reconcile(messy_book, AS_OF).select(*DECISION_COLUMNS),
        messy_dir,
        "reconcile_claims",
    )


def test_backfill_decides_each_claim_in_first_eligible_run(book_of):
    run_time = datetime(2024, 10, 10)
    after_run = run_time + timedelta(seconds=1)
    book = book_of(
        (SUPPLIERS, [supplier()]),
        (
            CLAIMS,
            [
                claim(1, created=None),
                claim(2, created=run_time),
                claim(3, created=after_run),
                claim(4, created=AS_OF),
            ],
        ),
        (
            ORDERS,
            [
                order(12, created=run_time, checkout=after_run),
                order(11, created=after_run, checkout=after_run),
            ],
        ),
    )
    appended_df = backfill_missed_runs(book, date(2024, 10, 1), date(2024, 12, 31))
    assert sorted(
        to_multiset(
            appended_df.select(
                "hotel_statement_id", "status_id", "payment_order_id", "created"
            )
        )
    ) == [
        (1, outcomes.NOT_FOUND, None, datetime(2024, 10, 1)),
        (2, outcomes.CHECKOUT_PENDING, None, run_time),
        (3, outcomes.CONCILIATED, 11, datetime(2024, 10, 11)),
    ]


def test_crashed_run_resumes_after_last_committed_instalment(
    spark, messy_book, messy_dir, monkeypatch
):
    committed = to_multiset(
        instalments.reconcile_in_instalments(
            messy_book, AS_OF, instalments=3, stop_after=1
        )
    )
    assert committed and instalments.count_remaining_instalments(messy_book) == 2

    def crash(*_):
        raise ConnectionError("lost just before publishing")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("tallyfolio.sources.files.Location.create_text", crash)
        instalments.reconcile_in_instalments(Book(spark, messy_book.location), AS_OF)

    reopened_book = Book(spark, messy_book.location)
    assert (
        to_multiset(
            instalments.reconcile_in_instalments(reopened_book, AS_OF, stop_after=0)
        )
        == committed
    )
    appended_df = instalments.reconcile_in_instalments(
        reopened_book, AS_OF + timedelta(days=90)
    )
    assert not committed - to_multiset(appended_df)
    assert_matches_sql(
        appended_df.select(*DECISION_COLUMNS),
        messy_dir,
        "reconcile_claims",
        ignoring=["id"],
    )
    assert collect_column_by_key(reopened_book.read(LEDGER), "id", "status_id")
    assert (
        instalments.reconcile_in_instalments(
            reopened_book, AS_OF, instalments=1
        ).count()
        == 0
    )


def test_resumed_run_skips_claims_decided_by_another_job(messy_book):
    instalments.reconcile_in_instalments(messy_book, AS_OF, instalments=2, stop_after=1)
    assert reconcile(messy_book, AS_OF).count() > 0
    ledger_count = messy_book.read(LEDGER).count()
    instalments.reconcile_in_instalments(messy_book, AS_OF)
    assert messy_book.read(LEDGER).count() == ledger_count


def test_remittance_lines_match_totals_after_overwrite(messy_book):
    payments.write_remittance(messy_book, AS_OF)
    totals = records(payments.write_remittance(messy_book, AS_OF))
    line_totals = Counter()
    for line in records(
        messy_book.read(payments.get_run_table(payments.REMITTANCE_LINES, AS_OF))
    ):
        line_totals[line["supplier_id"], line["currency"]] += line["payable"]
    assert totals and {
        (row["supplier_id"], row["currency"]): row["payable"] for row in totals
    } == dict(line_totals)
    assert all(
        row["payable"] + row["adjustment"] == row["expected_cost"] for row in totals
    )


def collect_output_records(book: Book) -> list[Counter]:
    """Read the run's audit trail, remittance lines and totals directly from Parquet, as an external consumer would."""
    tables = (payments.AUDIT_TRAIL, payments.REMITTANCE_LINES, payments.REMITTANCES)
    tables_by_path = {
        f"{book.location}/{payments.get_run_table(table, AS_OF).name}": table
        for table in tables
    }
    return [
        to_multiset(book.spark.read.parquet(path).select(*table.columns))
        for path, table in tables_by_path.items()
        if Location(book.spark, path).names()
    ]


def test_repeated_writes_do_not_duplicate_output_records(messy_book):
    snapshots = []
    for _ in range(2):
        payments.write_remittance(messy_book, AS_OF)
        payments.write_audit_trail(messy_book, AS_OF)
        snapshots.append(collect_output_records(messy_book))
    payments.reconcile_and_pay(messy_book, AS_OF)
    assert len(snapshots[0]) == 3 and all(
        set(row_counts.values()) == {1} for row_counts in snapshots[0]
    )
    assert snapshots[0] == snapshots[1] == collect_output_records(messy_book)


def test_payment_run_publishes_immutable_outputs_in_one_commit(messy_book, messy_dir):
    for _ in range(2):
        appended_df = payments.reconcile_and_pay(messy_book, AS_OF)
        assert_matches_sql(
            appended_df.select(*DECISION_COLUMNS), messy_dir, "reconcile_claims"
        )
    for write in (payments.write_remittance, payments.write_audit_trail):
        with pytest.raises(RuleViolation, match="final"):
            write(messy_book, AS_OF)
    assert messy_book.version == 1
    assert_matches_sql(
        messy_book.read(payments.get_run_table(payments.REMITTANCES, AS_OF)),
        messy_dir,
        "supplier_remittance",
    )
    assert_matches_sql(
        messy_book.read(payments.get_run_table(payments.AUDIT_TRAIL, AS_OF)),
        messy_dir,
        "audit_trail",
    )


@pytest.mark.parametrize("days_earlier, drafted", [(0, True), (1, True), (0, False)])
def test_rejects_empty_outputs_after_another_job_reconciles(
    book_of, days_earlier, drafted
):
    book = book_of((SUPPLIERS, [supplier()]), (CLAIMS, [claim()]), (ORDERS, [order()]))
    if drafted:
        assert payments.write_remittance(book, AS_OF).count() == 1
    before = collect_output_records(book)
    reconcile(book, AS_OF - timedelta(days=days_earlier))
    for write in (
        payments.write_remittance,
        payments.write_audit_trail,
        payments.reconcile_and_pay,
    ):
        with pytest.raises(RuleViolation, match="final"):
            write(book, AS_OF)
    assert collect_output_records(book) == before


@pytest.mark.parametrize("step, published", [("create_text", 0), ("move_if_there", 1)])
def test_interrupted_payment_run_is_atomic(
    spark, book_of, monkeypatch, step, published
):
    def crash(*_):
        raise ConnectionError("lost the cluster")

    book = book_of((SUPPLIERS, [supplier()]), (CLAIMS, [claim()]), (ORDERS, [order()]))
    book.commit()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, step, crash)
        payments.reconcile_and_pay(book, AS_OF)
    assert collect_output_records(book) == []
    reopened_book = Book(spark, book.location)
    assert (
        reopened_book.read(LEDGER).count(),
        len(collect_output_records(reopened_book)),
    ) == (published, 3 * published)
    assert payments.reconcile_and_pay(reopened_book, AS_OF).count() == 1
    assert [
        row_counts.total() for row_counts in collect_output_records(reopened_book)
    ] == [1, 1, 1]


def test_status_views_expose_run_results_to_sql(spark, book_of):
    book = book_of((SUPPLIERS, [supplier()]), (CLAIMS, [claim()]), (ORDERS, [order()]))
    reconcile(book, AS_OF)
    for view in (
        reports.ledger_with_status,
        reports.claims_with_status,
        reports.orders_with_status,
    ):
        view(spark, book.location)
        assert spark.sql(f"SELECT status, modified FROM {view.__name__}").collect() == [
            ("CONCILIATED", AS_OF)
        ]
