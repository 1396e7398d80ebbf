"""Entry points for running each job against a directory of tables.

Each function works on a copy of the tables in the session's shared checkpoint directory, leaves the
input directory unchanged, and reads its result back from the written output. To modify a real book, call
the job directly or use the CLI.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfolio.closing import (
    ARCHIVE_CUTOFF,
    FIRST_MISSED_RUN,
    LAST_MISSED_RUN,
    RUN_TIME,
)
from tallyfolio.operators.groups import union_tables
from tallyfolio.plans import (
    archive,
    backfill,
    instalments,
    intake,
    legacy,
    locators,
    maintenance,
    migrate,
    payments,
    reconcile,
    reload,
    service,
)
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    DECISION_COLUMNS,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    SETTLEMENT_COLUMNS,
)
from tallyfolio.sources.scratch import new_output_dir, materialize


def reconcile_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile every outstanding claim against its order; return the rows appended to the ledger."""
    return reconcile.reconcile(Book.trial_copy(spark, data_dir), as_of).select(
        *DECISION_COLUMNS
    )


def reconcile_resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Simulate failure recovery: stop a run halfway, restart it, and count the ledger rows per claim."""
    interrupted_book = Book.trial_copy(spark, data_dir)
    instalments.reconcile_in_instalments(
        interrupted_book, as_of, instalments=2, stop_after=1
    )
    resumed_book = Book(spark, interrupted_book.location)
    instalments.reconcile_in_instalments(resumed_book, as_of)
    return instalments.get_run_coverage(resumed_book)


def reconcile_missed_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MISSED_RUN,
    last_day: date = LAST_MISSED_RUN,
) -> DataFrame:
    """Backfill missed nightly runs, reconciling each outstanding claim as of its first eligible run."""
    return reconcile.backfill_missed_runs(
        Book.trial_copy(spark, data_dir), first_day, last_day
    ).select(*DECISION_COLUMNS)


def retry_parked_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Retry claims whose status is checkout pending or not found; return those whose outcome changed."""
    changed_df = reconcile.retry_claims(Book.trial_copy(spark, data_dir), as_of)
    return changed_df.select(
        "hotel_statement_id", "old_status_id", "status_id", *SETTLEMENT_COLUMNS
    )


def audit_trail(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Write a run's audit trail, listing each decision with the claim's matched order."""
    return payments.write_audit_trail(Book.trial_copy(spark, data_dir), as_of)


def supplier_remittance(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate a run's accepted claims into one payment per supplier and currency."""
    return payments.write_remittance(Book.trial_copy(spark, data_dir), as_of)


def reconcile_and_pay(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Commit a run's ledger rows, remittance and audit trail together; return them joined by claim."""
    book = Book.trial_copy(spark, data_dir)
    return payments.build_run_report(
        book, payments.reconcile_and_pay(book, as_of), as_of
    )


def reconcile_legacy_statements(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile each pending legacy statement as a unit; return the new ledger rows."""
    return legacy.reconcile_legacy(Book.trial_copy(spark, data_dir), as_of)


def legacy_audit_trail(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Write a legacy run's audit trail, listing each decision with the claim's matched order."""
    book = Book.trial_copy(spark, data_dir)
    legacy.reconcile_legacy(book, as_of)
    return book.last_appended(legacy.LEGACY_AUDIT_TRAIL).drop("run_time")


def reconcile_statements_exact_case(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the statement job with case-sensitive matching, as used once locators are normalized to uppercase."""
    return legacy.reconcile_legacy(
        Book.trial_copy(spark, data_dir), as_of, ignore_case=False
    )


def reconcile_one_statement(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    statement_locator: str | None = None,
) -> DataFrame:
    """Reconcile one legacy statement, by default the valid statement with the most pending claims."""
    book = Book.trial_copy(spark, data_dir)
    if statement_locator is None:
        statement_locator = legacy.find_largest_pending_statement(book)
    if statement_locator is None:
        return LEGACY_LEDGER.empty(spark)
    return legacy.reconcile_statement(book, statement_locator, as_of)


def reconcile_by_status(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile pending legacy claims individually by exact locator match; return the new ledger rows."""
    return migrate.drop_statement_locator(
        legacy.reconcile_by_status(Book.trial_copy(spark, data_dir), as_of)
    )


def write_back_claim_status(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Merge a statement run's outcomes into the legacy claims table; return the updated table."""
    book = Book.trial_copy(spark, data_dir)
    return legacy.write_back_claims(book, legacy.preview_statements(book, as_of), as_of)


def write_back_order_status(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Mark the legacy orders accepted by a statement run as paid; return the updated table."""
    book = Book.trial_copy(spark, data_dir)
    return legacy.write_back_orders(book, legacy.preview_statements(book, as_of), as_of)


def reload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load suppliers, orders and claims from their text dump; return the load result for each line."""
    return reload.load_tables(
        Book(spark, data_dir), Book(spark, new_output_dir(spark, "book"))
    )


def reload_and_reconcile(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Restore a book from its text dump and reconcile its statements; return the resulting ledger."""
    return reload.load_and_reconcile(
        Book(spark, data_dir), Book(spark, new_output_dir(spark, "book")), as_of
    )


def migrate_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy tables to the current schema; return the migration result for each row."""
    book = Book.trial_copy(spark, data_dir)
    migrate.migrate(book)
    return migrate.build_migration_report(book)


def migrate_and_reconcile(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Migrate the legacy book and run the ledger-driven job on it; return the new ledger rows."""
    return migrate.cut_over(Book.trial_copy(spark, data_dir), as_of).select(
        *DECISION_COLUMNS
    )


def migration_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy claims and orders whose status would change once it is derived from the ledger alone."""
    claims, orders, ledger = Book(spark, data_dir).read_all(
        LEGACY_CLAIMS, LEGACY_ORDERS, LEGACY_LEDGER
    )
    return union_tables(
        {
            LEGACY_CLAIMS.name: migrate.find_status_drift(
                claims, ledger, "hotel_statement_id"
            ),
            LEGACY_ORDERS.name: migrate.find_status_drift(
                orders, ledger, "payment_order_id"
            ),
        }
    )


def compare_rule_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """List the legacy claims that the statement job and the ledger-driven job would treat differently."""
    return migrate.compare_jobs(Book(spark, data_dir), as_of)


def repair_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase and deduplicate legacy locators; return the change log."""
    return locators.repair(Book.trial_copy(spark, data_dir)).drop("repair")


def undo_locator_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair locators, then roll back from the change log; return each row's locator after each step."""
    repaired_book = Book.trial_copy(spark, data_dir)
    locators.repair(repaired_book)
    return locators.undo_repair(
        Book(spark, repaired_book.location), repaired_book.version
    )


def link_orders_to_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the claim id to each legacy order whose locator matches exactly one claim."""
    book = Book.trial_copy(spark, data_dir)
    locators.write_linked_orders(book)
    return book.read(locators.LINKED_ORDERS).select(
        "id", "record_locator", "claim_count", "hotel_statement_id"
    )


def admit_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new claims, enforcing table constraints; return the validation result for each."""
    validated_df = intake.ingest_claims(Book.trial_copy(spark, data_dir))
    return validated_df.select(
        "hotel_statement_id",
        "message_id",
        "record_locator",
        "supplier_id",
        "amount",
        "currency",
        "verdict",
    )


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest versions into the claims table; return it with the action taken per claim."""
    return intake.merge_feed(Book.trial_copy(spark, data_dir))


def merge_feed_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, enforcing table constraints; return every claim with the action taken or rejection reason."""
    return intake.merge_feed_checked(Book.trial_copy(spark, data_dir))


def intake_and_reconcile(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly close: ingest new claims, reconcile outstanding ones, and publish every status."""
    return intake.nightly_close(Book.trial_copy(spark, data_dir), as_of)


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the large tables by their lookup keys and refresh statistics; return control totals."""
    return maintenance.rebuild(Book.trial_copy(spark, data_dir))


def publish_live_book(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the book and register its status views; return their totals before and after a run."""
    book = Book.trial_copy(spark, data_dir)
    service.rebuild_and_register_views(book)
    before_df = materialize(
        service.compute_view_totals(spark).select(lit("BEFORE").alias("stage"), "*")
    )
    reconcile.reconcile(book, as_of)
    return before_df.union(service.compute_view_totals(spark).select(lit("AFTER"), "*"))


def backfill_ledger_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outcome codes left null by a migration; return each ledger row's code and how it was derived."""
    backfilled_df = backfill.backfill_outcomes(Book.trial_copy(spark, data_dir))
    return backfilled_df.select(
        "id", "hotel_statement_id", "payment_order_id", "modified", "status_id", "basis"
    )


def archive_settled_bookings(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive the bookings paid before ``cutoff``; return each row's archive status."""
    book = Book.trial_copy(spark, data_dir)
    archive.archive_settled(book, cutoff)
    return archive.get_archive_status(book)
