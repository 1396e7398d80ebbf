"""Migrate a book from the legacy schema to the current one, with dry runs to preview the changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from tallyfolio import outcomes
from tallyfolio.functions.status import outcome_code, status_name
from tallyfolio.operators.decisions import decide_outstanding, build_ledger_rows
from tallyfolio.operators.groups import (
    repartition_for_write,
    find_duplicate_values,
    union_tables,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.statements import STATEMENT_KEY
from tallyfolio.operators.views import latest_outcomes, status_lookup_table
from tallyfolio.plans.legacy import preview_statements
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.quality.constraints import (
    RuleViolation,
    is_not_upper_case,
    require_no_violations,
)
from tallyfolio.session import run_concurrently
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import (
    CLAIMS,
    CODE,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    ORDERS,
    OUTCOME_NAMES,
    SUPPLIERS,
    TEXT,
    Table,
)
from tallyfolio.sources.scratch import materialize

MIGRATED = "MIGRATED"

_TABLE_MIGRATIONS = ((LEGACY_CLAIMS, CLAIMS), (LEGACY_ORDERS, ORDERS))
_MIGRATION_VERSION_KEY = "migrated_in_version"


def get_quarantine_table(legacy_table: Table) -> Table:
    """Return a legacy table's quarantine table, which stores rows with invalid locators unchanged, plus a verdict."""
    return Table(
        f"{legacy_table.name}_held_back", {**legacy_table.columns, "verdict": TEXT}
    )


def drop_statement_locator(rows: DataFrame) -> DataFrame:
    return rows.drop(STATEMENT_KEY)


def drop_status(rows: DataFrame) -> DataFrame:
    return rows.drop("status")


def encode_status(ledger: DataFrame, backfill: bool = True) -> DataFrame:
    """Replace the ledger's outcome names with outcome codes.

    Without ``backfill`` the code is left null, so legacy decisions appear as PENDING in the views.
    """
    status_id = outcome_code(col("status")) if backfill else lit(None).cast(CODE)
    return drop_status(ledger.withColumn("status_id", status_id))


def judge_locators(rows: DataFrame) -> DataFrame:
    """Validate claim or order locators and add a ``verdict`` column. All rows with a duplicate locator fail.

    Duplicate locators are materialized first. There are usually few, and once Spark knows their size it can
    validate the table in a single pass without shuffling it.
    """
    duplicates_df = materialize(
        find_duplicate_values(rows, "record_locator", "id").drop("first")
    )
    verdict = (
        when(is_not_upper_case("record_locator"), "NOT_UPPER_CASE")
        .when(col("copies").isNotNull(), "REPEATED_LOCATOR")
        .otherwise(MIGRATED)
    )
    return lookup_join(rows, duplicates_df, ["record_locator"]).select(
        *rows.columns, verdict.alias("verdict")
    )


def _validate_legacy_tables(book: Book) -> list[DataFrame]:
    return run_concurrently(
        book.spark,
        *(
            partial(judge_locators, book.read(legacy_table))
            for legacy_table, _ in _TABLE_MIGRATIONS
        ),
    )


def _migrate_valid_rows(judged: DataFrame) -> DataFrame:
    return drop_status(
        drop_statement_locator(
            judged.filter(col("verdict") == MIGRATED).drop("verdict")
        )
    )


def migrate(book: Book, strict: bool = False, backfill_status: bool = True) -> None:
    """Copy the book's legacy tables to the current schema and write the outcome lookup table.

    The legacy tables are not modified. Rows whose locator is not uppercase or not unique are quarantined in
    ``<legacy table>_held_back``; with ``strict``, any such row fails the migration instead. The migration can be
    rerun only if the book has not changed since it was migrated.
    """
    if book.notes.get(_MIGRATION_VERSION_KEY, book.version) != book.version:
        raise RuleViolation(
            "The book has changed since it was migrated, and migrating again would undo that"
        )
    ledger = encode_status(
        drop_statement_locator(book.read(LEGACY_LEDGER)), backfill_status
    )
    changes = [
        Replace(LEDGER, ledger),
        Replace(OUTCOME_NAMES, status_lookup_table(book.spark)),
    ]
    for (legacy_table, target_table), validated_df in zip(
        _TABLE_MIGRATIONS, _validate_legacy_tables(book)
    ):
        invalid_df = validated_df.filter(col("verdict") != MIGRATED)
        if strict:
            require_no_violations(
                invalid_df.select("id", "record_locator", "verdict"),
                f"{legacy_table.name} breaks a locator rule",
            )
        changes += [
            Replace(target_table, _migrate_valid_rows(validated_df)),
            Replace(
                get_quarantine_table(legacy_table), repartition_for_write(invalid_df)
            ),
        ]
    book.commit(*changes, notes={_MIGRATION_VERSION_KEY: book.version + 1})


def build_migration_report(book: Book) -> DataFrame:
    """Report the migration result of every legacy row, read from the target and quarantine tables."""
    migrated_verdict = lit(MIGRATED).alias("verdict")
    null_status_id = lit(None).cast(CODE).alias("status_id")
    null_locator = lit(None).cast(TEXT).alias("record_locator")
    reports = {
        LEGACY_LEDGER.name: book.read(LEDGER).select(
            "id", migrated_verdict, null_locator, "status_id"
        )
    }
    for legacy_table, target_table in _TABLE_MIGRATIONS:
        migrated_df = book.read(target_table).select(
            "id", migrated_verdict, "record_locator", null_status_id
        )
        quarantined_df = book.read(get_quarantine_table(legacy_table)).select(
            "id", "verdict", "record_locator", null_status_id
        )
        reports[legacy_table.name] = migrated_df.unionByName(quarantined_df)
    return union_tables(reports)


def cut_over(book: Book, as_of: datetime, strict: bool = False) -> DataFrame:
    """Migrate the book, run the ledger-driven job on the migrated tables, and return the appended rows.

    Migration is skipped if it has already run, so a restart cannot overwrite existing decisions.
    """
    if _MIGRATION_VERSION_KEY not in book.notes:
        migrate(book, strict)
    return reconcile(book, as_of)


def find_status_drift(
    rows: DataFrame, legacy_ledger: DataFrame, foreign_key: str
) -> DataFrame:
    """Find legacy claims or orders whose status differs from the ledger-derived one, and label the ``effect``.

    REOPENED rows would become payable again, CLOSED rows would never be reconciled, and RELABELLED rows would
    only show a different status.
    """
    latest_df = latest_outcomes(encode_status(legacy_ledger), foreign_key)
    joined_df = rows.select("id", trim("status").alias("old_status")).join(
        latest_df, col("id") == col(foreign_key), "left"
    )
    in_ledger = col(foreign_key).isNotNull()
    was_pending = col("old_status").eqNullSafe(outcomes.PENDING)
    ledger_status = status_name(col("status_id"))
    effect = (
        when(~was_pending & ~in_ledger, "REOPENED")
        .when(was_pending & in_ledger, "CLOSED")
        .when(~col("old_status").eqNullSafe(ledger_status), "RELABELLED")
    )
    drift_df = joined_df.select(
        "id", "old_status", ledger_status.alias("ledger_status"), effect.alias("effect")
    )
    return drift_df.filter(col("effect").isNotNull())


def compare_jobs(book: Book, as_of: datetime) -> DataFrame:
    """Return legacy claims that the statement job and the cutover would treat differently, without committing."""

    def select_comparison_columns(decisions_df: DataFrame, prefix: str) -> DataFrame:
        return build_ledger_rows(decisions_df, as_of, "amount", "currency").select(
            "hotel_statement_id",
            col("status_id").alias(f"{prefix}_status_id"),
            col("payment_order_id").alias(f"{prefix}_order_id"),
            struct("amount", "currency").alias(f"{prefix}_claim"),
        )

    claims, orders = map(_migrate_valid_rows, _validate_legacy_tables(book))
    ledger = encode_status(book.read(LEGACY_LEDGER))
    new_df = select_comparison_columns(
        decide_outstanding(claims, orders, book.read(SUPPLIERS), ledger, as_of), "new"
    )
    joined_df = select_comparison_columns(preview_statements(book, as_of), "old").join(
        new_df, "hotel_statement_id", "full"
    )
    return (
        joined_df.filter(
            "NOT (old_status_id <=> new_status_id AND old_order_id <=> new_order_id)"
        )
        .withColumn("claim", coalesce("old_claim", "new_claim"))
        .select(
            "hotel_statement_id",
            "old_status_id",
            "new_status_id",
            "old_order_id",
            "new_order_id",
            "claim.*",
        )
    )
