"""CLI command handlers. Each returns the DataFrame to display, if any, and its docstring is the command's help text."""

import argparse
import inspect

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallyfolio.catalog import discover_queries
from tallyfolio.functions.status import outcome_name
from tallyfolio.learning import (
    billing_delay,
    forecast,
    order_matching,
    rejection,
    segments,
    unusual,
)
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
from tallyfolio.quality.constraints import require_no_violations
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import CLAIMS, FEED, LEDGER, ORDERS, SUPPLIERS, Table
from tallyfolio.sources.tables import stream_table
from tallyfolio.streaming import claims as claim_streams
from tallyfolio.streaming import feed as feed_streams
from tallyfolio.streaming import ledger as ledger_streams

# Maps each stream name to its job and source tables.
STREAMS = {
    "reconcile": (claim_streams.reconcile_arrivals, [CLAIMS]),
    "late-orders": (claim_streams.match_late_orders, [CLAIMS, ORDERS]),
    "statement-batches": (claim_streams.track_statement_batches, [CLAIMS]),
    "latest-claims": (feed_streams.track_latest_claims, [FEED]),
    "land-feed": (feed_streams.land_feed, [FEED]),
    "locator-conflicts": (feed_streams.watch_locator_conflicts, [FEED]),
    "claim-status": (ledger_streams.track_claim_status, [LEDGER]),
    "payables": (ledger_streams.track_payables, [LEDGER]),
    "rejection-alerts": (ledger_streams.watch_rejections, [LEDGER]),
}

MODELS = {
    "rejection": rejection.predict_rejection,
    "billing-delay": billing_delay.predict_delay,
    "matching": order_matching.suggest_orders,
    "forecast": lambda book, cutoff: forecast.forecast_claims(book, cutoff.date()),
    "segments": lambda book, _: segments.segment_suppliers(book),
    "unusual": lambda book, _: unusual.find_unusual_claims(book),
}

Options = argparse.Namespace


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    if "status" in columns and "status" not in df.columns:
        df = df.withColumn("status", outcome_name(col("status_id")))
    return df.groupBy(*columns).count().orderBy(*columns)


def _count_statuses_with_failures(book: Book, decisions_df: DataFrame) -> DataFrame:
    failures_df = book.read(legacy.LOOKUP_FAILURES).select(
        concat(lit("undecided: "), "reason")
    )
    return _count_by(decisions_df.select("status").union(failures_df), "status")


def run_reconcile(book: Book, options: Options) -> DataFrame:
    """Reconcile all outstanding claims and append the decisions to the ledger."""
    if options.instalments:
        decisions_df = instalments.reconcile_in_instalments(
            book, options.as_of, options.instalments, options.stop_after
        )
        print(f"Instalments left: {instalments.count_remaining_instalments(book)}")
    elif options.with_reports:
        decisions_df = payments.reconcile_and_pay(book, options.as_of)
    else:
        decisions_df = reconcile.reconcile(book, options.as_of)
    return _count_by(decisions_df, "status")


def run_catch_up(book: Book, options: Options) -> DataFrame:
    """Backfill missed nightly runs."""
    return _count_by(
        reconcile.backfill_missed_runs(book, options.first_day, options.last_day),
        "status",
    )


def run_retry(book: Book, options: Options) -> DataFrame:
    """Retry claims whose status is checkout pending or not found."""
    return _count_by(reconcile.retry_claims(book, options.as_of), "status")


def run_statements(book: Book, options: Options) -> DataFrame:
    """Reconcile all pending legacy statements, or a single one."""
    ignore_case = not options.exact_case
    if options.only is not None:
        return _count_by(
            legacy.reconcile_statement(book, options.only, options.as_of, ignore_case),
            "status",
        )
    return _count_statuses_with_failures(
        book, legacy.reconcile_legacy(book, options.as_of, ignore_case, options.strict)
    )


def run_by_status(book: Book, options: Options) -> DataFrame:
    """Reconcile pending legacy claims individually, by exact locator match."""
    return _count_statuses_with_failures(
        book, legacy.reconcile_by_status(book, options.as_of)
    )


def run_admit(book: Book, options: Options) -> DataFrame:
    """Ingest new claims from the feed, enforcing table constraints."""
    return _count_by(intake.ingest_claims(book), "verdict")


def run_merge_feed(book: Book, options: Options) -> DataFrame:
    """Merge the feed's latest version of each claim into the claims table."""
    if options.checked:
        return _count_by(intake.merge_feed_checked(book), "action", "reason")
    return _count_by(intake.merge_feed(book), "action")


def run_close(book: Book, options: Options) -> DataFrame:
    """Ingest new claims, reconcile outstanding claims, and publish every claim's status."""
    return _count_by(intake.nightly_close(book, options.as_of), "decided_now", "status")


def run_reload(book: Book, options: Options) -> DataFrame:
    """Overwrite the legacy tables from a text dump."""
    return _count_by(
        reload.load_tables(Book(book.spark, options.dump), book, options.strict),
        "table_name",
        "verdict",
    )


def run_restore(book: Book, options: Options) -> DataFrame:
    """Reload from a text dump and reconcile its statements."""
    decisions_df = reload.load_and_reconcile(
        Book(book.spark, options.dump), book, options.as_of, options.strict
    )
    return _count_by(decisions_df, "status")


def run_repair(book: Book, options: Options) -> DataFrame:
    """Make legacy locators uppercase and unique, or roll back a previous repair."""
    if options.undo is not None:
        return _count_by(
            locators.undo_repair(book, options.undo), "table_name", "restored"
        )
    return _count_by(locators.repair(book), "repair", "table_name")


def run_link(book: Book, options: Options) -> DataFrame:
    """Link legacy orders to their claim ids and show orders matched by multiple claims."""
    return locators.write_linked_orders(book)


def run_migrate(book: Book, options: Options) -> DataFrame:
    """Migrate the legacy tables to the current schema."""
    migrate.migrate(book, options.strict)
    return _count_by(migrate.build_migration_report(book), "table_name", "verdict")


def run_cut_over(book: Book, options: Options) -> DataFrame:
    """Migrate, then run the ledger-driven reconciliation."""
    return _count_by(migrate.cut_over(book, options.as_of, options.strict), "status")


def run_check(book: Book, options: Options) -> None:
    """Validate keys, references, column widths and locators in the current tables; fail on any violation."""
    require_no_violations(
        maintenance.check_tables(book), "Some rows break a table rule"
    )


def run_rebuild(book: Book, options: Options) -> DataFrame:
    """Compact the large tables by their lookup keys and refresh their statistics."""
    return (
        maintenance.rebuild(book)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("rows"))
    )


def run_backfill(book: Book, options: Options) -> DataFrame:
    """Backfill missing outcome codes in the ledger."""
    return _count_by(backfill.backfill_outcomes(book), "basis", "status")


def run_archive(book: Book, options: Options) -> DataFrame:
    """Move bookings paid before a cutoff to the archive tables."""
    archive.archive_settled(book, options.cutoff)
    return _count_by(archive.get_archive_status(book), "table_name", "archived")


def run_sql(book: Book, options: Options) -> DataFrame:
    """Run a SQL query over the current tables and the three status views."""
    service.register_views(book)
    try:
        return book.spark.sql(options.statement)
    except AnalysisException as exc:
        raise ValueError(exc.getMessage()) from exc


def run_profile(book: Book, options: Options) -> DataFrame:
    """Compute and store column statistics for the current tables."""
    return maintenance.gather_statistics(
        book, [SUPPLIERS, CLAIMS, ORDERS, LEDGER], options.exact
    )


def run_model(book: Book, options: Options) -> DataFrame:
    """Train a model and store it in the book with its predictions and evaluation report."""
    return MODELS[options.name](book, options.cutoff)


def run_stream(book: Book, options: Options) -> None:
    """Stream Parquet files from landing directories to incrementally update a table in the book."""
    job, tables = STREAMS[options.job]
    if len(options.follow) != len(tables):
        raise SystemExit(
            f"{options.job} follows one folder for each of: {', '.join(table.name for table in tables)}"
        )
    streams = [
        stream_table(book.spark, table, folder)
        for table, folder in zip(tables, options.follow)
    ]
    job_kwargs = {"as_of": options.as_of} if options.job == "reconcile" else {}
    job(*streams, book, every=options.every, **job_kwargs).awaitTermination()


def run_relay(book: Book, options: Options) -> None:
    """Export new ledger rows to a source directory for the ledger streams."""
    ledger_streams.export_new_ledger_rows(book, options.to)


def run_query(book: Book, options: Options) -> DataFrame:
    """Run a built-in query on a book or a plain directory of tables without modifying it."""
    query = discover_queries()[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    return query(book.spark, book.location, **query_kwargs)


def _get_table(book: Book, name: str) -> Table:
    tables = book.tables()
    if name not in tables:
        raise FileNotFoundError(
            f"The book has no table {name}. It has: {', '.join(sorted(tables))}"
        )
    return tables[name]


def run_compact(book: Book, options: Options) -> None:
    """Compact a table's small files."""
    maintenance.compact(book, _get_table(book, options.name))


def run_export(book: Book, options: Options) -> DataFrame:
    """Show a table from the book, or export it as plain Parquet."""
    return book.read(_get_table(book, options.name))
