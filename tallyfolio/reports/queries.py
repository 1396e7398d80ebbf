"""Read-only report entry points that run against a directory of tables or a book."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.closing import RUN_TIME
from tallyfolio.operators import matching, views
from tallyfolio.operators.statements import update_claim_status
from tallyfolio.plans.legacy import preview_statements
from tallyfolio.plans.reconcile import preview
from tallyfolio.reports import accounts, backlog, locators, statements, suppliers
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    ORDERS,
    SUPPLIERS,
)


def _register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows


def ledger_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with outcome names and register the temp view ``ledger_with_status``."""
    return _register_temp_view(
        views.ledger_with_status(Book(spark, data_dir).read(LEDGER)),
        "ledger_with_status",
    )


def claims_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim with its status, also offered to SQL as the view ``claims_with_status``."""
    return _register_temp_view(
        views.claims_with_status(*Book(spark, data_dir).read_all(CLAIMS, LEDGER)),
        "claims_with_status",
    )


def orders_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its status and register the temp view ``orders_with_status``."""
    return _register_temp_view(
        views.orders_with_status(*Book(spark, data_dir).read_all(ORDERS, LEDGER)),
        "orders_with_status",
    )


def pending_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy statements that still have pending claims."""
    return statements.find_pending_statements(Book(spark, data_dir).read(LEGACY_CLAIMS))


def statement_settlement(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Preview the settlement status of each legacy statement after the statement run."""
    book = Book(spark, data_dir)
    return statements.compute_settlement_status(
        update_claim_status(
            book.read(LEGACY_CLAIMS), preview_statements(book, as_of), as_of
        )
    )


def double_billed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bookings billed more than once in legacy statements."""
    return statements.find_double_billed_bookings(
        Book(spark, data_dir).read(LEGACY_CLAIMS)
    )


def preview_decisions(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run reconciliation and return each outstanding claim with its rule inputs and expected outcome."""
    return preview(Book(spark, data_dir), as_of).drop("order_count")


def available_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders not referenced in the ledger, which the next run can still match to a claim."""
    return matching.available_orders(*Book(spark, data_dir).read_all(ORDERS, LEDGER))


def undecided_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """List undecided claims with their age and a flag for those that every run will skip."""
    return backlog.find_pending_claims(
        *Book(spark, data_dir).read_all(CLAIMS, SUPPLIERS, LEDGER), as_of
    )


def unclaimed_order_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute accruals for unclaimed orders by supplier, currency and age."""
    return backlog.compute_unclaimed_order_aging(
        *Book(spark, data_dir).read_all(ORDERS, CLAIMS, LEDGER), as_of
    )


def not_found_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why claims will fail to match an order in the next run."""
    return backlog.not_found_causes(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER)
    )


def claim_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims pending at the end of each day."""
    return backlog.compute_daily_backlog(
        *Book(spark, data_dir).read_all(CLAIMS, LEDGER)
    )


def locator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which legacy record locators occur in claims, in orders, or in both."""
    return locators.compute_locator_coverage(
        *Book(spark, data_dir).read_all(LEGACY_CLAIMS, LEGACY_ORDERS)
    )


def locator_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how fast the six-character record locators are being used up."""
    return locators.forecast_locator_capacity(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS)
    )


def outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by currency, month and outcome, with subtotals."""
    return accounts.compute_outcome_totals(Book(spark, data_dir).read(LEDGER))


def supplier_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly claimed and accepted amounts and running balance."""
    return accounts.compute_monthly_balances(
        *Book(spark, data_dir).read_all(CLAIMS, LEDGER)
    )


def realized_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the margin expected at booking with the margin realized after paying the hotels."""
    return accounts.compute_realized_margin(
        *Book(spark, data_dir).read_all(ORDERS, SUPPLIERS, LEDGER)
    )


def tolerance_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Show what the next run would accept under other percentage tolerances or a two-sided rule."""
    return accounts.simulate_tolerances(preview(Book(spark, data_dir), as_of))


def audit_sample_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of payments, weighted by amount."""
    return accounts.sample_monetary_units(Book(spark, data_dir).read(LEDGER))


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which suppliers bill in the wrong currency, and whether the codes differ only in case or padding."""
    return suppliers.currency_mismatches(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS, LEDGER)
    )


def inactive_supplier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the accepted and undecided claim amounts of inactive suppliers."""
    return suppliers.compute_inactive_exposure(
        *Book(spark, data_dir).read_all(CLAIMS, SUPPLIERS, LEDGER)
    )


def top_disputed_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten suppliers in each country by number of rejected claims."""
    return suppliers.rank_suppliers_by_rejections(
        *Book(spark, data_dir).read_all(CLAIMS, SUPPLIERS, LEDGER)
    )
