"""Entry points for profiling a directory of tables or a book. Statistics are written to a copy of the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim

from tallyfolio.plans.maintenance import gather_statistics
from tallyfolio.profiling import bookings, columns
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import CLAIMS, LEDGER, LEGACY_CLAIMS, ORDERS, SUPPLIERS


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store exact statistics for every column of the four current tables."""
    return gather_statistics(
        Book.trial_copy(spark, data_dir),
        [SUPPLIERS, CLAIMS, ORDERS, LEDGER],
        exact=True,
    )


def profile_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store routine statistics for the four current tables, with approximate distinct counts."""
    return gather_statistics(
        Book.trial_copy(spark, data_dir),
        [SUPPLIERS, CLAIMS, ORDERS, LEDGER],
        exact=False,
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent suppliers, statements and placeholder locators in the legacy claims."""
    profiled_columns = {
        "supplier_id": col("supplier_id"),
        "record_locator": rtrim("record_locator"),
        "statement_locator": rtrim("statement_locator"),
    }
    return columns.find_frequent_values(
        Book(spark, data_dir).read(LEGACY_CLAIMS), profiled_columns
    )


def claim_gap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each supplier's claims deviate from the expected cost, as a basis for its tolerances."""
    return bookings.estimate_gap_quantiles(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS)
    )


def locator_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many record locators each supplier's claims and orders have in common."""
    return bookings.estimate_locator_overlap(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS)
    )
