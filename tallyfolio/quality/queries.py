"""Read-only entry points for running data quality checks and audits on a directory of tables or a book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from tallyfolio.functions.status import has_outcome
from tallyfolio.operators import statements
from tallyfolio.operators.groups import union_tables
from tallyfolio.plans.intake import merge_feed
from tallyfolio.plans.legacy import look_up_statements
from tallyfolio.plans.maintenance import check_tables
from tallyfolio.quality import audits, constraints, dumps
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    CLAIM_DUMP,
    CLAIMS,
    DUMPS,
    ID,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    ORDER_DUMP,
    ORDERS,
    SUPPLIER_DUMP,
    SUPPLIERS,
)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the text dump that violate the type, precision or width of their column."""
    book = Book(spark, data_dir)
    return union_tables(
        {
            dump.name: dumps.find_domain_violations(book.read(dump.lines), dump)
            for dump in DUMPS
        }
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in the text dump with a missing or duplicate id."""
    book = Book(spark, data_dir)
    return union_tables(
        {
            dump.name: dumps.find_id_violations(book.read(dump.lines), dump)
            for dump in DUMPS
        }
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and dumped claims and orders with an unknown supplier, and ledger rows with an unknown status."""
    book = Book(spark, data_dir)

    def format_violations(df: DataFrame, row_key: str, column: str) -> DataFrame:
        missing_value = col(column).cast(ID).alias("missing_value")
        return df.select(
            col(row_key).alias("row_key"),
            lit(column).alias("column_name"),
            missing_value,
        )

    def find_supplier_violations(
        df: DataFrame, row_key: str, suppliers: DataFrame
    ) -> DataFrame:
        return format_violations(
            constraints.find_foreign_key_violations(df, "supplier_id", suppliers),
            row_key,
            "supplier_id",
        )

    parsed = {
        dump.name: dumps.parse_lines(book.read(dump.lines), dump) for dump in DUMPS
    }
    violations = {
        LEDGER.name: format_violations(
            book.read(LEDGER).filter(~has_outcome()), "id", "status_id"
        )
    }
    for dump in (CLAIM_DUMP, ORDER_DUMP):
        violations[dump.name] = find_supplier_violations(
            parsed[dump.name], "line_no", parsed[SUPPLIER_DUMP.name]
        )
    for table in (CLAIMS, ORDERS):
        violations[table.name] = find_supplier_violations(
            book.read(table), "id", book.read(SUPPLIERS)
        )
    return union_tables(violations)


def uppercase_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy claims and orders whose locator is not uppercase."""
    book = Book(spark, data_dir)
    return union_tables(
        {
            table.name: constraints.find_uppercase_violations(
                book.read(table), "record_locator"
            ).select(
                "id", "record_locator", upper("record_locator").alias("upper_locator")
            )
            for table in (LEGACY_CLAIMS, LEGACY_ORDERS)
        }
    )


def duplicate_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy claims and orders whose locator is duplicated within their table."""
    book = Book(spark, data_dir)
    return union_tables(
        {
            table.name: constraints.find_unique_violations(
                book.read(table), "record_locator"
            ).select(
                "id",
                "record_locator",
                "supplier_id",
                "copies",
                col("first").alias("first_id"),
            )
            for table in (LEGACY_CLAIMS, LEGACY_ORDERS)
        }
    )


def check_merged_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the unvalidated feed into a copy of the tables and return all constraint violations in the result."""
    book = Book.trial_copy(spark, data_dir)
    merge_feed(book)
    return check_tables(book)


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending legacy claims that block their statement because they match no supplier or multiple orders."""
    return statements.lookup_failures(look_up_statements(Book(spark, data_dir)))


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows, duplicate decisions, double payments and unbalanced amounts in the ledger."""
    return audits.find_integrity_violations(
        *Book(spark, data_dir).read_all(LEDGER, CLAIMS, ORDERS)
    )


def ledger_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past decisions whose outcome differs on replay because of manual overrides or changed tolerances."""
    return audits.find_replay_differences(
        *Book(spark, data_dir).read_all(LEDGER, CLAIMS, ORDERS, SUPPLIERS)
    )


def unchecked_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted claims that passed a rule because of a null value or a wildcard currency."""
    return audits.find_unchecked_approvals(
        *Book(spark, data_dir).read_all(LEDGER, CLAIMS, ORDERS)
    )


def overpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpayments to recover: accepted claims that exceed the cost by more than the supplier's tolerances."""
    return audits.find_overpaid_claims(
        *Book(spark, data_dir).read_all(LEDGER, CLAIMS, SUPPLIERS)
    )
