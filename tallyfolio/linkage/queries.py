"""Read-only entry points that run the linkage jobs on a table directory or a book."""

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.linkage import assignment, groups, typos
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import CLAIMS, LEDGER, LEGACY_CLAIMS, ORDERS, SUPPLIERS


def suggest_locator_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest orders for unmatched claims whose record locator differs by one character."""
    return typos.suggest_typo_matches(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS, LEDGER)
    )


def assign_unmatched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched claims one-to-one with unclaimed orders that have the same amount and a nearby date."""
    return assignment.assign_unmatched(
        *Book(spark, data_dir).read_all(CLAIMS, ORDERS, LEDGER)
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier records for the same company; a claim filed under a duplicate record never matches its order."""
    return groups.resolve_supplier_identities(Book(spark, data_dir).read(SUPPLIERS))


def statement_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the legacy-schema statements that bill the same bookings and must be reviewed together."""
    return groups.find_statement_conflicts(Book(spark, data_dir).read(LEGACY_CLAIMS))
