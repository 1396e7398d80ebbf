"""Prepare legacy record locators for migration by normalizing them or replacing them with a foreign key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    upper,
    when,
)

from tallyfolio.operators.groups import (
    filter_not_null,
    repartition_for_write,
    find_duplicate_values,
    union_tables,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    COUNT,
    ID,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    TEXT,
    Table,
)
from tallyfolio.sources.scratch import cached
from tallyfolio.sources.updates import RewriteFiles

# Change log of locator repairs. ``repair`` is the book version that the repair committed.
LOCATOR_REPAIRS = Table(
    "locator_repairs",
    {
        "table_name": TEXT,
        "id": ID,
        "old_locator": TEXT,
        "new_locator": TEXT,
        "kept_id": ID,
        "repair": ID,
    },
    key=("repair", "table_name", "id"),
)

LINKED_ORDERS = Table(
    "linked_payment_order",
    {**LEGACY_ORDERS.columns, "claim_count": COUNT, "hotel_statement_id": ID},
)
AMBIGUOUS_LINKS = Table(
    "ambiguous_order_links", {"id": ID, "record_locator": TEXT, "claim_count": COUNT}
)

_TABLES_TO_REPAIR = (LEGACY_CLAIMS, LEGACY_ORDERS)


def plan_locator_repairs(rows: DataFrame) -> DataFrame:
    """Return the changes needed to uppercase and deduplicate a table's locators.

    Among rows with the same uppercased locator, the one with the lowest id keeps it and the others are set to null.
    """
    locators_df = filter_not_null(rows, "record_locator").select(
        "id",
        col("record_locator").alias("old_locator"),
        upper("record_locator").alias("upper"),
    )
    kept_id = coalesce("first", "id")
    new_locator = when(col("id") == kept_id, col("upper"))
    return (
        lookup_join(
            locators_df, find_duplicate_values(locators_df, "upper", "id"), ["upper"]
        )
        .filter(~new_locator.eqNullSafe(col("old_locator")))
        .select(
            "id",
            "old_locator",
            new_locator.alias("new_locator"),
            kept_id.alias("kept_id"),
        )
    )


def _with_locators(rows: DataFrame, values: DataFrame) -> DataFrame:
    locator = when(col("wanted").isNull(), col("record_locator")).otherwise(
        col("wanted.locator")
    )
    return rows.join(values, "id", "left").withColumn("record_locator", locator)


def _set_locators(
    book: Book, log_df: DataFrame, locator_col: str
) -> list[RewriteFiles]:
    def build_rewrite(table: Table) -> RewriteFiles:
        locator_struct = struct(col(locator_col).alias("locator")).alias("wanted")
        updates_df = log_df.filter(col("table_name") == table.name).select(
            "id", locator_struct
        )
        return RewriteFiles(
            table, updates_df.select("id"), partial(_with_locators, values=updates_df)
        )

    return [build_rewrite(table) for table in _TABLES_TO_REPAIR]


def repair(book: Book) -> DataFrame:
    """Repair the locators of legacy claims and orders, log the changes, and return the change log."""
    changes_df = union_tables(
        {
            table.name: plan_locator_repairs(book.read(table))
            for table in _TABLES_TO_REPAIR
        }
    )
    with cached(changes_df.withColumn("repair", lit(book.version + 1))) as log_df:
        book.commit(
            Append(LOCATOR_REPAIRS, log_df), *_set_locators(book, log_df, "new_locator")
        )
    return book.last_appended(LOCATOR_REPAIRS)


def undo_repair(book: Book, repair_version: int) -> DataFrame:
    """Roll back the locator repair committed as ``repair_version``, using only its change log.

    Returns every claim and order after the rollback, with its previous ``repaired_locator`` and a ``restored`` flag.
    """

    def read_legacy_tables(*exprs: str) -> DataFrame:
        return union_tables(
            {
                table.name: book.read(table).selectExpr("id", *exprs)
                for table in _TABLES_TO_REPAIR
            }
        )

    join_keys = ["table_name", "id"]
    extra_cols = ("supplier_id", "status", "modified")
    log_df = book.read(LOCATOR_REPAIRS).filter(col("repair") == repair_version)
    repaired_df = read_legacy_tables("record_locator AS repaired_locator")
    book.commit(*_set_locators(book, log_df, "old_locator"))
    joined_df = (
        read_legacy_tables("record_locator", *extra_cols)
        .join(repaired_df, join_keys)
        .join(log_df.select(*join_keys, "repair"), join_keys, "left")
    )
    return joined_df.select(
        *join_keys,
        "repaired_locator",
        "record_locator",
        isnotnull("repair").alias("restored"),
        *extra_cols,
    )


def link_orders(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Add to each order the count of claims that match its locator, case-insensitively and across all suppliers.

    ``hotel_statement_id`` is set only when exactly one claim matches, to avoid picking an arbitrary link.
    """
    claim_counts_df = (
        filter_not_null(claims, "record_locator")
        .groupBy(lower("record_locator").alias("locator"))
        .agg(count("*").alias("claim_count"), F.min("id").alias("claim_id"))
    )
    return lookup_join(
        orders.withColumn("locator", lower("record_locator")),
        claim_counts_df,
        ["locator"],
    ).select(
        *orders.columns,
        coalesce("claim_count", lit(0)).alias("claim_count"),
        when(col("claim_count") == 1, col("claim_id")).alias("hotel_statement_id"),
    )


def write_linked_orders(book: Book) -> DataFrame:
    """Write legacy orders with their claim id to ``linked_payment_order``; return those matching multiple claims."""
    book.commit(
        Replace(
            LINKED_ORDERS, link_orders(*book.read_all(LEGACY_ORDERS, LEGACY_CLAIMS))
        )
    )
    book.commit(
        Replace(
            AMBIGUOUS_LINKS,
            repartition_for_write(
                book.read(LINKED_ORDERS).filter(col("claim_count") > 1)
            ),
        )
    )
    return book.read(AMBIGUOUS_LINKS)
