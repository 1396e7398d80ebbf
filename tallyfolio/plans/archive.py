"""Archive old settled bookings out of the live tables, which every run has to scan."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfolio.functions.bitmaps import bit_mask, word_index
from tallyfolio.functions.status import is_accepted
from tallyfolio.functions.times import to_time_column, month_of
from tallyfolio.operators.groups import find_duplicate_values, union_tables
from tallyfolio.operators.joins import (
    bitmap_contains,
    build_id_bitmaps,
    join_bitmaps,
    lookup_join,
    filter_unreferenced,
)
from tallyfolio.plans.reconcile import get_max_ledger_id, build_ledger_metadata
from tallyfolio.sources.book import Append, Book
from tallyfolio.sources.schemas import CLAIMS, DATE, ID, LEDGER, ORDERS, Table
from tallyfolio.sources.scratch import materialize
from tallyfolio.sources.updates import RewriteFiles

# Each table, paired with the settled-bookings column that references its id.
_LEDGER_JOIN_KEYS = (
    (CLAIMS, "hotel_statement_id"),
    (ORDERS, "payment_order_id"),
    (LEDGER, "conciliation_id"),
)

_ARCHIVE_COLUMNS = {"conciliation_id": ID, "archive_month": DATE}


def get_archive_table(table: Table) -> Table:
    """Return the archive table definition for ``table``, adding the id and month of the settling ledger row."""
    return replace(
        table,
        name=f"{table.name}_archive",
        columns={**table.columns, **_ARCHIVE_COLUMNS},
    )


def find_settled_bookings(
    claims: DataFrame, orders: DataFrame, ledger: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the payments before ``cutoff`` whose claim and order exist and are referenced by no other ledger row."""
    settled = ledger.filter(
        is_accepted() & (col("created") < to_time_column(cutoff))
    ).select(
        col("id").alias("conciliation_id"),
        "hotel_statement_id",
        "payment_order_id",
        month_of("created").alias("archive_month"),
    )
    for df, join_key in ((claims, "hotel_statement_id"), (orders, "payment_order_id")):
        eligible = filter_unreferenced(
            df, find_duplicate_values(ledger, join_key, "id"), join_key
        )
        with_word_index = settled.withColumn("_word", word_index(join_key))
        settled = lookup_join(
            with_word_index,
            build_id_bitmaps(eligible, "id"),
            ["_word"],
            "left_semi",
            where=bitmap_contains(join_key),
        )
    return settled.drop("_word")


def archive_settled(book: Book, cutoff: datetime) -> None:
    """Move each settled booking's claim, order and ledger row to month-partitioned archive tables in one commit.

    The next run's decisions are unaffected, and the book records the highest ledger id so that ids are never reused.
    """
    settled = materialize(
        find_settled_bookings(*book.read_all(CLAIMS, ORDERS, LEDGER), cutoff)
    )
    appends, rewrites = [], {}
    for table, join_key in _LEDGER_JOIN_KEYS:
        # Materialize the bitmaps so the planner knows their size; while they are small, retained rows aren't shuffled.
        bitmaps = materialize(build_id_bitmaps(settled, join_key))
        to_archive = join_bitmaps(book.read(table), bitmaps, "left_semi")
        archive_metadata = settled.select(
            word_index(join_key).alias("_word"),
            bit_mask(join_key).alias("_bits"),
            *_ARCHIVE_COLUMNS,
        )
        archive_rows = join_bitmaps(to_archive, archive_metadata, "inner").hint(
            "rebalance", "archive_month"
        )
        appends.append(
            Append(get_archive_table(table), archive_rows, divide_by="archive_month")
        )
        drop_archived = partial(join_bitmaps, bitmaps=bitmaps, how="left_anti")
        rewrites[table.name] = RewriteFiles(
            table, settled.select(col(join_key).alias("id")), drop_archived
        )
    book.commit(
        *appends,
        *rewrites.values(),
        notes=build_ledger_metadata(
            book, rewrites[LEDGER.name], get_max_ledger_id(book)
        ),
    )


def get_archive_status(book: Book) -> DataFrame:
    """Return every claim, order and ledger row with an ``archived`` flag and, if archived, its archive metadata."""

    def get_table_status(table: Table) -> DataFrame:
        live = book.read(table).select("id", lit(False).alias("archived"))
        archived = book.read_or_empty(get_archive_table(table)).select(
            "id", lit(True).alias("archived"), *_ARCHIVE_COLUMNS
        )
        return live.unionByName(archived, allowMissingColumns=True)

    return union_tables(
        {table.name: get_table_status(table) for table, _ in _LEDGER_JOIN_KEYS}
    )
