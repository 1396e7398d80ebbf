"""Maintenance of the current-schema tables: constraint checks, statistics, clustering and compaction."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfolio.functions.money import total
from tallyfolio.operators.groups import union_tables
from tallyfolio.operators.matching import BOOKING_KEY
from tallyfolio.operators.views import status_lookup_table
from tallyfolio.plans.payments import is_run_output_table
from tallyfolio.profiling.columns import (
    ESTIMATED_STATISTICS,
    EXACT_STATISTICS,
    profile_table,
)
from tallyfolio.quality.constraints import rule_violations
from tallyfolio.sources.book import Book, Part, Replace
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import (
    CLAIMS,
    ID,
    LEDGER,
    ORDERS,
    OUTCOME_NAMES,
    SUPPLIER_DUMP,
    SUPPLIERS,
    Table,
)
from tallyfolio.sources.updates import Upsert

# (table, grouping column, amount column) for the control totals of each rebuilt table.
_CONTROL_TOTAL_SPECS = (
    (CLAIMS, "supplier_id", "amount"),
    (ORDERS, "supplier_id", "total_cost"),
    (LEDGER, "status_id", "conciliated_amount"),
)

# Approximate file size for rewritten tables. It applies even if the resulting partition count leaves cores idle.
TARGET_FILE_BYTES = 128 << 20


def check_tables(book: Book) -> DataFrame:
    """Return the rows of the four current tables that violate a key, foreign key, width or locator constraint.

    The main job relies on these constraints: two claims with the same locator could both be paid from one order.
    """
    find_violations = partial(
        rule_violations, widths=SUPPLIER_DUMP.widths, suppliers=book.read(SUPPLIERS)
    )
    return union_tables(
        {
            table.name: find_violations(book.read(table))
            for table in (SUPPLIERS, CLAIMS, ORDERS, LEDGER)
        }
    )


def _repartition_by_file_size(
    df: DataFrame, keys: Sequence[str | None], parts: Sequence[Part], file_bytes: int
) -> DataFrame:
    sort_cols = list(dict.fromkeys(filter(None, keys)))
    num_files = math.ceil(
        sum(Location(df.sparkSession, part.path).size() for part in parts) / file_bytes
    )
    return df.repartitionByRange(num_files or 1, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def clustered(
    book: Book,
    table: Table,
    *keys: str,
    divide_by: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> Replace:
    """Build a change that clusters the table by ``keys`` into files near the target size, for Parquet data skipping.

    The table's key is the last range-partitioning column, so a skewed value can span as many files as needed.
    """
    clustered_df = _repartition_by_file_size(
        book.read(table), [divide_by, *keys, *table.key], book.parts(table), file_bytes
    )
    return Replace(table, clustered_df, divide_by)


@dataclass(frozen=True)
class _Compaction(Replace):
    """Replace a table's contents with the compacted rows plus the unchanged ``kept`` parts."""

    kept: Sequence[Part] = ()

    def write(self, book: Book) -> list[Part]:
        return [*self.kept, *super().write(book)]


def compact(book: Book, table: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the small parts left by streaming appends into a few files, sorted by the table's key.

    Parts whose files average at least a quarter of ``file_bytes`` are skipped, so cost scales with the appended data
    rather than table size. Run output tables are rejected: a second copy in their directory would duplicate payments.
    """
    if is_run_output_table(table):
        raise ValueError(
            f"The table {table.name} is read as a plain folder, so it cannot be compacted"
        )
    retained_parts = []
    small_parts = []
    divide_by = book.divided_by(table)
    for part in book.parts(table):
        num_files = max(len(book.scan(table, [part]).inputFiles()), 1)
        meets_min_size = (
            4 * Location(book.spark, part.path).size() >= num_files * file_bytes
        )
        (retained_parts if meets_min_size else small_parts).append(part)
    if small_parts:
        compacted_df = _repartition_by_file_size(
            book.scan(table, small_parts),
            [divide_by, *table.key],
            small_parts,
            file_bytes,
        )
        book.commit(_Compaction(table, compacted_df, divide_by, retained_parts))


def gather_statistics(book: Book, tables: Sequence[Table], exact: bool) -> DataFrame:
    """Profile the tables, upsert their statistics, and return the full statistics table."""
    stats_table = EXACT_STATISTICS if exact else ESTIMATED_STATISTICS
    profiles_df = union_tables(
        {table.name: profile_table(book.read(table), exact) for table in tables}
    )
    book.commit(Upsert(stats_table, profiles_df))
    return book.read(stats_table)


def compute_control_totals(book: Book) -> DataFrame:
    """Compute row counts, id ranges and sums per supplier or outcome. File layout changes must not affect them."""

    def aggregate_totals(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
        return df.groupBy(col(group_col).cast(ID).alias("group_key")).agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            total(amount_col).alias("amount_total"),
        )

    return union_tables(
        {
            table.name: aggregate_totals(book.read(table), group_col, amount_col)
            for table, group_col, amount_col in _CONTROL_TOTAL_SPECS
        }
    )


def rebuild(book: Book, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the current tables, refresh their statistics, and return the rebuilt tables' control totals.

    Claims and orders are clustered by supplier and locator. The ledger is partitioned by outcome and clustered
    by claim. The outcome lookup table and the suppliers table, if present, are also rewritten.
    """
    cluster_table = partial(clustered, book, file_bytes=file_bytes)
    changes = [
        cluster_table(CLAIMS, *BOOKING_KEY),
        cluster_table(ORDERS, *BOOKING_KEY),
        cluster_table(LEDGER, "hotel_statement_id", divide_by="status_id"),
        Replace(OUTCOME_NAMES, status_lookup_table(book.spark)),
    ]
    if book.holds(SUPPLIERS):
        changes.append(cluster_table(SUPPLIERS))
    book.commit(*changes)
    gather_statistics(book, [change.table for change in changes], exact=False)
    return compute_control_totals(book)
