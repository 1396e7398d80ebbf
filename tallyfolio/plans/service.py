"""Register a book's tables and its three status views for SQL queries.

The views are SQL text that references the tables by name, so they are defined once and track the book. A run committed
in this session is visible immediately; one from another application is visible after ``book.refresh()``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyfolio import outcomes
from tallyfolio.functions.money import total
from tallyfolio.operators.groups import reduce_by_key, union_by_name
from tallyfolio.operators.views import status_lookup_table, view_columns
from tallyfolio.plans.maintenance import rebuild
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    CLAIMS,
    COUNT,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    ORDERS,
    OUTCOME_NAMES,
    SUPPLIERS,
    TOTAL,
    Table,
)

_LEDGER_VIEW_SQL = f"""
    SELECT {", ".join(view_columns(LEGACY_LEDGER))}
    FROM {LEDGER.name} JOIN (SELECT id AS status_id, name AS status FROM {OUTCOME_NAMES.name}) USING (status_id)
"""


def _build_status_view_sql(table: Table, legacy_table: Table, foreign_key: str) -> str:
    """Build a left join to the ledger as an inner join plus an anti join, so that skewed keys can be split.

    Like ``filter_unreferenced``, the anti join looks ids up in bitmaps, so no task holds a list of the decided ids.
    """
    columns = view_columns(legacy_table)
    decided_exprs = {
        "modified": "if(modified IS NULL, NULL, greatest(modified, decided)) AS modified"
    }
    pending_exprs = {"status": f"'{outcomes.PENDING}'"}
    return f"""
        SELECT {", ".join(decided_exprs.get(column, column) for column in columns)}
        FROM {table.name} JOIN (SELECT {foreign_key} AS id, status, modified AS decided FROM ledger_with_status) USING (id)
        UNION ALL
        SELECT {", ".join(pending_exprs.get(column, column) for column in columns)}
        FROM {table.name} ANTI JOIN (
            SELECT shiftright({foreign_key}, 6) AS word, bit_or(shiftleft(1L, int(pmod({foreign_key}, 64)))) AS bits
            FROM ledger_with_status GROUP BY shiftright({foreign_key}, 6)
        ) ON shiftright(id, 6) = word AND bit_get(bits, int(pmod(id, 64))) = 1
    """


# View name -> (SQL definition, base table, amount column to sum, currency column to group by).
_VIEWS = {
    "ledger_with_status": (
        _LEDGER_VIEW_SQL,
        LEDGER,
        "conciliated_amount",
        "conciliated_amount_currency",
    ),
    "claims_with_status": (
        _build_status_view_sql(CLAIMS, LEGACY_CLAIMS, "hotel_statement_id"),
        CLAIMS,
        "amount",
        "currency",
    ),
    "orders_with_status": (
        _build_status_view_sql(ORDERS, LEGACY_ORDERS, "payment_order_id"),
        ORDERS,
        "total_cost",
        "total_cost_currency",
    ),
}


def register_views(book: Book) -> None:
    """Register the current tables, the outcome codes and the status views for SQL in the book's session."""
    book.offer_to_sql(SUPPLIERS, CLAIMS, ORDERS, LEDGER)
    status_lookup_table(book.spark).createOrReplaceTempView(OUTCOME_NAMES.name)
    for name, (definition, *_) in _VIEWS.items():
        book.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")


def rebuild_and_register_views(book: Book) -> None:
    """Rebuild the tables, refresh their stored statistics, and register the views."""
    rebuild(book)
    register_views(book)


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Compute the current totals of the registered views, per view, status and currency.

    Distinct ids are counted in tasks of bounded size. The task count scales with the size of the view's base table.
    """

    def aggregate_view(
        name: str, table: Table, amount_column: str, currency_column: str
    ) -> DataFrame:
        view_df = spark.table(name).select(
            "status",
            col(currency_column).alias("currency"),
            "id",
            lit(1).cast(COUNT).alias("rows"),
            col(amount_column).cast(TOTAL).alias("amount"),
            "modified",
        )
        aggregations = {"rows": "sum", "amount": "sum", "modified": "max"}
        per_id = reduce_by_key(view_df, aggregations, spark.table(table.name).count())
        return per_id.groupBy(lit(name).alias("view_name"), "status", "currency").agg(
            F.sum("rows").alias("row_count"),
            count("id").alias("id_count"),
            total("amount").alias("amount_total"),
            F.max("modified").alias("last_modified"),
        )

    return union_by_name(
        aggregate_view(name, *view_args) for name, (_, *view_args) in _VIEWS.items()
    )
