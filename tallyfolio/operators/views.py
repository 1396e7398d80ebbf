"""Status views derived from the ledger, which is now the only table that stores a status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, max_by, when

from tallyfolio import outcomes
from tallyfolio.functions.status import has_outcome, outcome_name, status_name
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join, filter_unreferenced
from tallyfolio.sources.schemas import (
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    Table,
)


def view_columns(legacy_table: Table) -> list[str]:
    """Return a view's columns: those of the legacy table, excluding ``statement_locator``."""
    return [column for column in legacy_table.columns if column != "statement_locator"]


def status_lookup_table(spark: SparkSession) -> DataFrame:
    """Build a lookup table of the five outcome codes and their names."""
    codes = spark.range(min(outcomes.CODES), max(outcomes.CODES) + 1, numPartitions=1)
    return codes.select(col("id").cast("int"), outcome_name(col("id")).alias("name"))


def ledger_with_status(ledger: DataFrame) -> DataFrame:
    """Return the ledger with outcome codes mapped to names, dropping rows without a known code."""
    with_status = ledger.filter(has_outcome()).withColumn(
        "status", outcome_name(col("status_id"))
    )
    return with_status.select(*view_columns(LEGACY_LEDGER))


def _with_status(df: DataFrame, ledger: DataFrame, foreign_key: str) -> DataFrame:
    """Return one row per decision for each claim or order, or a single PENDING row if it has none.

    This is a left join written as the union of an inner join and an anti join. Spark cannot split skewed
    partitions on the right side of a left join, and that side is skewed when one claim has many decisions.
    """
    decisions = filter_not_null(ledger.filter(has_outcome()), foreign_key)
    statuses = decisions.select(
        col(foreign_key).alias("id"), "status_id", col("modified").alias("decided")
    )
    joined = lookup_join(statuses, df, ["id"], "inner").unionByName(
        filter_unreferenced(df, decisions, foreign_key), allowMissingColumns=True
    )
    last_modified = when(col("modified").isNotNull(), greatest("modified", "decided"))
    return joined.withColumns(
        {"status": status_name(col("status_id")), "modified": last_modified}
    )


def claims_with_status(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every claim, once per decision, with that decision's status and the last modified time."""
    return _with_status(claims, ledger, "hotel_statement_id").select(
        *view_columns(LEGACY_CLAIMS)
    )


def orders_with_status(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every order, once per decision, with that decision's status and the last modified time."""
    return _with_status(orders, ledger, "payment_order_id").select(
        *view_columns(LEGACY_ORDERS)
    )


def latest_outcomes(
    ledger: DataFrame, foreign_key: str = "hotel_statement_id"
) -> DataFrame:
    """Return the latest known ``status_id`` for each claim or order referenced by the ledger."""
    decision_id = when(has_outcome(), col("id"))
    return (
        filter_not_null(ledger, foreign_key)
        .groupBy(foreign_key)
        .agg(max_by("status_id", decision_id).alias("status_id"))
    )
