"""Decide claims on the legacy schema, where status columns mark the pending rows.

Unlike in the ledger-driven job, claims are decided in sequence: an accepted claim makes its order unavailable to
later claims in the same run, while a disputed one leaves it pending.

Blocked statements and contested orders are materialized. They are usually few, and once Spark knows their size it
can join them to the claims without shuffling the claims again.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rtrim, struct, when

from tallyfolio import outcomes
from tallyfolio.functions.status import has_status, is_accepted, outcome_name
from tallyfolio.functions.times import to_time_column
from tallyfolio.operators.decisions import classify_claims
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    select_claim_rule_inputs,
    flag_known_supplier,
    match_orders,
    select_tolerances,
)
from tallyfolio.sources.scratch import materialize

STATEMENT_KEY = "statement_locator"


def filter_pending(df: DataFrame) -> DataFrame:
    """Return the claims or orders whose status is PENDING."""
    return df.filter(has_status(outcomes.PENDING))


def rtrim_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Trim trailing spaces from the fixed-width ``columns``."""
    return df.withColumns({column: rtrim(column) for column in columns})


def filter_claims_in_statements(claims: DataFrame) -> DataFrame:
    """Return the claims that belong to a statement, with the statement locator right-trimmed."""
    return rtrim_columns(filter_not_null(claims, STATEMENT_KEY), STATEMENT_KEY)


def claims_for_statement(claims: DataFrame, statement_locator: str) -> DataFrame:
    """Return the claims of one statement, ignoring trailing spaces in both the stored and the given locator."""
    trimmed_locator = statement_locator.rstrip(" ")
    # Parquet can skip row groups on a prefix filter, but not on a trimmed column.
    return filter_claims_in_statements(
        claims.filter(col(STATEMENT_KEY).startswith(trimmed_locator))
    ).filter(col(STATEMENT_KEY) == trimmed_locator)


def look_up_pending(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame, ignore_case: bool
) -> DataFrame:
    """Enrich each pending claim with its tolerances, its pending order and any lookup failure ``reason``.

    The reason is NO_SUPPLIER or SEVERAL_ORDERS, or null for a valid claim. A missing order is not a failure.
    ``billed_locator`` preserves the claim's original locator regardless of ``ignore_case``.
    """
    pending = select_claim_rule_inputs(
        filter_pending(claims), STATEMENT_KEY
    ).withColumn("billed_locator", col("record_locator"))
    with_supplier = flag_known_supplier(
        pending, select_tolerances(suppliers), "tolerance_perc", "tolerance_max"
    )
    matched = match_orders(with_supplier, filter_pending(orders), ignore_case)
    reason = when(~col("supplier_known"), "NO_SUPPLIER").when(
        col("order_count") > 1, "SEVERAL_ORDERS"
    )
    return matched.withColumns(
        {"reason": reason, "order_count": coalesce("order_count", lit(0))}
    )


def lookup_failures(enriched_claims: DataFrame) -> DataFrame:
    """Return the claims that cannot be decided, with the failure reason."""
    return filter_not_null(enriched_claims, "reason").select(
        "hotel_statement_id", STATEMENT_KEY, "reason", "order_count"
    )


def filter_valid_statements(enriched_claims: DataFrame) -> DataFrame:
    """Return the claims of statements that have no lookup failures."""
    blocked_statements = materialize(
        lookup_failures(enriched_claims).select(STATEMENT_KEY).distinct()
    )
    return lookup_join(
        enriched_claims, blocked_statements, [STATEMENT_KEY], "left_anti"
    )


def resolve_competing_claims(
    classified: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each order to its first accepted claim, sorted by ``order_by``, and mark later claims NOT_FOUND.

    A claim depends on the others only through whether an earlier one was accepted for its order. A single
    aggregation therefore replaces the loop, and only contested orders are joined back.
    """
    sort_key = struct(*order_by)
    contested_orders = materialize(
        filter_not_null(classified, "payment_order_id")
        .groupBy("payment_order_id")
        .agg(
            F.min(when(is_accepted(), sort_key)).alias("taken_at"),
            F.max(sort_key).alias("last_claim"),
        )
        .filter(col("last_claim") > col("taken_at"))
        .drop("last_claim")
    )
    is_order_taken = sort_key > col("taken_at")
    updates = {
        "status_id": when(is_order_taken, outcomes.NOT_FOUND).otherwise(
            col("status_id")
        ),
        "payment_order_id": when(is_order_taken, None).otherwise(
            col("payment_order_id")
        ),
    }
    return (
        lookup_join(classified, contested_orders, ["payment_order_id"])
        .withColumns(updates)
        .drop("taken_at")
    )


def decide_statements(enriched_claims: DataFrame, as_of: datetime) -> DataFrame:
    """Decide the claims of every valid statement, ordered by statement and then by id."""
    return resolve_competing_claims(
        classify_claims(filter_valid_statements(enriched_claims), as_of),
        [STATEMENT_KEY, "hotel_statement_id"],
    )


def decide_claims_individually(
    enriched_claims: DataFrame, as_of: datetime
) -> DataFrame:
    """Decide every valid claim in id order, regardless of failures elsewhere in its statement."""
    return resolve_competing_claims(
        classify_claims(enriched_claims.filter(col("reason").isNull()), as_of),
        ["hotel_statement_id"],
    )


def update_claim_status(
    claims: DataFrame, decided: DataFrame, as_of: datetime
) -> DataFrame:
    """Set the status of each decided claim to its outcome.

    A NOT_FOUND outcome updates ``status`` but leaves ``modified`` unchanged.
    """
    joined = claims.join(
        decided.select(col("hotel_statement_id").alias("id"), "status_id"), "id", "left"
    )
    is_modified = col("status_id") != outcomes.NOT_FOUND
    updates = {
        "status": coalesce(outcome_name(col("status_id")), "status"),
        "modified": when(is_modified, to_time_column(as_of)).otherwise(col("modified")),
    }
    return joined.withColumns(updates).drop("status_id")


def update_order_status(
    orders: DataFrame, decided: DataFrame, as_of: datetime
) -> DataFrame:
    """Update the status of orders with an accepted claim. Other outcomes leave the order unchanged."""
    paid_orders = decided.filter(is_accepted()).select(
        col("payment_order_id").alias("id"), "status_id"
    )
    updates = {
        "status": coalesce(outcome_name(col("status_id")), "status"),
        "modified": when(is_accepted(), to_time_column(as_of)).otherwise(
            col("modified")
        ),
    }
    return orders.join(paid_orders, "id", "left").withColumns(updates).drop("status_id")
