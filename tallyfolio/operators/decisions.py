"""Classify matched claims and build their ledger rows and audit trail."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tallyfolio import outcomes
from tallyfolio.functions import rules
from tallyfolio.functions.money import cast_to_money
from tallyfolio.functions.status import has_outcome, is_accepted, outcome_label
from tallyfolio.functions.times import to_time_column
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    available_orders_by_booking,
    select_claim_rule_inputs,
    undecided_claims,
    with_tolerances,
)


def classify_claims(matched: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add each matched claim's outcome as ``status_id``."""
    return matched.withColumn(
        "status_id", rules.evaluate_outcome(to_time_column(as_of))
    )


def decide_outstanding(
    claims: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return every undecided claim whose supplier exists, with its available order and its outcome.

    Used orders are filtered out before the join, so a claim on one is retained and classified as not found. Claims
    are decided independently of each other: only the given ledger makes an order unavailable.
    """
    pending_claims = with_tolerances(
        select_claim_rule_inputs(undecided_claims(claims, ledger)), suppliers
    )
    return classify_claims(
        lookup_join(
            pending_claims, available_orders_by_booking(orders, ledger), BOOKING_KEY
        ),
        as_of,
    )


def build_ledger_rows(
    decided: DataFrame, as_of: datetime | Column, *columns: str | Column
) -> DataFrame:
    """Build a ledger row for each decision, with any additional ``columns``. Ledger ids are not assigned here.

    The order and amount are set only for claims that reached the tolerance check, and the adjustment only for
    accepted claims.
    """
    tolerance_checked = has_outcome(*outcomes.TOLERANCE_CHECKED_CODES)
    accepted = is_accepted()
    timestamp = to_time_column(as_of)
    error_context = concat(
        lit("The adjustment of claim "), col("hotel_statement_id").cast("string")
    )
    return decided.select(
        "hotel_statement_id",
        when(tolerance_checked, col("payment_order_id")).alias("payment_order_id"),
        when(tolerance_checked, col("amount")).alias("conciliated_amount"),
        when(tolerance_checked, col("currency")).alias("conciliated_amount_currency"),
        when(accepted, cast_to_money(rules.amount_difference(), error_context)).alias(
            "adjustment_amount"
        ),
        when(accepted, col("currency")).alias("adjustment_amount_currency"),
        "status_id",
        timestamp.alias("created"),
        timestamp.alias("modified"),
        *columns,
    )


def audit_trail(decided: DataFrame) -> DataFrame:
    """Return each decision with the order it was compared against, which the ledger omits for some outcomes."""
    label = outcome_label(col("status_id")).alias("label")
    return decided.select("hotel_statement_id", *BOOKING_KEY, "payment_order_id", label)
