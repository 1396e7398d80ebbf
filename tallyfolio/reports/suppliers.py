"""Reports on supplier billing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    trim,
    upper,
    when,
)

from tallyfolio import outcomes
from tallyfolio.functions.money import total
from tallyfolio.functions.status import has_outcome, is_accepted
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_claims,
    select_suppliers,
    select_claim_rule_inputs,
    orders_by_booking,
)
from tallyfolio.operators.views import latest_outcomes
from tallyfolio.sources.scratch import materialize


def currency_mismatches(
    claims: DataFrame, orders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate claims rejected for a currency mismatch by supplier and currency pair.

    The ledger does not reference an order for these claims, so orders are filtered to their booking keys and rejoined.
    ``spelling_only`` flags pairs that differ only in case or surrounding spaces.
    """
    rejected_ids = (
        ledger.filter(has_outcome(outcomes.WRONG_CURRENCY))
        .select("hotel_statement_id")
        .distinct()
    )
    rejected_claims = materialize(
        select_claim_rule_inputs(claims).join(
            rejected_ids, "hotel_statement_id", "left_semi"
        )
    )
    matching_orders = lookup_join(
        orders,
        rejected_claims.select(*BOOKING_KEY).distinct(),
        BOOKING_KEY,
        "left_semi",
    )
    normalized_currencies_match = upper(trim("claimed_currency")) == upper(
        trim("expected_currency")
    )
    return (
        lookup_join(
            rejected_claims, orders_by_booking(matching_orders), BOOKING_KEY, "inner"
        )
        .withColumnsRenamed(
            {"currency": "claimed_currency", "total_cost_currency": "expected_currency"}
        )
        .groupBy("supplier_id", "claimed_currency", "expected_currency")
        .agg(
            count("*").alias("claim_count"),
            total("amount").alias("claimed_total"),
            total("total_cost").alias("expected_total"),
        )
        .withColumn("spelling_only", normalized_currencies_match.eqNullSafe(True))
    )


def compute_inactive_exposure(
    claims: DataFrame, suppliers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate accepted and undecided claims for inactive suppliers. No reconciliation rule checks supplier status."""
    supplier_statuses = select_suppliers(
        suppliers.withColumn("supplier_status", trim("status")), "supplier_status"
    )
    inactive_suppliers = supplier_statuses.filter(
        ~col("supplier_status").eqNullSafe("ACTIVE")
    )
    decided_claims = ledger.groupBy("hotel_statement_id").agg(
        (count_if(is_accepted()) > 0).alias("accepted")
    )
    accepted = col("accepted")
    undecided = col("accepted").isNull()
    return (
        lookup_join(
            select_claims(claims, "supplier_id", "amount", "currency"),
            inactive_suppliers,
            ["supplier_id"],
            "inner",
        )
        .join(decided_claims, "hotel_statement_id", "left")
        .filter(accepted | undecided)
        .groupBy("supplier_id", "currency", "supplier_status")
        .agg(
            count_if(accepted).alias("accepted_claims"),
            total(when(accepted, col("amount"))).alias("accepted_amount"),
            count_if(undecided).alias("undecided_claims"),
            total(when(undecided, col("amount"))).alias("undecided_amount"),
        )
    )


def rank_suppliers_by_rejections(
    claims: DataFrame, suppliers: DataFrame, ledger: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` suppliers per country by rejected claim count, using each claim's latest outcome.

    Spark applies the limit on ``place`` in every task before the shuffle, which avoids a full sort per country.
    """
    decided_claims = select_claims(claims, "supplier_id").join(
        latest_outcomes(ledger.filter(has_outcome())), "hotel_statement_id"
    )
    supplier_counts = decided_claims.groupBy("supplier_id").agg(
        count("*").alias("decided"),
        *(
            count_if(has_outcome(code)).alias(outcomes.NAMES[code].lower())
            for code in outcomes.REFUSED
        ),
        count_if(has_outcome(*outcomes.REFUSED)).alias("refused"),
    )
    rank_window = Window.partitionBy("country").orderBy(desc("refused"), "supplier_id")
    return (
        supplier_counts.filter(col("refused") > 0)
        .join(select_suppliers(suppliers, "country"), "supplier_id")
        .select(
            "supplier_id",
            "country",
            row_number().over(rank_window).alias("place"),
            *supplier_counts.columns[1:],
        )
        .filter(col("place") <= top_n)
        .withColumn("refused_share", col("refused") / col("decided"))
    )
