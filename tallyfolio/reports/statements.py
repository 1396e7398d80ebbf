"""Reports on statements in the legacy schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, rtrim, when

from tallyfolio import outcomes
from tallyfolio.functions.status import has_status
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import BOOKING_KEY, lowercase_locator
from tallyfolio.operators.statements import (
    STATEMENT_KEY,
    filter_claims_in_statements,
    filter_pending,
    rtrim_columns,
)

_ACCEPTED = outcomes.NAMES[outcomes.CONCILIATED]

# Maps each settlement report column to the claim statuses it counts.
_STATUS_GROUPS = {
    "accepted": [_ACCEPTED],
    "disputed": [outcomes.NAMES[code] for code in outcomes.DISPUTED_CODES],
    "parked": [outcomes.NAMES[code] for code in outcomes.RETRYABLE_CODES],
    "pending": [outcomes.PENDING],
}


def find_pending_statements(claims: DataFrame) -> DataFrame:
    """Return statements with pending claims. Pending claims without a statement are grouped in a separate row."""
    return (
        rtrim_columns(filter_pending(claims), STATEMENT_KEY)
        .groupBy(STATEMENT_KEY)
        .agg(
            count("*").alias("pending_claims"), F.min("created").alias("oldest_created")
        )
    )


def compute_settlement_status(claims: DataFrame) -> DataFrame:
    """Classify each statement as SETTLED if all claims are accepted, BLOCKED if any is pending, otherwise OPEN."""
    count_exprs = [
        count_if(has_status(*statuses)).alias(group_name)
        for group_name, statuses in _STATUS_GROUPS.items()
    ]
    status_counts = (
        filter_claims_in_statements(claims)
        .groupBy(STATEMENT_KEY)
        .agg(count("*").alias("claim_count"), *count_exprs)
    )
    other_count = col("claim_count") - sum(map(col, _STATUS_GROUPS))
    state = (
        when(col("accepted") == col("claim_count"), "SETTLED")
        .when(col("pending") > 0, "BLOCKED")
        .otherwise("OPEN")
    )
    return status_counts.withColumns({"other": other_count, "state": state})


def find_double_billed_bookings(claims: DataFrame) -> DataFrame:
    """Return bookings billed more than once, comparing locators case-insensitively.

    A plain count finds the duplicate keys first, so the two expensive distinct counts run only on their claims.
    """
    normalized_claims = lowercase_locator(filter_not_null(claims, *BOOKING_KEY))
    duplicate_keys = (
        normalized_claims.groupBy(*BOOKING_KEY)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return (
        lookup_join(normalized_claims, duplicate_keys, BOOKING_KEY, "left_semi")
        .groupBy("supplier_id", col("record_locator").alias("locator"))
        .agg(
            count("*").alias("claim_count"),
            F.min("id").alias("first_claim_id"),
            count_distinct(rtrim(STATEMENT_KEY)).alias("statement_count"),
            count_distinct("amount").alias("amount_count"),
            count_if(has_status(_ACCEPTED)).alias("accepted_claims"),
            count_if(has_status(outcomes.PENDING)).alias("pending_claims"),
        )
    )
