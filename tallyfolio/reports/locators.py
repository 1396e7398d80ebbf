"""Reports on record locators (booking codes)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, upper, when

from tallyfolio.functions.times import month_of
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.matching import union_claims_and_orders
from tallyfolio.operators.ordering import cumulative_window

# A valid locator is six alphanumeric characters and is case-insensitive.
_LOCATOR_PATTERN = r"\A[A-Za-z0-9]{6}\z"
POSSIBLE_CODES = 36**6


def compute_locator_coverage(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Count claims and orders per lowercased locator. ``side`` indicates which of the two tables contain it."""
    locator_counts = (
        filter_not_null(
            union_claims_and_orders(claims, orders, "record_locator"), "record_locator"
        )
        .groupBy(lower("record_locator").alias("locator"))
        .agg(
            count_if("is_claim").alias("claim_count"),
            count_if(~col("is_claim")).alias("order_count"),
        )
    )
    side = (
        when(col("order_count") == 0, "CLAIMS_ONLY")
        .when(col("claim_count") == 0, "ORDERS_ONLY")
        .otherwise("BOTH")
    )
    return locator_counts.select(
        "locator", side.alias("side"), "claim_count", "order_count"
    )


def forecast_locator_capacity(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Count new and cumulative locators per month, and estimate the months until exhaustion at that month's rate.

    Locators are pre-aggregated to monthly counts, so the running sum processes at most one row per month.
    """
    locator_usage = filter_not_null(
        union_claims_and_orders(claims, orders, "record_locator", "created"), "created"
    )
    monthly_counts = (
        locator_usage.filter(col("record_locator").rlike(_LOCATOR_PATTERN))
        .groupBy(upper("record_locator"))
        .agg(F.min("created").alias("first_used"))
        .groupBy(month_of("first_used").alias("month"))
        .agg(count("*").alias("new_codes"))
        .withColumn(
            "used_codes", F.sum("new_codes").over(cumulative_window([], "month"))
        )
    )
    return monthly_counts.withColumns(
        {
            "used_share": col("used_codes") / POSSIBLE_CODES,
            "months_left": (POSSIBLE_CODES - col("used_codes")) / col("new_codes"),
        }
    )
