"""Backlog reports on pending claims and unclaimed orders."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    sequence,
    when,
)

from tallyfolio.functions.money import total
from tallyfolio.functions.times import day_of, to_time_column
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_claims,
    select_orders,
    available_orders,
    flag_known_supplier,
    unclaimed_orders,
    undecided_claims,
    filter_known_supplier,
    anti_join_on_booking,
)
from tallyfolio.operators.ordering import cumulative_window
from tallyfolio.sources.scratch import materialize

# Inclusive upper bound of each age band, in days since checkout.
_AGE_BANDS = {"DAYS_0_30": 30, "DAYS_31_90": 90, "DAYS_91_180": 180}


def find_pending_claims(
    claims: DataFrame, suppliers: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Return undecided claims with their age. ``stuck`` flags those with no known supplier, which every run skips."""
    pending_claims = flag_known_supplier(
        undecided_claims(claims, ledger), suppliers
    ).withColumns(
        {
            "age_days": datediff(to_time_column(as_of).cast("date"), day_of("created")),
            "stuck": ~col("supplier_known"),
        }
    )
    return select_claims(
        pending_claims, "supplier_id", "amount", "currency", "age_days", "stuck"
    )


def compute_unclaimed_order_aging(
    orders: DataFrame, claims: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate the count and cost of unclaimed orders by supplier, currency and age since checkout."""
    age_days = datediff(to_time_column(as_of).cast("date"), day_of("checkout"))
    age_band = when(col("checkout").isNull(), "UNKNOWN").when(
        col("checkout") > to_time_column(as_of), "FUTURE"
    )
    for name, max_days in _AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_days, name)
    return (
        unclaimed_orders(orders, claims, ledger)
        .groupBy(
            "supplier_id",
            col("total_cost_currency").alias("currency"),
            age_band.otherwise("OVER_180").alias("age_band"),
        )
        .agg(count("*").alias("order_count"), total("total_cost").alias("total_cost"))
    )


def not_found_causes(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return claims that will match no order in the next run, with the cause and any related order.

    The small set of unmatched claims is materialized first, so only orders sharing their locators are examined.
    """
    pending_claims = select_claims(undecided_claims(claims, ledger), *BOOKING_KEY)
    unmatched_claims = materialize(
        filter_known_supplier(
            anti_join_on_booking(pending_claims, available_orders(orders, ledger)),
            suppliers,
        )
    )
    locators = unmatched_claims.select("record_locator").distinct()
    same_locator_orders = lookup_join(
        select_orders(orders, *BOOKING_KEY), locators, ["record_locator"], "left_semi"
    )
    booking_lookup = materialize(
        same_locator_orders.groupBy(*BOOKING_KEY).agg(
            F.min("payment_order_id").alias("own_order")
        )
    )
    locator_lookup = booking_lookup.groupBy("record_locator").agg(
        F.min("own_order").alias("any_order")
    )
    cause = (
        when(col("record_locator").isNull(), "NO_LOCATOR")
        .when(col("own_order").isNotNull(), "ORDER_USED")
        .when(col("any_order").isNotNull(), "OTHER_SUPPLIER")
        .otherwise("UNKNOWN_LOCATOR")
    )
    return lookup_join(
        lookup_join(unmatched_claims, booking_lookup, BOOKING_KEY),
        locator_lookup,
        ["record_locator"],
    ).select(
        "hotel_statement_id",
        "supplier_id",
        cause.alias("cause"),
        coalesce("own_order", "any_order").alias("payment_order_id"),
    )


def compute_daily_backlog(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count opened, closed and pending claims per calendar day, with the mean wait time of the closed claims.

    Claims are pre-aggregated to daily counts, so the running sum processes at most one row per day.
    """
    first_decisions = (
        filter_not_null(ledger, "created")
        .groupBy("hotel_statement_id")
        .agg(F.min("created").alias("decided"))
    )
    closed_on = when(
        col("decided").isNotNull(), greatest(day_of("decided"), day_of("created"))
    )
    claim_intervals = (
        select_claims(filter_not_null(claims, "created"), "created")
        .join(first_decisions, "hotel_statement_id", "left")
        .select(day_of("created").alias("opened_on"), closed_on.alias("closed_on"))
        .withColumn("wait", datediff("closed_on", "opened_on"))
    )
    is_close_event = col("event") == "closed_on"
    daily_stats = (
        filter_not_null(
            claim_intervals.unpivot(
                "wait", ["opened_on", "closed_on"], "event", "active_day"
            ),
            "active_day",
        )
        .groupBy("active_day")
        .agg(
            count_if(~is_close_event).alias("opened"),
            count_if(is_close_event).alias("closed"),
            avg(when(is_close_event, col("wait"))).alias("mean_wait_days"),
        )
    )
    fill_end_date = coalesce(
        date_sub(lead("active_day").over(Window.orderBy("active_day")), 1), "active_day"
    )
    backlog = F.sum(col("opened") - col("closed")).over(
        cumulative_window([], "active_day")
    )
    calendar = daily_stats.withColumns(
        {"backlog": backlog, "quiet_until": fill_end_date}
    ).withColumn("day", explode(sequence("active_day", "quiet_until")))
    is_active_day = col("day") == col("active_day")
    return calendar.select(
        "day",
        *(
            when(is_active_day, col(count_col)).otherwise(0).alias(count_col)
            for count_col in ("opened", "closed")
        ),
        "backlog",
        when(is_active_day, col("mean_wait_days")).alias("mean_wait_days"),
    )
