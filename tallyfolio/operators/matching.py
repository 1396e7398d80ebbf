"""Match each claim to its supplier and order.

No foreign key links a claim to its order. They are joined on the booking key: a supplier and a locator, both non-null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, lower, min_by, struct, xxhash64

from tallyfolio.operators.groups import filter_not_null, hash_prefixed_keys
from tallyfolio.operators.joins import lookup_join, filter_unreferenced
from tallyfolio.operators.sieve import build_key_prefilter

BOOKING_KEY = ["supplier_id", "record_locator"]

# The order columns required by the rules.
ORDER_RULE_COLUMNS = [
    "payment_order_id",
    "total_cost",
    "total_cost_currency",
    "checkout",
]


def select_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Select the claim id under its foreign key name, ``hotel_statement_id``, plus the given columns."""
    return claims.select(col("id").alias("hotel_statement_id"), *columns)


def select_orders(orders: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the order id under its foreign key name, ``payment_order_id``, plus the given columns."""
    return orders.select(col("id").alias("payment_order_id"), *columns)


def select_suppliers(suppliers: DataFrame, *columns: str) -> DataFrame:
    """Select the supplier id under its foreign key name, ``supplier_id``, plus the given columns."""
    return suppliers.select(col("id").alias("supplier_id"), *columns)


def union_claims_and_orders(
    claims: DataFrame, orders: DataFrame, *columns: str
) -> DataFrame:
    """Union the given columns of claims and orders, adding an ``is_claim`` flag."""
    return claims.select(*columns, lit(True).alias("is_claim")).union(
        orders.select(*columns, lit(False))
    )


def select_claim_rule_inputs(claims: DataFrame, *columns: str) -> DataFrame:
    """Select the claim columns required by the rules, plus any additional columns."""
    return select_claims(claims, *BOOKING_KEY, "amount", "currency", *columns)


def select_order_rule_inputs(orders: DataFrame, *columns: str) -> DataFrame:
    """Select the order columns required by the rules, plus any additional columns."""
    return select_orders(orders, *ORDER_RULE_COLUMNS[1:], *columns)


def undecided_claims(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return claims not referenced by the ledger. Every outcome is final, so any ledger row counts as a decision."""
    return filter_unreferenced(claims, ledger, "hotel_statement_id")


def available_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return orders not referenced by the ledger. A disputed amount consumes an order just as a payment does."""
    return filter_unreferenced(orders, ledger, "payment_order_id")


def anti_join_on_booking(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the claims or orders in ``left`` whose booking key has no match in ``right``."""
    return lookup_join(
        left,
        filter_not_null(right, *BOOKING_KEY).select(*BOOKING_KEY).distinct(),
        BOOKING_KEY,
        "left_anti",
    )


def unclaimed_orders(
    orders: DataFrame, claims: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return available orders that have no matching claim."""
    return anti_join_on_booking(available_orders(orders, ledger), claims)


def unmatched_claims_and_orders(
    claims: DataFrame, orders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Union the unmatched claims and unclaimed orders that remain after exact matching.

    An order's cost maps to ``amount`` and ``currency``. ``time`` is a claim's creation time or an order's checkout.
    """
    order_renames = {
        "total_cost": "amount",
        "total_cost_currency": "currency",
        "checkout": "time",
    }
    return union_claims_and_orders(
        anti_join_on_booking(claims, orders).withColumnRenamed("created", "time"),
        unclaimed_orders(orders, claims, ledger).withColumnsRenamed(order_renames),
        "id",
        *BOOKING_KEY,
        *order_renames.values(),
    )


def filter_known_supplier(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Keep the claims or orders whose supplier exists."""
    return lookup_join(df, select_suppliers(suppliers), ["supplier_id"], "left_semi")


def flag_known_supplier(
    df: DataFrame, suppliers: DataFrame, *columns: str
) -> DataFrame:
    """Add a ``supplier_known`` flag and the given supplier columns, keeping all rows."""
    known_suppliers = select_suppliers(suppliers, *columns).withColumn(
        "supplier_known", lit(True)
    )
    return lookup_join(df, known_suppliers, ["supplier_id"]).withColumn(
        "supplier_known", col("supplier_known").isNotNull()
    )


def select_tolerances(suppliers: DataFrame) -> DataFrame:
    """Select each supplier's id and its two tolerances as ``tolerance_perc`` and ``tolerance_max``."""
    return suppliers.selectExpr(
        "id",
        "conciliation_tolerance_perc AS tolerance_perc",
        "conciliation_tolerance_max AS tolerance_max",
    )


def with_tolerances(claims: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join claims to their supplier's tolerances. Claims without a supplier are dropped and stay undecided."""
    tolerances = select_tolerances(suppliers).withColumnRenamed("id", "supplier_id")
    return lookup_join(claims, tolerances, ["supplier_id"], "inner")


def orders_by_booking(orders: DataFrame) -> DataFrame:
    """Return one row per booking, with the rule columns of its lowest-id order and its ``order_count``.

    Claims are joined to this and never to the orders themselves, so a placeholder locator that many rows
    on both sides share cannot cause join fan-out.
    """
    first_order = min_by(struct(*ORDER_RULE_COLUMNS), "payment_order_id")
    return (
        filter_not_null(select_order_rule_inputs(orders, *BOOKING_KEY), *BOOKING_KEY)
        .groupBy(hash_prefixed_keys(BOOKING_KEY))
        .agg(first_order.alias("first"), count("*").alias("order_count"))
        .select(*BOOKING_KEY, "first.*", "order_count")
    )


def available_orders_by_booking(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ``orders_by_booking`` for the available orders, optimized for nearly unique booking keys.

    Counting key hashes identifies possible duplicates. All other orders skip the aggregation's sort and shuffle.
    """
    hashed = filter_not_null(orders, *BOOKING_KEY).withColumn(
        "booking_hash", xxhash64(*BOOKING_KEY)
    )
    maybe_duplicate = build_key_prefilter(
        hashed.groupBy("booking_hash").count().filter(col("count") > 1).drop("count")
    )
    available = available_orders(hashed, ledger)
    unique_orders = select_order_rule_inputs(
        available.filter(~maybe_duplicate), *BOOKING_KEY
    ).withColumn("order_count", lit(1).cast("bigint"))
    return orders_by_booking(available.filter(maybe_duplicate)).unionByName(
        unique_orders
    )


def lowercase_locator(df: DataFrame) -> DataFrame:
    """Convert ``record_locator`` to lowercase."""
    return df.withColumn("record_locator", lower("record_locator"))


def match_orders(
    claims: DataFrame, orders: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Left join each claim to its booking's order rule columns and ``order_count``, which are null if unmatched."""
    if ignore_case:
        claims = lowercase_locator(claims)
        orders = lowercase_locator(orders)
    return lookup_join(claims, orders_by_booking(orders), BOOKING_KEY)


def build_rule_inputs(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame, *columns: str
) -> DataFrame:
    """Build the rule inputs for each claim whose supplier exists, plus the given claim ``columns``."""
    return match_orders(
        with_tolerances(select_claim_rule_inputs(claims, *columns), suppliers), orders
    )
