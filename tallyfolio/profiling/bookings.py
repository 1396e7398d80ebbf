"""Estimates of how closely each supplier's claims match its orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    flatten,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    when,
    xxhash64,
)

from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import BOOKING_KEY, union_claims_and_orders
from tallyfolio.operators.ordering import with_running_total
from tallyfolio.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}

_ACCOUNT_KEY = ["supplier_id", "currency"]
_PAIR_JOIN_KEY = [*BOOKING_KEY, "currency"]

# KLL sketch size as a multiple of the sample size. This keeps the sketch error well below the sampling error.
_SKETCH_FACTOR = 8

# Theta sketches are exact up to 2**14 values, and have a standard error of 0.8 percent beyond that.
_SKETCH_BITS = 14


def estimate_locator_overlap(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each supplier's exact row counts and estimated distinct locator counts in claims, orders and both."""
    locator_hash = xxhash64(lower("record_locator"))
    is_claim = col("is_claim")
    sketches = (
        filter_not_null(
            union_claims_and_orders(claims, orders, *BOOKING_KEY), *BOOKING_KEY
        )
        .groupBy("supplier_id")
        .agg(
            count_if(is_claim).alias("claim_rows"),
            count_if(~is_claim).alias("order_rows"),
            theta_sketch_agg(when(is_claim, locator_hash), _SKETCH_BITS).alias(
                "claimed"
            ),
            theta_sketch_agg(when(~is_claim, locator_hash), _SKETCH_BITS).alias(
                "ordered"
            ),
        )
    )
    claim_locators = theta_sketch_estimate("claimed")
    order_locators = theta_sketch_estimate("ordered")
    shared_locators = theta_sketch_estimate(theta_intersection("claimed", "ordered"))
    return sketches.select(
        "supplier_id",
        "claim_rows",
        "order_rows",
        claim_locators.alias("claim_locators"),
        order_locators.alias("order_locators"),
        least(shared_locators, claim_locators, order_locators).alias("shared_locators"),
    )


def _sample_evenly(array_column: str, sample_size: Column) -> Column:
    """Split a sorted array into ``sample_size`` equal buckets and return the middle element of each."""
    step = size(array_column) / sample_size
    return transform(
        sequence(lit(0), sample_size - 1),
        lambda i: get(array_column, ((i + 0.5) * step).cast("int")),
    )


def _summarize_bookings(amounts: DataFrame, stand_ins: int) -> DataFrame:
    """Return the count, min, max and sample of ``claims`` and ``orders`` per booking and currency that has both."""
    sides = amounts.groupBy(*_PAIR_JOIN_KEY, "is_claim").agg(
        count("*").alias("count"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        kll_sketch_agg_bigint("cents", _SKETCH_FACTOR * stand_ins).alias("sketch"),
    )
    probabilities = expr(
        f"array({', '.join(f'{(step + 0.5) / stand_ins}d' for step in range(stand_ins))})"
    )
    # When all values are equal, every quantile is that value, so skip deserializing the sketch.
    is_constant = col("low") == col("high")
    quantiles = when(is_constant, array("low")).otherwise(
        kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    sides = sides.withColumn("grid", quantiles)
    samples = _sample_evenly("grid", least("count", size("grid"))).alias("values")
    sides = sides.select(
        *_PAIR_JOIN_KEY,
        "is_claim",
        struct("count", "low", "high", samples).alias("side"),
    )
    pivoted = sides.groupBy(*_PAIR_JOIN_KEY).agg(
        max_by("side", "is_claim"), min_by("side", "is_claim"), count("*")
    )
    return pivoted.toDF(*_PAIR_JOIN_KEY, "claims", "orders", "sides").filter(
        col("sides") == 2
    )


def compute_weighted_gaps(
    claims: DataFrame, orders: DataFrame, stand_ins: int
) -> DataFrame:
    """Return the number of claim-order pairs represented (``weight``) per supplier, currency and ``gap`` in cents.

    Each booking yields at most ``stand_ins`` gaps, with its exact min and max. Only the first carries ``pairs``.
    """
    costs = orders.select(
        *BOOKING_KEY,
        col("total_cost_currency").alias("currency"),
        col("total_cost").alias("amount"),
    )
    amounts = filter_not_null(
        union_claims_and_orders(claims, costs, *_PAIR_JOIN_KEY, "amount"),
        *_PAIR_JOIN_KEY,
        "amount",
    )
    bookings = _summarize_bookings(
        amounts.withColumn("cents", (col("amount") * 100).cast("bigint")), stand_ins
    )
    differences = transform(
        "orders.values",
        lambda cost: transform("claims.values", lambda amount: cost - amount),
    )
    sample_size = least(size("gaps"), lit(stand_ins))
    pair_count = col("claims.count") * col("orders.count")
    sampled = bookings.withColumn("gaps", sort_array(flatten(differences))).select(
        *_ACCOUNT_KEY,
        pair_count.alias("pairs"),
        (pair_count / sample_size).alias("weight"),
        (col("orders.low") - col("claims.high")).alias("low"),
        (col("orders.high") - col("claims.low")).alias("high"),
        _sample_evenly("gaps", sample_size).alias("gaps"),
    )
    return (
        sampled.select("*", posexplode_outer("gaps").alias("nth", "gap"))
        .groupBy(*_ACCOUNT_KEY, "gap")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(when(col("nth") == 0, col("pairs"))).alias("pairs"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def estimate_gap_quantiles(
    claims: DataFrame, orders: DataFrame, stand_ins: int = 500
) -> DataFrame:
    """Return the pair count, min, max and approximate quantiles of cost minus claim, per supplier and currency.

    For every booking, the claim amounts, order costs and their differences are each downsampled to at most
    ``stand_ins`` evenly spaced values. This gives a relative rank error of at most 1.5 / ``stand_ins``, and the
    sketches add about a third of that. Count, min and max are exact, and row pairs are never materialized.
    """
    gaps = materialize(compute_weighted_gaps(claims, orders, stand_ins))
    totals = gaps.groupBy(*_ACCOUNT_KEY).agg(F.sum("pairs").alias("pair_count"))
    ranked = lookup_join(
        with_running_total(gaps, _ACCOUNT_KEY, ["gap"], col("weight"), "reached"),
        totals,
        _ACCOUNT_KEY,
        "inner",
    )
    stats = {"min_gap": F.min("low"), "max_gap": F.max("high")}
    for name, probability in QUANTILES.items():
        stats[name] = F.min(
            when(col("reached") >= probability * col("pair_count"), col("gap"))
        )
    decimal_stats = [
        (cents.cast("decimal(13,0)") / 100).cast("decimal(11,2)").alias(name)
        for name, cents in stats.items()
    ]
    return ranked.groupBy(*_ACCOUNT_KEY, "pair_count").agg(*decimal_stats)
