"""Suggest the intended order for each unmatched claim, using a model trained on hotel corrections.

A claim-order pair is scored on its matching fields and its time difference. Weights are non-negative, so among
unclaimed orders that match a claim on the same fields, the one nearest in time scores highest. Selecting the
nearest order for every combination of matching fields therefore finds the best order for the claim's supplier
or locator without enumerating all candidates, however many there are.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    lit,
    log1p,
    nullif,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from tallyfolio.functions.times import (
    day_of,
    to_time_column,
    seconds_between,
    to_interval,
)
from tallyfolio.learning.evaluation import publish_predictions
from tallyfolio.learning.logistic import fit_weights, predict_probability, weights_table
from tallyfolio.operators.groups import (
    filter_not_null,
    first_per_group,
    last_per_group,
    median_days,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.likeness import with_masked_keys
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_claim_rule_inputs,
    orders_by_booking,
    anti_join_on_booking,
)
from tallyfolio.operators.nearest import join_nearest_in_time
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import CLAIMS, FEED, ID, ORDERS, Table
from tallyfolio.sources.scratch import materialize

MATCHING_WEIGHTS = weights_table("matching_weights")
ORDER_SUGGESTIONS = Table(
    "order_suggestions",
    {
        "hotel_statement_id": ID,
        "corrected_order_id": ID,
        "suggested_order_id": ID,
        "score": "double",
    },
    key=("hotel_statement_id",),
)

_MATCH_COLUMNS = ("supplier_id", "price", "locator")
FEATURES = (
    "same_supplier_id",
    "same_price",
    "same_locator",
    "near_locator",
    "unclaimed",
    "closeness",
)

_MATCHING_DELAY_KEY = "matching_delay_days"


def label_unmatched_claims(
    claims: DataFrame, orders: DataFrame, feed: DataFrame
) -> DataFrame:
    """Label each dated, unmatched claim with the order that its latest feed message references, if any."""
    messages = filter_not_null(feed, "hotel_statement_id").select(
        "hotel_statement_id", "message_id", *BOOKING_KEY
    )
    corrections = lookup_join(
        last_per_group(messages, ["hotel_statement_id"], by=["message_id"]),
        orders_by_booking(orders),
        BOOKING_KEY,
        "inner",
    ).selectExpr(
        "hotel_statement_id",
        "payment_order_id AS corrected_order_id",
        "checkout AS corrected_checkout",
    )
    unmatched = select_claim_rule_inputs(
        anti_join_on_booking(filter_not_null(claims, "created"), orders), "created"
    )
    return unmatched.join(corrections, "hotel_statement_id", "left")


def _with_match_columns(df: DataFrame, amount_col: str, currency_col: str) -> DataFrame:
    """Add a normalized ``locator`` and ``price``, a hash of amount and currency, to claims or orders."""
    price_hash = when(
        col(amount_col).isNotNull() & col(currency_col).isNotNull(),
        xxhash64(amount_col, currency_col),
    )
    return df.withColumns(
        {"locator": nullif(upper(trim("record_locator")), lit("")), "price": price_hash}
    )


def _blocking_keys(df: DataFrame) -> DataFrame:
    """Return one row per blocking ``key``: locator, supplier, or supplier plus masked locator; with and without price."""
    locator_keys = array(when(col("locator").isNotNull(), xxhash64("locator")))
    masks = array_append(coalesce("masked_keys", array()), lit(0).cast("bigint"))
    supplier_keys = transform(masks, lambda mask: xxhash64("supplier_id", mask))
    base_keys = when(col("supplier_id").isNull(), locator_keys).otherwise(
        concat(locator_keys, supplier_keys)
    )
    keyed = with_masked_keys(df, "locator").select(
        "id", "time", "price", explode(base_keys).alias("loose")
    )
    keys = array("loose", when(col("price").isNotNull(), xxhash64("loose", "price")))
    return filter_not_null(keyed, "loose").select(
        "id", "time", explode(keys).alias("key")
    )


def _price_keys(df: DataFrame, time_col: str) -> DataFrame:
    return filter_not_null(df, "supplier_id", "price").select(
        "id", time_col, xxhash64("price", "supplier_id")
    )


def _nearest_orders(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct (claim id, order id) pairs for the orders nearest in time under each of a claim's keys."""
    claim_keys = _blocking_keys(claims).union(_price_keys(claims, "created"))
    order_keys = _blocking_keys(orders.filter("unclaimed")).union(
        _price_keys(orders, "checkout")
    )
    claim_keys = materialize(filter_not_null(claim_keys, "key"))
    candidates = lookup_join(
        filter_not_null(order_keys, "time"),
        claim_keys.select("key").distinct(),
        ["key"],
        "left_semi",
    )
    nearest = join_nearest_in_time(claim_keys, candidates).select(
        "id", explode(array("before.id", "after.id"))
    )
    return nearest.toDF("hotel_statement_id", "payment_order_id").distinct()


def generate_candidate_pairs(
    unmatched: DataFrame, claims: DataFrame, orders: DataFrame, typical_delay: timedelta
) -> DataFrame:
    """Pair unmatched claims with candidate orders and compute the model features for each pair.

    A claim's time is the checkout estimated from its creation date. An order without a checkout falls back to
    its creation time. Orders with the claim's supplier and price that check out nearest to it are candidates
    even if already claimed; the nearest of those is the baseline prediction.
    """
    prepared_claims = _with_match_columns(unmatched, "amount", "currency").withColumns(
        {
            "id": col("hotel_statement_id"),
            "time": col("created") - to_interval(typical_delay),
        }
    )
    claimed_bookings = claims.select(
        *BOOKING_KEY, lit(True).alias("claimed")
    ).distinct()
    prepared_orders = _with_match_columns(
        lookup_join(orders, claimed_bookings, BOOKING_KEY),
        "total_cost",
        "total_cost_currency",
    ).selectExpr(
        "id",
        *_MATCH_COLUMNS,
        "checkout",
        "coalesce(checkout, created) AS time",
        "claimed IS NULL AS unclaimed",
    )
    prepared_orders = materialize(prepared_orders)
    order_details = prepared_orders.withColumnRenamed("id", "payment_order_id")
    pairs = lookup_join(
        _nearest_orders(prepared_claims, prepared_orders),
        order_details,
        ["payment_order_id"],
        "inner",
    )
    pairs = with_masked_keys(pairs, "locator").select(
        "hotel_statement_id", struct("*").alias("order")
    )

    match_features = {
        f"same_{column}": col(column) == col(f"order.{column}")
        for column in _MATCH_COLUMNS
    }
    match_features["near_locator"] = arrays_overlap("masked_keys", "order.masked_keys")
    weeks_apart = (
        F.abs(seconds_between(col("time"), col("order.time")))
        / timedelta(weeks=1).total_seconds()
    )
    return pairs.join(
        with_masked_keys(prepared_claims, "locator"), "hotel_statement_id"
    ).select(
        "hotel_statement_id",
        "order.payment_order_id",
        "created",
        "corrected_order_id",
        "order.unclaimed",
        *(
            is_match.eqNullSafe(True).alias(name)
            for name, is_match in match_features.items()
        ),
        (-log1p(weeks_apart)).alias("closeness"),
        F.abs(seconds_between(col("order.checkout"), col("created"))).alias(
            "seconds_apart"
        ),
    )


def select_best_orders(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each claim's highest-scoring candidate under the stored model, along with the baseline prediction."""
    scored = pairs.withColumn("score", predict_probability(weights)).withColumn(
        "doubt", -col("score")
    )
    best = first_per_group(
        scored, ["hotel_statement_id"], by=["doubt", "payment_order_id"]
    )
    baseline_candidates = filter_not_null(
        pairs.filter("same_supplier_id AND same_price"), "seconds_apart"
    )
    nearest = first_per_group(
        baseline_candidates,
        ["hotel_statement_id"],
        by=["seconds_apart", "payment_order_id"],
    )
    return best.selectExpr(
        "hotel_statement_id", "payment_order_id AS suggested_order_id", "score"
    ).join(
        nearest.selectExpr("hotel_statement_id", "payment_order_id AS baseline"),
        "hotel_statement_id",
        "left",
    )


def suggest_with_stored_model(book: Book, since: datetime) -> DataFrame:
    """Suggest orders for unmatched claims created at or after ``since``, without retraining."""
    claims, orders, feed, weights = book.read_all(
        CLAIMS, ORDERS, FEED, MATCHING_WEIGHTS
    )
    unmatched = materialize(
        label_unmatched_claims(
            claims.filter(col("created") >= to_time_column(since)), orders, feed
        )
    )
    return select_best_orders(
        generate_candidate_pairs(
            unmatched, claims, orders, timedelta(days=book.notes[_MATCHING_DELAY_KEY])
        ),
        weights,
    )


def suggest_orders(book: Book, cutoff: datetime) -> DataFrame:
    """Train on corrected claims created before ``cutoff``, and suggest an order for each later unmatched claim.

    Model and baseline hit rates are evaluated on the later corrected claims and written to ``model_report``.
    """
    claims, orders, feed = book.read_all(CLAIMS, ORDERS, FEED)
    unmatched = materialize(label_unmatched_claims(claims, orders, feed))
    is_test = col("created") >= to_time_column(cutoff)
    is_train = ~is_test & col("corrected_order_id").isNotNull()
    delay_days = median_days(
        unmatched.filter(is_train),
        datediff(day_of("created"), day_of("corrected_checkout")),
    )

    pairs = materialize(
        generate_candidate_pairs(
            unmatched.filter(is_train | is_test),
            claims,
            orders,
            timedelta(days=delay_days),
        )
    )
    train_pairs = pairs.filter(is_train).withColumn(
        "meant", col("payment_order_id") == col("corrected_order_id")
    )
    weights = fit_weights(train_pairs, FEATURES, "meant", never_negative=True)
    book.commit(
        Replace(MATCHING_WEIGHTS, weights), notes={_MATCHING_DELAY_KEY: delay_days}
    )

    best = select_best_orders(pairs.filter(is_test), book.read(MATCHING_WEIGHTS))
    label = col("corrected_order_id")
    hits = [
        when(label.isNotNull(), label.eqNullSafe(col(prediction_col)).cast("int"))
        for prediction_col in ("suggested_order_id", "baseline")
    ]
    suggestions = unmatched.filter(is_test).join(best, "hotel_statement_id", "left")
    return publish_predictions(book, ORDER_SUGGESTIONS, suggestions, "hit rate", *hits)
