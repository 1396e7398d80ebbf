"""Find orders whose locator differs from a claim's by one character."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, overlay, posexplode_outer, struct

from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.likeness import with_masked_keys
from tallyfolio.operators.matching import unmatched_claims_and_orders
from tallyfolio.sources.scratch import materialize


def _keys(df: DataFrame, id_col: str) -> DataFrame:
    return with_masked_keys(df, "record_locator").select(
        col("id").alias(id_col),
        "supplier_id",
        posexplode_outer("masked_keys").alias("index", "key"),
    )


def suggest_typo_matches(
    claims: DataFrame, orders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Pair each unmatched claim with every unclaimed order of its supplier whose locator differs in one position.

    An equi-join on masked locators avoids a cross join of each supplier's claims and orders. Identical locators
    never pair, as they would already have matched. The masked strings are compared again at the end to guard
    against hash collisions.
    """
    with_locator = filter_not_null(
        unmatched_claims_and_orders(claims, orders, ledger), "supplier_id"
    ).filter(col("record_locator") != "")
    candidates = materialize(with_locator.drop("time"))
    unmatched = candidates.filter("is_claim")
    unclaimed = candidates.filter("NOT is_claim")
    pairs = _keys(unmatched, "hotel_statement_id").join(
        _keys(unclaimed, "payment_order_id"), ["key", "supplier_id", "index"]
    )
    for df, id_col, side in (
        (unmatched, "hotel_statement_id", "claim"),
        (unclaimed, "payment_order_id", "order"),
    ):
        details = df.select("id", "record_locator", struct("amount", "currency"))
        pairs = lookup_join(
            pairs, details.toDF(id_col, f"{side}_locator", side), [id_col], "inner"
        )

    def mask_locator(locator_col: str) -> Column:
        return overlay(locator_col, lit("?"), col("index") + 1)

    same_amount = expr(
        "claim.amount = order.amount AND claim.currency = order.currency"
    )
    return pairs.filter(
        mask_locator("claim_locator") == mask_locator("order_locator")
    ).select(
        "hotel_statement_id",
        "payment_order_id",
        "claim_locator",
        "order_locator",
        (col("index") + 1).alias("typo_position"),
        same_amount.eqNullSafe(True).alias("same_amount"),
    )
