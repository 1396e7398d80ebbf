"""Backfill the outcome codes that a migration left null, without which paid claims appear as pending.

A payment or a dispute can be inferred from the row's own columns. The other three outcomes populate no column, so
they are recomputed by replaying the rules as of the row's creation time. The replay never marks a claim as accepted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tallyfolio import outcomes
from tallyfolio.functions.status import has_outcome
from tallyfolio.operators.decisions import classify_claims
from tallyfolio.operators.dominance import dominance_min_join
from tallyfolio.operators.groups import filter_not_null, repartition_for_write
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_orders,
    select_claim_rule_inputs,
    select_order_rule_inputs,
    with_tolerances,
)
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    CLAIMS,
    CODE,
    ID,
    LEDGER,
    ORDERS,
    SUPPLIERS,
    TEXT,
    Table,
)
from tallyfolio.sources.scratch import materialize
from tallyfolio.sources.updates import RewriteFiles

# All codes backfilled so far, and the ledger rows that the latest backfill could not resolve.
RECOVERED_OUTCOMES = Table(
    "recovered_outcomes", {"id": ID, "status_id": CODE, "basis": TEXT}
)
UNKNOWN_OUTCOMES = Table("unknown_outcomes", {"id": ID, "hotel_statement_id": ID})


def recompute_outcomes(
    ledger_rows: DataFrame,
    claims: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return the ``id`` and recomputed ``status_id`` of each row in ``ledger_rows`` whose claim can be decided.

    Each row is matched to its booking's lowest-id order that existed at the time and that no earlier row had paid.
    """
    timestamped = filter_not_null(ledger_rows, "created").select(
        "id", "hotel_statement_id", "created"
    )
    replay_claims = materialize(
        with_tolerances(
            lookup_join(
                timestamped,
                select_claim_rule_inputs(claims),
                ["hotel_statement_id"],
                "inner",
            ),
            suppliers,
        )
    )
    booking_orders = lookup_join(
        select_orders(orders, *BOOKING_KEY, "created"),
        replay_claims.select(*BOOKING_KEY).distinct(),
        BOOKING_KEY,
        "left_semi",
    )
    payments = (
        filter_not_null(ledger, "adjustment_amount")
        .groupBy("payment_order_id")
        .agg(F.min("id").alias("until"))
    )
    candidate_orders = booking_orders.join(payments, "payment_order_id", "left")
    matches = dominance_min_join(
        replay_claims.selectExpr(*BOOKING_KEY, "id AS position", "created AS time"),
        materialize(
            candidate_orders.selectExpr(
                *BOOKING_KEY, "payment_order_id AS value", "created AS time", "until"
            )
        ),
        BOOKING_KEY,
    ).toDF("id", "payment_order_id")
    rule_inputs = replay_claims.join(
        lookup_join(
            matches, select_order_rule_inputs(orders), ["payment_order_id"], "inner"
        ),
        "id",
        "left",
    )
    return classify_claims(rule_inputs, col("created")).select("id", "status_id")


def recover_outcomes(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each ledger row that lacks a code, with its recovered ``status_id`` and how it was derived (``basis``)."""
    inferred_code = when(isnotnull("adjustment_amount"), outcomes.CONCILIATED)
    inferred_code = inferred_code.when(
        isnotnull("payment_order_id"), outcomes.ERROR_TOLERANCE
    )
    rows_without_code = ledger.filter(isnull("status_id")).drop("status_id")
    replayed = recompute_outcomes(
        rows_without_code.filter(inferred_code.isNull()),
        claims,
        orders,
        suppliers,
        ledger,
    )
    basis = (
        when(inferred_code.isNotNull(), "COLUMNS")
        .when(isnotnull("status_id"), "REPLAY")
        .otherwise("UNKNOWN")
    )
    return rows_without_code.join(
        replayed.filter(~has_outcome(*outcomes.TOLERANCE_CHECKED_CODES)), "id", "left"
    ).select(
        "id",
        "hotel_statement_id",
        coalesce(inferred_code, "status_id").alias("status_id"),
        basis.alias("basis"),
    )


def _fill_missing_outcomes(ledger: DataFrame, recovered: DataFrame) -> DataFrame:
    codes = recovered.select("id", col("status_id").alias("recovered"))
    return ledger.join(codes, "id", "left").withColumn(
        "status_id", coalesce("status_id", "recovered")
    )


def backfill_outcomes(book: Book) -> DataFrame:
    """Backfill the recoverable codes in one commit and return the ledger with each row's ``basis``."""
    results = materialize(
        recover_outcomes(*book.read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER))
    )
    recovered = filter_not_null(results, "status_id")
    book.commit(
        RewriteFiles(
            LEDGER,
            recovered.select("id"),
            partial(_fill_missing_outcomes, recovered=recovered),
        ),
        Append(RECOVERED_OUTCOMES, recovered),
        Replace(
            UNKNOWN_OUTCOMES, repartition_for_write(results.filter(isnull("status_id")))
        ),
    )
    return (
        book.read(LEDGER)
        .join(results.select("id", "basis"), "id", "left")
        .fillna("KEPT", ["basis"])
    )
