"""Audits of past decisions. The ledger has no enforced constraints, and clerks have edited it manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, when

from tallyfolio import outcomes
from tallyfolio.functions import rules
from tallyfolio.functions.status import has_outcome, is_accepted
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    select_claims,
    select_orders,
    select_order_rule_inputs,
    with_tolerances,
)
from tallyfolio.operators.ordering import with_running_total

_ID_COLUMNS = ("conciliation_id", "hotel_statement_id", "payment_order_id")


def _rename_ledger_id(ledger: DataFrame) -> DataFrame:
    return ledger.withColumnRenamed("id", "conciliation_id")


def _with_claim_and_order(
    ledger: DataFrame, claims: DataFrame, orders: DataFrame
) -> DataFrame:
    claim_details = select_claims(claims, "supplier_id", "amount", "currency")
    with_claim = lookup_join(
        _rename_ledger_id(ledger), claim_details, ["hotel_statement_id"], "inner"
    )
    return lookup_join(
        with_claim, select_order_rule_inputs(orders), ["payment_order_id"], "inner"
    )


def _find_first_references(
    decisions: DataFrame, referenced: DataFrame, join_key: str, prefix: str
) -> DataFrame:
    """Full-join claims or orders, flagged ``<prefix>_exists``, to their first ledger id, ``<prefix>_first``."""
    first_refs = (
        filter_not_null(decisions, join_key)
        .groupBy(join_key)
        .agg(F.min("conciliation_id").alias(f"{prefix}_first"))
    )
    return first_refs.join(
        referenced.withColumn(f"{prefix}_exists", lit(True)), join_key, "full"
    )


def find_integrity_violations(
    ledger: DataFrame, claims: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per ledger row and violation, such as an orphan, duplicate, double payment or imbalance."""
    decisions = _rename_ledger_id(ledger)
    claim_refs = _find_first_references(
        decisions, select_claims(claims), "hotel_statement_id", "claim"
    )
    payments = decisions.filter(is_accepted())
    order_refs = _find_first_references(
        payments, select_orders(orders, "total_cost"), "payment_order_id", "order"
    )
    enriched = lookup_join(
        decisions, filter_not_null(claim_refs, "claim_first"), ["hotel_statement_id"]
    )
    enriched = lookup_join(enriched, order_refs, ["payment_order_id"])

    is_balanced = col("conciliated_amount") + col("adjustment_amount") == col(
        "total_cost"
    )
    checks = {
        "NO_CLAIM": col("claim_exists").isNull(),
        "UNKNOWN_ORDER": col("payment_order_id").isNotNull()
        & col("order_exists").isNull(),
        "NO_OUTCOME": ~has_outcome().eqNullSafe(True),
        "DECIDED_TWICE": col("conciliation_id") > col("claim_first"),
        "PAID_TWICE": is_accepted() & (col("conciliation_id") > col("order_first")),
        "UNBALANCED": is_accepted()
        & col("order_exists")
        & ~is_balanced.eqNullSafe(True),
    }
    violations = [when(condition, code) for code, condition in checks.items()]
    invalid_rows = enriched.filter(coalesce(*violations).isNotNull())
    return filter_not_null(
        invalid_rows.select(*_ID_COLUMNS, explode(array(*violations)).alias("problem")),
        "problem",
    ).select("conciliation_id", "problem", "hotel_statement_id", "payment_order_id")


def find_replay_differences(
    ledger: DataFrame, claims: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return accepted and disputed decisions whose outcome changes when replayed on current values and tolerances."""
    decisions = _with_claim_and_order(
        ledger.filter(has_outcome(*outcomes.TOLERANCE_CHECKED_CODES)), claims, orders
    )
    replayed = with_tolerances(decisions, suppliers).select(
        *_ID_COLUMNS,
        col("status_id").alias("recorded_status_id"),
        rules.evaluate_outcome(as_of=col("created")).alias("replayed_status_id"),
        rules.amount_difference().alias("gap"),
    )
    return replayed.filter(col("recorded_status_id") != col("replayed_status_id"))


def find_unchecked_approvals(
    ledger: DataFrame, claims: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return accepted claims that passed a rule only because a value was null or the currency contained a wildcard."""
    currency = col("currency")
    cost_currency = col("total_cost_currency")
    no_currency = currency.isNull() | cost_currency.isNull()
    flagged = _with_claim_and_order(
        ledger.filter(is_accepted()), claims, orders
    ).select(
        *_ID_COLUMNS,
        "supplier_id",
        "conciliated_amount",
        col("checkout").isNull().alias("no_checkout"),
        no_currency.alias("no_currency"),
        (
            ~no_currency & (currency != cost_currency) & rules.has_wildcard(currency)
        ).alias("wildcard_currency"),
    )
    return flagged.filter("no_checkout OR no_currency OR wildcard_currency")


def find_overpaid_claims(
    ledger: DataFrame, claims: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return overpayments that a two-sided tolerance would have rejected, ranked per supplier and currency."""
    overpaid = filter_not_null(_rename_ledger_id(ledger), "conciliated_amount").filter(
        is_accepted() & (col("adjustment_amount") < 0)
    )
    with_supplier = lookup_join(
        overpaid, select_claims(claims, "supplier_id"), ["hotel_statement_id"], "inner"
    )
    enriched = with_tolerances(with_supplier, suppliers)
    excess = -col("adjustment_amount")
    within_tolerance = rules.is_within_tolerance(
        excess, F.abs("conciliated_amount"), col("tolerance_perc"), col("tolerance_max")
    )
    violations = enriched.filter(~within_tolerance).select(
        "conciliation_id",
        "hotel_statement_id",
        "supplier_id",
        col("conciliated_amount_currency").alias("currency"),
        "conciliated_amount",
        excess.alias("excess"),
    )
    order_by = [desc("excess"), "conciliation_id"]
    return with_running_total(
        violations, ["supplier_id", "currency"], order_by, lit(1), "excess_rank"
    )
