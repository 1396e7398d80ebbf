"""Predict the probability that a claim is rejected, before its order is known."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    min_by,
    try_divide,
    when,
)

from tallyfolio.functions.status import has_outcome, is_accepted
from tallyfolio.functions.times import to_time_column
from tallyfolio.learning.evaluation import publish_predictions
from tallyfolio.learning.logistic import fit_weights, predict_probability, weights_table
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    select_claim_rule_inputs,
    flag_known_supplier,
    select_tolerances,
)
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import CLAIMS, COUNT, ID, LEDGER, SUPPLIERS, TEXT, Table
from tallyfolio.sources.scratch import cached, materialize

REJECTION_HISTORY = Table(
    "rejection_history",
    {"supplier_id": ID, "currency": TEXT, "claims": COUNT, "rejections": COUNT},
    key=("supplier_id", "currency"),
)
REJECTION_WEIGHTS = weights_table("rejection_weights")
REJECTION_RISK = Table(
    "rejection_risk",
    {"hotel_statement_id": ID, "rejected": "boolean", "risk": "double"},
    ("hotel_statement_id",),
)

FEATURES = (
    "supplier_odds",
    "account_odds",
    "currency_odds",
    "currency_rarity",
    "no_locator",
    "no_positive_amount",
    "no_positive_tolerance",
)

# Smoothing strength: at this many claims, an observed rate has the same weight as its prior.
_PRIOR_CLAIMS = 10

_GROUPING_LEVELS = {
    "supplier": ["supplier_id"],
    "account": ["supplier_id", "currency"],
    "currency": ["currency"],
}


def label_claims(
    claims: DataFrame, suppliers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return dated claims whose first ledger row has an outcome, with a ``rejected`` label from that outcome."""
    first_statuses = ledger.groupBy("hotel_statement_id").agg(
        min_by("status_id", "id").alias("status_id")
    )
    labelled = select_claim_rule_inputs(
        filter_not_null(claims, "created"), "created"
    ).join(first_statuses.filter(has_outcome()), "hotel_statement_id")

    def is_null_or_non_positive(column: str) -> Column:
        return ~(col(column) > 0).eqNullSafe(True)

    return flag_known_supplier(
        labelled, select_tolerances(suppliers), "tolerance_perc", "tolerance_max"
    ).select(
        "hotel_statement_id",
        "supplier_id",
        "currency",
        "created",
        (~is_accepted()).alias("rejected"),
        col("record_locator").isNull().alias("no_locator"),
        is_null_or_non_positive("amount").alias("no_positive_amount"),
        (
            is_null_or_non_positive("tolerance_perc")
            | is_null_or_non_positive("tolerance_max")
        ).alias("no_positive_tolerance"),
    )


def _with_rejection_odds(
    claims: DataFrame, history: DataFrame, part_of_history: bool
) -> DataFrame:
    """Add smoothed rejection log-odds by supplier, by currency and by the two combined.

    With ``part_of_history``, each claim is excluded from its own counts (leave-one-out) to avoid target leakage.
    """
    global_rate = history.agg(try_divide(F.sum("rejections"), F.sum("claims"))).first()[
        0
    ]
    global_rate = lit(0.5 if global_rate is None else global_rate)
    for level, keys in _GROUPING_LEVELS.items():
        counts = [
            F.sum(column).alias(f"{level}_{column}")
            for column in ("claims", "rejections")
        ]
        claims = lookup_join(
            claims, history.groupBy(*keys).agg(*counts), keys, nulls_match=True
        )

    def claim_count(level: str) -> Column:
        return coalesce(f"{level}_claims", lit(0)) - int(part_of_history)

    def smoothed_rate(level: str, prior: Column) -> Column:
        own_label = col("rejected").cast("int") if part_of_history else 0
        rejections = coalesce(f"{level}_rejections", lit(0)) - own_label
        return (rejections + prior * _PRIOR_CLAIMS) / (
            claim_count(level) + _PRIOR_CLAIMS
        )

    def log_odds(rate: Column) -> Column:
        return log((rate + 0.001) / (1.001 - rate))

    supplier_rate = when(
        col("supplier_id").isNotNull(),
        col("supplier_rejections") / col("supplier_claims"),
    )
    return claims.withColumns(
        {
            "supplier_odds": log_odds(smoothed_rate("supplier", global_rate)),
            "account_odds": log_odds(
                smoothed_rate("account", smoothed_rate("supplier", global_rate))
            ),
            "currency_odds": log_odds(smoothed_rate("currency", global_rate)),
            "currency_rarity": F.pow(
                (claim_count("supplier") - claim_count("account"))
                / (claim_count("supplier") + 1),
                2,
            ),
            "baseline": coalesce(supplier_rate, global_rate),
        }
    )


def train_rejection_model(book: Book, labelled: DataFrame) -> None:
    """Train on the labelled claims and store the model: counts per supplier and currency, and weights."""
    counts = labelled.groupBy(*REJECTION_HISTORY.key).agg(
        count("*").alias("claims"), count_if("rejected").alias("rejections")
    )
    with cached(counts) as history:
        weights = fit_weights(
            _with_rejection_odds(labelled, history, part_of_history=True),
            FEATURES,
            "rejected",
        )
        book.commit(
            Replace(REJECTION_HISTORY, history), Replace(REJECTION_WEIGHTS, weights)
        )


def score_rejection(book: Book, claims: DataFrame) -> DataFrame:
    """Add each claim's ``risk`` under the stored model, and its supplier's unsmoothed rate as ``baseline``."""
    history, weights = book.read_all(REJECTION_HISTORY, REJECTION_WEIGHTS)
    return _with_rejection_odds(claims, history, part_of_history=False).withColumn(
        "risk", predict_probability(weights)
    )


def predict_rejection(book: Book, cutoff: datetime) -> DataFrame:
    """Train on claims created before ``cutoff``, score the rest, and report model and baseline mean squared error."""
    labelled = materialize(label_claims(*book.read_all(CLAIMS, SUPPLIERS, LEDGER)))
    is_train = col("created") < to_time_column(cutoff)
    train_rejection_model(book, labelled.filter(is_train))
    squared_errors = [
        F.pow(col(prediction_col) - col("rejected").cast("int"), 2)
        for prediction_col in ("risk", "baseline")
    ]
    scored = score_rejection(book, labelled.filter(~is_train))
    return publish_predictions(
        book, REJECTION_RISK, scored, "mean squared error", *squared_errors
    )
