"""Detect claims that deviate from their supplier's billing baseline, for fraud review.

Baselines use medians and quartiles, so they are robust to the outliers being detected. Each score is roughly a
z-score. The baseline of a supplier with few claims is shrunk toward its country's, which is in turn shrunk toward
the global median, so that a new supplier's first claim is not compared only with itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log2,
    percentile_approx,
    struct,
    when,
)

from tallyfolio.functions.status import status_name
from tallyfolio.functions.times import day_of
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    select_claim_rule_inputs,
    flag_known_supplier,
    match_orders,
)
from tallyfolio.operators.views import latest_outcomes
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import (
    CLAIMS,
    COUNT,
    ID,
    LEDGER,
    MONEY,
    ORDERS,
    SUPPLIERS,
    TEXT,
    Table,
)
from tallyfolio.sources.scratch import materialize

_BASELINE_TYPE = "struct<centre: double, spread: double>"

SUPPLIER_BASELINES = Table(
    "supplier_norms",
    {
        "supplier_id": ID,
        "supplier_claims": COUNT,
        "markup_norm": _BASELINE_TYPE,
        "delay_norm": _BASELINE_TYPE,
    },
    key=("supplier_id",),
)
ACCOUNT_BASELINES = Table(
    "account_norms",
    {
        "supplier_id": ID,
        "currency": TEXT,
        "account_claims": COUNT,
        "size_norm": _BASELINE_TYPE,
    },
    key=("supplier_id", "currency"),
)
UNUSUAL_CLAIMS = Table(
    "unusual_claims",
    {
        "hotel_statement_id": ID,
        "supplier_id": ID,
        "amount": MONEY,
        "currency": TEXT,
        "status": TEXT,
        **dict.fromkeys(
            ("amount_score", "timing_score", "currency_score", "score"), "double"
        ),
        "reason": TEXT,
    },
    key=("hotel_statement_id",),
)

# Claims scoring at or above this threshold are flagged for review with a reason.
REVIEW_THRESHOLD = 4.0

# The prior spread per measure, and the weight, in claims, of that prior and of the parent group's centre.
# Size and markup are on a log scale, and delay is in days.
_PRIOR_SPREAD = {"size": 1.0, "markup": 0.2, "delay": 20.0}
_PRIOR_CLAIMS = 5


def extract_claim_features(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each claim's ``size`` and, where order data is available, its ``markup`` over cost and ``delay``."""
    is_expected_currency = (col("currency") == col("total_cost_currency")).eqNullSafe(
        True
    )
    # asinh acts as a log transform that also handles zero and negative amounts (refunds).
    log_amount = asinh(col("amount").cast("double"))
    return match_orders(
        flag_known_supplier(
            select_claim_rule_inputs(claims, "created"), suppliers, "country"
        ),
        orders,
    ).select(
        "hotel_statement_id",
        "supplier_id",
        "country",
        "amount",
        "currency",
        is_expected_currency.alias("expected_currency"),
        log_amount.alias("size"),
        when(
            is_expected_currency, log_amount - asinh(col("total_cost").cast("double"))
        ).alias("markup"),
        datediff(day_of("created"), day_of("checkout")).cast("double").alias("delay"),
    )


def _baseline_struct(measure: str) -> Column:
    quartiles = col(f"{measure}_quartiles")
    sample_size = col(f"{measure}_known")
    prior_spread = _PRIOR_SPREAD[measure]

    def shrink_to_prior(estimate: Column, prior: Column | float) -> Column:
        return (estimate * sample_size + prior * _PRIOR_CLAIMS) / (
            sample_size + _PRIOR_CLAIMS
        )

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    spread = greatest(
        shrink_to_prior((quartiles[2] - quartiles[0]) / 1.349, prior_spread),
        lit(prior_spread / 4),
    )
    centre = shrink_to_prior(quartiles[1], col(f"{measure}_norm.centre"))
    return struct(centre.alias("centre"), spread.alias("spread")).alias(
        f"{measure}_norm"
    )


def _quartiles(
    features: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"{name}_quartiles")
        for name in measures
    ]
    counts = [count(name).alias(f"{name}_known") for name in measures]
    return features.groupBy(*keys).agg(count("*").alias("claims"), *quartiles, *counts)


def _centre_struct(value: Column) -> Column:
    return struct(value.cast("double").alias("centre"))


def fit_baselines(book: Book, features: DataFrame) -> None:
    """Fit and store baselines per supplier and per (supplier, currency). A null supplier forms its own group.

    The prior for ``size`` is the median within its currency, since amounts aren't comparable across currencies.
    """
    measures = ("markup", "delay")
    medians = features.agg(
        *(percentile_approx(name, 0.5, 1000) for name in measures)
    ).first()
    global_priors = {
        f"{name}_norm": _centre_struct(lit(median))
        for name, median in zip(measures, medians)
    }
    countries = _quartiles(features, ["country"], measures).withColumns(global_priors)
    countries = countries.select("country", *map(_baseline_struct, measures))
    suppliers = _quartiles(
        features, ["country", "supplier_id"], measures
    ).withColumnRenamed("claims", "supplier_claims")
    suppliers = lookup_join(suppliers, countries, ["country"], nulls_match=True)

    currencies = features.groupBy("currency").agg(
        _centre_struct(percentile_approx("size", 0.5, 1000)).alias("size_norm")
    )
    accounts = _quartiles(features, ACCOUNT_BASELINES.key, ["size"]).withColumnRenamed(
        "claims", "account_claims"
    )
    accounts = lookup_join(accounts, currencies, ["currency"], nulls_match=True)
    book.commit(
        Replace(
            SUPPLIER_BASELINES,
            suppliers.select(
                "supplier_id", "supplier_claims", *map(_baseline_struct, measures)
            ),
        ),
        Replace(
            ACCOUNT_BASELINES,
            accounts.select(
                *ACCOUNT_BASELINES.key, "account_claims", _baseline_struct("size")
            ),
        ),
    )


def score_claims(book: Book, features: DataFrame) -> DataFrame:
    """Add anomaly scores for amount, timing and currency, their maximum, and the corresponding ``reason``.

    An amount is compared with its order's cost if available, otherwise with the supplier's other amounts. A
    currency is scored by its rarity for that supplier, unless it matches the order's. Missing values score 0.
    """

    def abs_z_score(measure: str) -> Column:
        return F.abs(col(measure) - col(f"{measure}_norm.centre")) / col(
            f"{measure}_norm.spread"
        )

    rarity = when(
        ~col("expected_currency"), log2(col("supplier_claims") / col("account_claims"))
    )
    scores = {
        "amount_score": coalesce(abs_z_score("markup"), abs_z_score("size"), lit(0.0)),
        "timing_score": coalesce(abs_z_score("delay"), lit(0.0)),
        "currency_score": coalesce(rarity, lit(0.0)),
    }
    top_reason = coalesce(
        *(
            when(col(name) == col("score"), name.removesuffix("_score").upper())
            for name in scores
        )
    )
    with_baselines = lookup_join(
        features,
        book.read(SUPPLIER_BASELINES),
        SUPPLIER_BASELINES.key,
        nulls_match=True,
    )
    return (
        lookup_join(
            with_baselines,
            book.read(ACCOUNT_BASELINES),
            ACCOUNT_BASELINES.key,
            nulls_match=True,
        )
        .withColumns(scores)
        .withColumn("score", greatest(*scores))
        .withColumn("reason", when(col("score") >= REVIEW_THRESHOLD, top_reason))
    )


def find_unusual_claims(book: Book) -> DataFrame:
    """Fit the baselines, score every claim, and store the scores with each claim's latest ledger status."""
    claims, orders, suppliers, ledger = book.read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER)
    features = materialize(extract_claim_features(claims, orders, suppliers))
    fit_baselines(book, features)
    scored = score_claims(book, features).join(
        latest_outcomes(ledger), "hotel_statement_id", "left"
    )
    book.commit(
        Replace(
            UNUSUAL_CLAIMS, scored.withColumn("status", status_name(col("status_id")))
        )
    )
    return book.read(UNUSUAL_CLAIMS)
