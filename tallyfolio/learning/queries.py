"""Entry points that run the models on a table directory or a book. Models and reports are written to a copy of it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.closing import (
    BILLING_DELAY_CUTOFF,
    FORECAST_CUTOFF,
    MATCHING_CUTOFF,
    REJECTION_CUTOFF,
)
from tallyfolio.learning import (
    billing_delay,
    forecast,
    order_matching,
    rejection,
    segments,
    unusual,
)
from tallyfolio.sources.book import Book


def predict_claim_rejection(
    spark: SparkSession, data_dir: str, cutoff: datetime = REJECTION_CUTOFF
) -> DataFrame:
    """Predict the rejection probability of each decided claim from the cutoff onward."""
    return rejection.predict_rejection(Book.trial_copy(spark, data_dir), cutoff)


def predict_billing_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = BILLING_DELAY_CUTOFF
) -> DataFrame:
    """Predict the days from checkout to claim for each claimed order from the cutoff onward."""
    return billing_delay.predict_delay(Book.trial_copy(spark, data_dir), cutoff)


def forecast_weekly_claims(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast claim counts per country for the eight weeks starting at the cutoff."""
    return forecast.forecast_claims(Book.trial_copy(spark, data_dir), cutoff)


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers by their outcome distribution."""
    return segments.segment_suppliers(Book.trial_copy(spark, data_dir))


def score_unusual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each claim deviates from its supplier's typical amounts, timing and currencies."""
    return unusual.find_unusual_claims(Book.trial_copy(spark, data_dir))


def learn_claim_order_matching(
    spark: SparkSession, data_dir: str, cutoff: datetime = MATCHING_CUTOFF
) -> DataFrame:
    """Suggest the intended order for each unmatched claim from the cutoff onward."""
    return order_matching.suggest_orders(Book.trial_copy(spark, data_dir), cutoff)
