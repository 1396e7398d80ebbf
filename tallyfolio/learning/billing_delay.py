"""Predict how many days after checkout a hotel submits its claim.

Most hotels bill on a fixed cycle, such as every other Friday. The model learns each supplier's cycle and
typical delay, and predicts the billing day closest to that delay.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    log,
    max_by,
    median,
    pmod,
    rint,
    struct,
    unix_date,
)

from tallyfolio.functions.times import day_of, to_time_column
from tallyfolio.learning.evaluation import publish_predictions
from tallyfolio.operators.groups import filter_not_null, median_days
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import BOOKING_KEY, select_orders
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import CLAIMS, ID, ORDERS, Table
from tallyfolio.sources.scratch import materialize

# A supplier bills when the number of days since the Unix epoch, modulo ``cycle``, equals ``phase``.
SUPPLIER_BILLING_PROFILES = Table(
    "billing_habits",
    {
        "supplier_id": ID,
        "median_delay": "double",
        "usual_delay": "double",
        "cycle": "int",
        "phase": "int",
    },
    key=("supplier_id",),
)
BILLING_DELAYS = Table(
    "billing_delays",
    {"payment_order_id": ID, "delay_days": "int", "predicted_days": "double"},
    ("payment_order_id",),
)

CYCLE_DAYS = (7, 14, 28)

_OVERALL_DELAY_KEY = "overall_billing_delay"

# Assumed probability that a billing day falls outside the supplier's cycle.
_OFF_CYCLE_PROBABILITY = 0.02

# Smoothing weight: at this many orders, the supplier median and the global median are weighted equally.
_PRIOR_ORDERS = 1.5


def label_orders(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Label claimed orders with ``delay_days`` from checkout to the earliest claim, skipping rows with null dates."""
    first_claim_df = (
        filter_not_null(claims, *BOOKING_KEY, "created")
        .groupBy(*BOOKING_KEY)
        .agg(F.min("created").alias("claimed"))
    )
    dated_orders_df = select_orders(
        filter_not_null(orders, "checkout", "created"),
        *BOOKING_KEY,
        "checkout",
        "created"
    )
    delay = datediff(day_of("claimed"), day_of("checkout")).alias("delay_days")
    matched_df = lookup_join(dated_orders_df, first_claim_df, BOOKING_KEY, "inner")
    return matched_df.select(
        "payment_order_id", "supplier_id", "checkout", "created", delay
    )


def detect_billing_cycles(labelled_df: DataFrame) -> DataFrame:
    """Return the cycle and phase that best fit each supplier's billing days, if any fits better than chance."""
    billing_day = (unix_date(day_of("checkout")) + col("delay_days")).alias("day")
    billing_days_df = labelled_df.select("supplier_id", billing_day).distinct()
    hits = F.max("days")
    misses = F.sum("days") - F.max("days")
    cycle = col("cycle")
    # Log-likelihood ratio against uniformly distributed billing days, penalized for the number of candidate phases.
    score = (
        hits * log(cycle * (1 - _OFF_CYCLE_PROBABILITY))
        + misses * log(_OFF_CYCLE_PROBABILITY * cycle / (cycle - 1))
        - log(cycle)
    )
    return (
        billing_days_df.withColumn("cycle", explode(lit(list(CYCLE_DAYS))))
        .groupBy("supplier_id", "cycle", pmod("day", "cycle").alias("phase"))
        .agg(count("*").alias("days"))
        .repartition("supplier_id")
        .groupBy("supplier_id", "cycle")
        .agg(
            max_by("phase", struct("days", "phase")).alias("phase"),
            score.alias("evidence"),
        )
        .filter(col("evidence") > 0)
        .groupBy("supplier_id")
        .agg(F.max(struct("evidence", "cycle", "phase")).alias("best"))
        .select("supplier_id", "best.cycle", "best.phase")
    )


def train_delay_model(book: Book, labelled_df: DataFrame) -> None:
    """Fit and store supplier billing profiles, plus the global median as a fallback for unseen suppliers.

    Delays are whole days, so a median needs only one counter per distinct delay, regardless of order count.
    """
    global_median = median_days(labelled_df, col("delay_days"))
    supplier_median = median("delay_days")
    order_count = count("*")
    smoothed_delay = (supplier_median * order_count + global_median * _PRIOR_ORDERS) / (
        order_count + _PRIOR_ORDERS
    )
    delays_df = labelled_df.groupBy("supplier_id").agg(
        supplier_median.alias("median_delay"), smoothed_delay.alias("usual_delay")
    )
    profiles_df = delays_df.join(
        detect_billing_cycles(labelled_df), "supplier_id", "left"
    )
    book.commit(
        Replace(SUPPLIER_BILLING_PROFILES, profiles_df),
        notes={_OVERALL_DELAY_KEY: global_median},
    )


def score_delay(book: Book, orders: DataFrame) -> DataFrame:
    """Score orders with the stored model, adding ``predicted_days`` and the supplier median as ``baseline``."""
    global_median = lit(book.notes[_OVERALL_DELAY_KEY])
    cycle = col("cycle")
    days_to_next_billing = pmod(col("phase") - unix_date(day_of("checkout")), cycle)
    cycle_aligned_delay = days_to_next_billing + cycle * rint(
        (col("usual_delay") - days_to_next_billing) / cycle
    )
    return lookup_join(
        orders, book.read(SUPPLIER_BILLING_PROFILES), ["supplier_id"]
    ).withColumns(
        {
            "predicted_days": coalesce(
                cycle_aligned_delay, "usual_delay", global_median
            ),
            "baseline": coalesce("median_delay", global_median),
        }
    )


def predict_delay(book: Book, cutoff: datetime) -> DataFrame:
    """Train on orders created before ``cutoff``, score the rest, and report model and baseline mean absolute error."""
    labelled_df = materialize(label_orders(*book.read_all(ORDERS, CLAIMS)))
    is_train = col("created") < to_time_column(cutoff)
    train_delay_model(book, labelled_df.filter(is_train))
    errors = [
        F.abs(col(prediction_col) - col("delay_days"))
        for prediction_col in ("predicted_days", "baseline")
    ]
    scored_df = score_delay(book, labelled_df.filter(~is_train))
    return publish_predictions(
        book, BILLING_DELAYS, scored_df, "mean absolute error", *errors
    )
