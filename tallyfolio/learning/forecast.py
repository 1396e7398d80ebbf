"""Forecast weekly claim volume per country.

The forecast starts from the country's recent weekly mean. It is scaled by order book growth, since booked
stays become claims, and adjusted for seasonality estimated from the past 24 weeks: hotels bill every one,
two or four weeks, so a country's volume follows a four-week cycle.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from tallyfolio.functions.times import day_of
from tallyfolio.learning.evaluation import publish_predictions
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_suppliers
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    CLAIMS,
    COUNT,
    DATE,
    ORDERS,
    SUPPLIERS,
    TEXT,
    Table,
)

WEEKLY_FORECAST = Table(
    "weekly_claim_forecast",
    {
        "country": TEXT,
        "week_start": DATE,
        "actual_claims": COUNT,
        "forecast_claims": "double",
    },
    key=("country", "week_start"),
)

# Forecast horizon, also used as the lookback window for estimating the level.
FORECAST_WEEKS = 8

_CYCLE_WEEKS = 4
_SEASONALITY_WEEKS = 24
_BILLING_DELAY_WEEKS = 2

# Pseudocount added to each week's bookings to stabilize growth estimates for low-volume countries.
_PRIOR_STAYS = 5


def _week_offset(column: str, cutoff: date) -> Column:
    """Return the timestamp's week offset, where week 0 starts at ``cutoff``."""
    return floor(datediff(day_of(column), lit(cutoff)) / 7)


def _count_by_country(
    df: DataFrame, suppliers: DataFrame, **week_columns: Column
) -> DataFrame:
    countries_df = select_suppliers(filter_not_null(suppliers, "country"), "country")
    return (
        lookup_join(
            df.withColumns(week_columns), countries_df, ["supplier_id"], "inner"
        )
        .groupBy("country", *week_columns)
        .count()
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _claim_history(claims: DataFrame, suppliers: DataFrame, cutoff: date) -> DataFrame:
    """Compute the recent ``level``, seasonality (``swing``) and ``actual`` counts per country with pre-cutoff claims."""

    def count_claims(weeks: range) -> Column:
        return _count_where(col("week").isin(*weeks))

    weeks_by_phase = [
        range(phase - _SEASONALITY_WEEKS, 0, _CYCLE_WEEKS)
        for phase in range(_CYCLE_WEEKS)
    ]
    history_df = (
        _count_by_country(
            filter_not_null(claims, "created"),
            suppliers,
            week=_week_offset("created", cutoff),
        )
        .groupBy("country")
        .agg(
            F.min("week").alias("first_week"),
            (count_claims(range(-FORECAST_WEEKS, 0)) / FORECAST_WEEKS).alias("level"),
            array(*map(count_claims, weeks_by_phase)).alias("pattern"),
            array(
                *(count_claims(range(week, week + 1)) for week in range(FORECAST_WEEKS))
            ).alias("actual"),
        )
        .filter(col("first_week") < 0)
    )
    phase_counts = [col("pattern")[phase] for phase in range(_CYCLE_WEEKS)]
    expected_count = greatest(sum(phase_counts), lit(1)) / _CYCLE_WEEKS
    # Shrink seasonal effects toward zero, keeping only the variation beyond what chance would explain.
    chi_square = (
        sum(F.pow(count - expected_count, 2) for count in phase_counts) / expected_count
    )
    degrees_of_freedom = _CYCLE_WEEKS - 1
    weighted_df = history_df.withColumn(
        "trust", 1 - degrees_of_freedom / greatest(chi_square, lit(degrees_of_freedom))
    )
    return weighted_df.withColumn(
        "swing",
        array(*(col("trust") * (count / expected_count - 1) for count in phase_counts)),
    )


def _order_book_growth(
    orders: DataFrame, suppliers: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate growth per country as the ratio of upcoming bookings to the previous period's at the same lead time.

    Uses a geometric mean without the highest and lowest weekly ratios, so one bulk entry is not mistaken for growth.
    """
    billing_week = _week_offset("checkout", cutoff) + _BILLING_DELAY_WEEKS
    in_window_df = orders.filter(
        billing_week.between(-FORECAST_WEEKS, FORECAST_WEEKS - 1)
    )

    def count_bookings(week: int, as_of_week: int) -> Column:
        return (
            _count_where(
                (col("week") == as_of_week + week) & (col("entered") < as_of_week)
            )
            + _PRIOR_STAYS
        )

    log_ratios = sort_array(
        array(
            *(
                log(count_bookings(week, 0) / count_bookings(week, -FORECAST_WEEKS))
                for week in range(FORECAST_WEEKS)
            )
        )
    )
    trimmed_log_ratios = [col("ratios")[rank] for rank in range(1, FORECAST_WEEKS - 1)]
    return (
        _count_by_country(
            in_window_df,
            suppliers,
            week=billing_week,
            entered=_week_offset("created", cutoff),
        )
        .groupBy("country")
        .agg(log_ratios.alias("ratios"))
        .select(
            "country",
            exp(sum(trimmed_log_ratios) / len(trimmed_log_ratios)).alias("growth"),
        )
    )


def weekly_forecast(
    claims: DataFrame, orders: DataFrame, suppliers: DataFrame, cutoff: date
) -> DataFrame:
    """Return forecast, actual and ``baseline`` (recent mean) claim counts per country and week, starting at ``cutoff``.

    The forecast uses only claims and orders created before ``cutoff``.
    """
    growth_df = _order_book_growth(orders, suppliers, cutoff)
    country_stats_df = (
        _claim_history(claims, suppliers, cutoff)
        .join(growth_df, "country", "left")
        .fillna(1.0, ["growth"])
    )
    forecast_structs = [
        struct(
            lit(cutoff + timedelta(weeks=week)).alias("week_start"),
            col("actual")[week].alias("actual_claims"),
            (
                col("level") * col("growth") * (1 + col("swing")[week % _CYCLE_WEEKS])
            ).alias("forecast_claims"),
        )
        for week in range(FORECAST_WEEKS)
    ]
    return country_stats_df.select(
        "country", inline(array(*forecast_structs)), col("level").alias("baseline")
    )


def forecast_claims(book: Book, cutoff: date) -> DataFrame:
    """Store the weekly forecast starting at ``cutoff`` and report model and baseline mean absolute error."""
    forecast_df = weekly_forecast(*book.read_all(CLAIMS, ORDERS, SUPPLIERS), cutoff)
    errors = [
        F.abs(col(prediction_col) - col("actual_claims"))
        for prediction_col in ("forecast_claims", "baseline")
    ]
    return publish_predictions(
        book, WEEKLY_FORECAST, forecast_df, "mean absolute error", *errors
    )
