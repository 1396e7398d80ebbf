"""Exact decimal arithmetic on monetary amounts, which are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from tallyfolio.sources.schemas import MONEY, TOTAL


def total(amount: Column | str) -> Column:
    """Return the signed sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def is_below_percent(value: Column, percent: Column, base: Column) -> Column:
    """Check whether ``value`` is strictly below ``percent`` percent of ``base``, avoiding inexact division."""
    return value * 100 < percent * base


def cast_to_money(value: Column, description: Column) -> Column:
    """Cast ``value`` to the money type. Overflow fails the job regardless of ANSI mode."""
    cast_value = value.try_cast(MONEY)
    error_message = concat(
        description, lit(f" does not fit {MONEY}: "), value.cast("string")
    )
    return when(
        value.isNotNull() & cast_value.isNull(), raise_error(error_message)
    ).otherwise(cast_value)
