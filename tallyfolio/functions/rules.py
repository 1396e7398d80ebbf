"""Business rules that determine a claim's outcome.

A comparison with null is never true, so a null checkout or currency passes its rule, while a null
amount, cost or tolerance fails the tolerance check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    rlike,
    rpad,
    translate,
    when,
)

from tallyfolio import outcomes
from tallyfolio.functions.money import is_below_percent

CURRENCY_LENGTH = 3


def amount_difference() -> Column:
    """Return the order cost minus the claimed amount, which is negative for an over-claim."""
    return col("total_cost") - col("amount")


def is_not_found(order_id: Column) -> Column:
    return order_id.isNull()


def is_checkout_pending(checkout: Column, as_of: Column) -> Column:
    """Check whether checkout is after ``as_of``. A stay is payable only once it has ended."""
    return checkout > as_of


def has_wildcard(currency: Column) -> Column:
    return currency.contains("_") | currency.contains("%")


def _wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex that, unlike LIKE, avoids catastrophic backtracking.

    Patterns are supplied by hotels. An atomic group matches the first occurrence of the text between
    two ``%`` wildcards, which does not change the set of matching strings.
    """
    escaped_pattern = translate(
        regexp_replace(pattern, r"[\p{Punct}&&[^_%]]", r"\\$0"), "_", "."
    )
    atomic_pattern = regexp_replace(escaped_pattern, "%([^%]*)(?=%)", "(?>.*?$1)")
    return concat(
        lit(r"(?s)\A"), replace(atomic_pattern, lit("%"), lit(".*")), lit(r"\z")
    )


def is_currency_mismatch(order_currency: Column, claim_currency: Column) -> Column:
    """Check whether the order currency fails to match the claim currency, treated as a wildcard pattern.

    ``_`` matches one character and ``%`` matches zero or more. Matching is case-sensitive with no escape
    character, and shorter values are right-padded with spaces to three characters.
    """
    expected, claimed = (
        rpad(code, greatest(length(code), lit(CURRENCY_LENGTH)), " ")
        for code in (order_currency, claim_currency)
    )
    is_match = when(
        has_wildcard(claim_currency), rlike(expected, _wildcard_to_regex(claimed))
    ).otherwise(expected == claimed)
    # The cheap inequality check comes first and short-circuits for nearly all claims.
    return (order_currency != claim_currency) & ~is_match


def is_within_tolerance(
    difference: Column, amount: Column, percent: Column, cap: Column
) -> Column:
    """Check whether ``difference`` is strictly below both the percentage of the claimed amount and the cap.

    The job passes the signed difference, so the check is one-sided: a claim far above the cost is accepted.
    """
    return is_below_percent(difference, percent, amount) & (difference < cap)


def evaluate_outcome(as_of: Column) -> Column:
    """Return the outcome code of the first matching rule for a claim joined to its order and tolerances."""
    within_tolerance = is_within_tolerance(
        amount_difference(), col("amount"), col("tolerance_perc"), col("tolerance_max")
    )
    return (
        when(is_not_found(col("payment_order_id")), outcomes.NOT_FOUND)
        .when(is_checkout_pending(col("checkout"), as_of), outcomes.CHECKOUT_PENDING)
        .when(
            is_currency_mismatch(col("total_cost_currency"), col("currency")),
            outcomes.WRONG_CURRENCY,
        )
        .when(within_tolerance, outcomes.CONCILIATED)
        .otherwise(outcomes.ERROR_TOLERANCE)
    )
