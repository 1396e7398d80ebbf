"""Column expressions for outcome codes, outcome names and legacy status strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when

from tallyfolio import outcomes


def has_outcome(*codes: int) -> Column:
    """Check whether ``status_id`` is in ``codes`` (default: all known codes). Nulls propagate."""
    return col("status_id").isin(*(codes or outcomes.CODES))


def is_accepted() -> Column:
    return col("status_id") == outcomes.CONCILIATED


def has_status(*names: str) -> Column:
    """Check whether the trimmed ``status`` is in ``names`` (case-sensitive)."""
    return trim("status").isin(*names)


def outcome_name(code: Column) -> Column:
    """Map an outcome code to its name, or null if the code is unknown."""
    return coalesce(
        *(when(code == known_code, name) for known_code, name in outcomes.NAMES.items())
    )


def outcome_code(name: Column) -> Column:
    """Trim an outcome name and map it to its code, or null if the name is unknown."""
    trimmed = trim(name)
    return coalesce(
        *(
            when(trimmed == known_name, code)
            for code, known_name in outcomes.NAMES.items()
        )
    )


def outcome_label(code: Column) -> Column:
    """Map an outcome code to a display label, such as ``Checkout Pending``."""
    labels = {
        known_code: name.replace("_", " ").title()
        for known_code, name in outcomes.NAMES.items()
    }
    return coalesce(
        *(when(code == known_code, label) for known_code, label in labels.items())
    )


def status_name(code: Column) -> Column:
    """Return the outcome name, or PENDING if the code is null or unknown."""
    return coalesce(outcome_name(code), lit(outcomes.PENDING))
