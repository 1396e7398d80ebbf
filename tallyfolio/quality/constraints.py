"""Table constraint checks. Each returns the violating rows; nulls pass except in a primary key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    struct,
    upper,
    when,
)

from tallyfolio.functions.status import has_outcome
from tallyfolio.operators.groups import (
    filter_not_null,
    find_duplicate_values,
    union_by_name,
)
from tallyfolio.operators.joins import lookup_join

_MAX_ERROR_EXAMPLES = 5


class RuleViolation(ValueError):
    """Raised when the data violates an enforced constraint. Nothing is published."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise RuleViolation with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise RuleViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def is_not_upper_case(column: str) -> Column:
    return col(column) != upper(column)


def is_too_long(column: str, max_bytes: int) -> Column:
    """Return whether the string is longer than ``max_bytes`` in UTF-8."""
    return octet_length(column) > max_bytes


def find_uppercase_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` differs from its uppercase form."""
    return rows.filter(is_not_upper_case(column))


def find_unique_violations(
    rows: DataFrame, column: str, position: str = "id"
) -> DataFrame:
    """Return every row with a duplicate ``column`` value, with the number of ``copies`` and the ``first`` position."""
    return lookup_join(
        rows, find_duplicate_values(rows, column, position), [column], "inner"
    )


def find_primary_key_violations(
    rows: DataFrame, key: str = "id", position: str = "id"
) -> DataFrame:
    """Return the rows with a null or duplicate key, with the ``problem`` and the number of ``copies``."""
    null_keys = rows.filter(col(key).isNull()).withColumn("problem", lit("NULL_ID"))
    duplicates = (
        find_unique_violations(rows, key, position)
        .drop("first")
        .withColumn("problem", lit("REPEATED_ID"))
    )
    return duplicates.unionByName(null_keys, allowMissingColumns=True)


def find_foreign_key_violations(
    rows: DataFrame, column: str, referenced: DataFrame
) -> DataFrame:
    """Return the rows whose ``column`` matches no ``id`` in ``referenced``, which may contain duplicate ids."""
    valid_keys = referenced.select(col("id").alias(column)).distinct()
    return lookup_join(filter_not_null(rows, column), valid_keys, [column], "left_anti")


def _violation_struct(rule: Column | str, column: str) -> Column:
    return struct(lit(rule).alias("rule"), lit(column).alias("column_name")).alias(
        "finding"
    )


def _find_row_level_violations(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Check all row-level constraints in a single scan."""
    checks = [
        (is_too_long(column, widths[column]), "TOO_LONG", column)
        for column in rows.columns
        if column in widths
    ]
    if "status_id" in rows.columns:
        checks.append((~has_outcome(), "UNKNOWN_OUTCOME", "status_id"))
    if "record_locator" in rows.columns:
        checks.append(
            (is_not_upper_case("record_locator"), "NOT_UPPER_CASE", "record_locator")
        )
    violations = array(
        *(
            when(condition, _violation_struct(rule, column))
            for condition, rule, column in checks
        )
    )
    return filter_not_null(
        rows.select("id", explode(violations).alias("finding")), "finding"
    )


def rule_violations(
    rows: DataFrame, widths: Mapping[str, int], suppliers: DataFrame
) -> DataFrame:
    """Return the ``id``, ``rule`` and ``column_name`` of every constraint violation in a current-schema table."""
    violations = [
        _find_row_level_violations(rows, widths),
        find_primary_key_violations(rows).select(
            "id", _violation_struct(col("problem"), "id")
        ),
    ]
    if "record_locator" in rows.columns:
        duplicates = find_unique_violations(rows, "record_locator")
        violations.append(
            duplicates.select(
                "id", _violation_struct("REPEATED_LOCATOR", "record_locator")
            )
        )
    if "supplier_id" in rows.columns:
        orphans = find_foreign_key_violations(rows, "supplier_id", suppliers)
        violations.append(
            orphans.select("id", _violation_struct("UNKNOWN_SUPPLIER", "supplier_id"))
        )
    return union_by_name(violations).select("id", "finding.*")
