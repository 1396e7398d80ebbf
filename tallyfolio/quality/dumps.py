"""Parse and validate the text dump of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tallyfolio.functions.parsing import is_missing, parse_value, validation_error
from tallyfolio.quality.constraints import find_primary_key_violations
from tallyfolio.sources.schemas import Dump


def parse_lines(lines: DataFrame, dump: Dump) -> DataFrame:
    """Return each line's number, its text as the ``raw`` struct, and its typed values (null if unparseable)."""
    columns = dump.target.columns
    values = [
        parse_value(col(column), dtype).alias(column)
        for column, dtype in columns.items()
    ]
    return lines.select("line_no", struct(*columns).alias("raw"), *values)


def _build_column_checks(dump: Dump) -> dict[str, Column]:
    return {
        column: validation_error(
            col(f"raw.{column}"), col(column), dtype, dump.widths.get(column)
        )
        for column, dtype in dump.target.columns.items()
    }


def has_invalid_value(dump: Dump) -> Column:
    """Return whether any value in a parsed line is invalid for its column."""
    return coalesce(*_build_column_checks(dump).values()).isNotNull()


def find_domain_violations(lines: DataFrame, dump: Dump) -> DataFrame:
    """Return one row per value that violates the type, precision or byte width of its column."""
    check_results = [
        struct(
            lit(column).alias("column_name"),
            col(f"raw.{column}").alias("raw_value"),
            error.alias("problem"),
        )
        for column, error in _build_column_checks(dump).items()
    ]
    invalid_lines = parse_lines(lines, dump).filter(has_invalid_value(dump))
    return invalid_lines.select("line_no", inline(array(*check_results))).filter(
        col("problem").isNotNull()
    )


def find_id_violations(lines: DataFrame, dump: Dump) -> DataFrame:
    """Return the lines with a missing or duplicate id. Unparseable ids are reported by the domain check instead."""
    candidates = parse_lines(lines, dump).filter(
        col("id").isNotNull() | is_missing(col("raw.id"))
    )
    violations = find_primary_key_violations(
        candidates.select("line_no", "id"), position="line_no"
    )
    return violations.select("line_no", "problem", "id", "copies")
