"""Strict parsing of text dump values.

Spark's casts alone are too permissive: they accept ``1e3``, ``+5`` or a date without a time. Each value must
first match its type's pattern, and is then cast to check that it is in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, rtrim, trim, when

from tallyfolio.sources.schemas import ID, MONEY, TEXT, TIME

# Regex for each data type in the dump. Leading and trailing spaces are allowed.
_TYPE_PATTERNS = {
    ID: r"[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

# Ids have at most ten digits.
_ID_DECIMAL_TYPE = "decimal(10,0)"


def is_missing(raw: Column) -> Column:
    """Check for a null or empty string. A string of only spaces is not treated as missing."""
    return raw.isNull() | (raw == "")


def _matches_type_pattern(raw: Column, data_type: str) -> Column:
    return raw.rlike(rf"\A *{_TYPE_PATTERNS[data_type]} *\z")


def parse_value(raw: Column, data_type: str) -> Column:
    """Parse ``raw`` as ``data_type``, returning null if missing or invalid. Decimals round half away from zero."""
    if data_type == TEXT:
        return when(raw != "", rtrim(raw))
    text = trim(raw)
    return when(
        _matches_type_pattern(raw, data_type),
        (
            text.try_cast(_ID_DECIMAL_TYPE).cast(ID)
            if data_type == ID
            else text.try_cast(data_type)
        ),
    )


def validation_error(
    raw: Column, parsed: Column, data_type: str, max_bytes: int | None
) -> Column:
    """Return the validation error code for ``raw`` and its ``parsed`` value, or null if it is valid."""
    if data_type == TEXT:
        return when(octet_length(parsed) > max_bytes, "TOO_LONG")
    parse_failed = parsed.isNull() & (raw != "")
    if data_type == TIME:
        return when(parse_failed, "BAD_TIME")
    return when(
        parse_failed,
        when(_matches_type_pattern(raw, data_type), "OUT_OF_RANGE").otherwise(
            "BAD_NUMBER"
        ),
    )
