"""Skew-resistant joins, for data where one key holds a large share of the rows.

Nothing here forces a broadcast. Every table grows with the business, suppliers included, so Spark
broadcasts a side only when its measured size is under the session's threshold and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from tallyfolio.functions.bitmaps import bit_mask, word_index
from tallyfolio.operators.groups import filter_not_null


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` that has one or a few rows per join key.

    Adaptive query execution splits a hot key over many tasks, but only if neither of the join's shuffles is
    shared. It silently skips this when a side was just aggregated on the key, or when the next step groups by
    it, which is the usual case here. Adding a temporary hash column to the join keys gives the join a
    partitioning that no other step can share. ``where`` is an extra join condition that can reference both sides.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    right_keys = {column: f"_their_{column}" for column in on}
    left = rows.selectExpr("*", f"{hash_expr} AS _hash")
    right = table.selectExpr(
        *(
            f"`{column}` AS `{right_keys.get(column, column)}`"
            for column in table.columns
        ),
        f"{hash_expr} AS _their_hash",
    )
    key_conditions = [
        f"{column} {'<=>' if nulls_match else '='} {right_key}"
        for column, right_key in right_keys.items()
    ]
    condition = expr(" AND ".join(["_hash = _their_hash", *key_conditions]))
    joined = left.join(right, condition if where is None else condition & where, how)
    return joined.drop("_hash", "_their_hash", *right_keys.values())


def build_id_bitmaps(rows: DataFrame, column: str, *group_keys: str) -> DataFrame:
    """Pack the ids in ``column`` into a ``_bits`` bitmap per ``group_keys`` and ``_word``. Null ids give a null word."""
    return rows.groupBy(*group_keys, word_index(column).alias("_word")).agg(
        bit_or(bit_mask(column)).alias("_bits")
    )


def bitmap_contains(column: str) -> Column:
    """Check whether the bit for the id in ``column`` is set in its word's ``_bits``."""
    return bit_mask(column).bitwiseAND(col("_bits")) != 0


def join_bitmaps(rows: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    """Join rows to the bitmaps that contain their unique ``id``. Consecutive bitmap joins share one shuffle."""
    return rows.join(
        bitmaps, (word_index("id") == col("_word")) & bitmap_contains("id"), how
    ).drop("_word", "_bits")


def filter_unreferenced(
    rows: DataFrame, references: DataFrame, column: str
) -> DataFrame:
    """Return the rows whose unique ``id`` does not appear in ``column`` of ``references``, ignoring null references.

    The referenced ids are packed into bitmaps first, which also deduplicates them. This deliberately avoids
    ``NOT IN``, which would broadcast all of ``references`` and return no rows if any reference is null.
    """
    return join_bitmaps(
        rows, build_id_bitmaps(filter_not_null(references, column), column), "left_anti"
    )
