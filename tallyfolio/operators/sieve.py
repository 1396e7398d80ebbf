"""Prefilter a large table by a small set of keys at scan time, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, get, lit, pmod, split, xxhash64

from tallyfolio.functions.bitmaps import bit_mask, word_index

BUCKET_COLUMN = "shelf"

# Keys hash into this many buckets of 64 slots, so the filter's bitmap takes 16 KB regardless of the key count.
_NUM_BUCKETS = 2048


def _hash_slot(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(64 * _NUM_BUCKETS))


def cluster_by_bucket(
    df: DataFrame, key_columns: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add the hash bucket column ``shelf`` and sort by it, enabling data skipping for keys with no useful order.

    ``tiebreaker`` lets the bucket of a hot key span multiple files.
    """
    bucketed = df.withColumn(BUCKET_COLUMN, word_index(_hash_slot(key_columns)))
    return bucketed.repartitionByRange(BUCKET_COLUMN, tiebreaker).sortWithinPartitions(
        BUCKET_COLUMN
    )


def build_key_prefilter(keys_df: DataFrame, on_shelves: bool = False) -> Column:
    """Build a non-null predicate that matches every row whose key is in ``keys_df``, with few false positives.

    It combines a range check on the first column, which lets Parquet skip files when ids or dates increase over time,
    with a bitmap of key hashes, which requires the same column types on both sides. Set ``on_shelves`` for tables
    written with ``cluster_by_bucket`` on the same columns.
    """
    (first_column, data_type), slot = keys_df.dtypes[0], _hash_slot(keys_df.columns)
    buckets = keys_df.groupBy(word_index(slot).alias(BUCKET_COLUMN)).agg(
        bit_or(bit_mask(slot)).alias("bits"),
        F.min(first_column).alias("low"),
        F.max(first_column).alias("high"),
    )
    bucket_bits, min_value, max_value = buckets.selectExpr(
        f"map_from_entries(collect_list(struct({BUCKET_COLUMN}, bits)))",
        "string(min(low))",
        "string(max(high))",
    ).first()
    if not bucket_bits:
        return lit(False)
    bitmap = split(
        lit(
            ",".join(str(bucket_bits.get(bucket, 0)) for bucket in range(_NUM_BUCKETS))
        ),
        ",",
    ).cast("array<bigint>")
    in_range = col(first_column).isNull() | col(first_column).between(
        lit(min_value).cast(data_type), lit(max_value).cast(data_type)
    )
    predicate = col(first_column).isNull() if min_value is None else in_range
    if on_shelves:
        predicate &= expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_bits))})")
    return predicate & (
        get(bitmap, word_index(slot).cast("int")).bitwiseAND(bit_mask(slot)) != 0
    )
