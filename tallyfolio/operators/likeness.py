"""Equi-join keys for fuzzy matching of strings that differ by one character substitution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    size,
    split,
    transform,
    xxhash64,
)


def with_masked_keys(df: DataFrame, column: str) -> DataFrame:
    """Add ``masked_keys``: for each position in the string, a hash of all other characters and their positions.

    Two strings of equal length share a position's key if they differ nowhere else. Each key is the hash of
    the full string with one character's hash XORed out, so the cost is linear in the string length.
    """
    char_hashes = transform(
        split(column, ""), lambda character, position: xxhash64(character, position)
    )
    full_hash = aggregate(
        "_shares",
        xxhash64(size("_shares")),
        lambda acc, char_hash: acc.bitwiseXOR(char_hash),
    )
    keys = transform("_shares", lambda char_hash: char_hash.bitwiseXOR(col("_whole")))
    # Exploding a single-element array stops the optimizer from recomputing the full hash for every position.
    hashed = df.withColumn("_shares", char_hashes).withColumn(
        "_whole", explode(array(full_hash))
    )
    return hashed.select(*df.columns, keys.alias("masked_keys"))
