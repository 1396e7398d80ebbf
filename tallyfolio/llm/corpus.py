"""Document table helpers and column expressions shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    lit,
    replace,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tallyfolio.functions.bitmaps import bit_mask, word_index
from tallyfolio.operators.groups import repartition_for_write
from tallyfolio.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def remove_chars(text: Column, characters: str) -> Column:
    """Remove all ``characters`` from ``text``. Literal replacements are faster than a regex here."""
    for character in characters:
        text = replace(text, lit(character), lit(""))
    return text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it on each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def with_lookup_columns(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Add ``outputs`` to ``docs``, evaluating them after a null-safe left join to ``lookup_df``.

    ``join_keys`` maps lookup column names to the expressions they must equal. An output replaces an existing column
    with the same name. Qualify column references, as in ``docs["text"]``, since documents may have extra columns
    with arbitrary names.
    """
    joined_df = docs.join(
        lookup_df,
        [expr.eqNullSafe(lookup_df[name]) for name, expr in join_keys.items()],
        "left",
    )
    columns = {name.lower(): docs[f"`{name}`"] for name in docs.columns}
    return joined_df.select(
        *(columns | {name: expr.alias(name) for name, expr in outputs.items()}).values()
    )


def row_key() -> Column:
    """Return the key for joining results back to a row: ``doc_id``, or a hash of the text if the id is null."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text"))


class KeySet:
    """A bitmap of row keys for filtering documents with a semi join or an anti join.

    Keys are packed into 64-bit words so that Spark can broadcast a large set and avoid shuffling the texts.
    A set above the session's broadcast threshold falls back to a shuffle join.
    """

    def __init__(self, keys: DataFrame):
        bitmap_df = (
            keys.toDF("key")
            .groupBy(word_index("key").alias("word"))
            .agg(bit_or(bit_mask("key")).alias("bits"))
        )
        self._words = materialize(repartition_for_write(bitmap_df))

    def members(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_semi")

    def others(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        key, bitmap_df = row_key(), self._words
        return docs.join(
            bitmap_df,
            (word_index(key) == bitmap_df["word"])
            & (bit_mask(key).bitwiseAND(bitmap_df["bits"]) != 0),
            how,
        )
