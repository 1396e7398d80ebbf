"""Row numbers and running totals over groups of any size.

A plain window sorts each group in a single task. These operators split a group into bounded chunks, aggregate
each chunk, and offset every row by the total of the preceding chunks.
"""

from collections.abc import Callable, Sequence
import operator

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize

# A block spans 2**18 consecutive ids, and a tier 2**23 consecutive blocks; 64 bits hold 2**23 tiers.
BLOCK_BITS = 18
_TIER_BITS = 23


def cumulative_window(by: Sequence[str], *order_by: str | Column) -> WindowSpec:
    """Return a window from the start of a group to the current row. Use only for groups known to be small."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def id_block(id_column: str) -> Column:
    """Return the block index of an id. Ids are unique, so block size is bounded regardless of their distribution."""
    return shiftright(id_column, BLOCK_BITS)


def block_totals(
    df: DataFrame, id_column: str, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value`` per group and ``block``, with the total of preceding blocks (``before``) and the group total."""
    blocks = (
        df.groupBy(*by, id_block(id_column).alias("block"))
        .agg(F.sum(value).alias("block_total"))
        .withColumn("tier", shiftright("block", _TIER_BITS))
    )
    tiers = blocks.groupBy(*by, "tier").agg(F.sum("block_total").alias("tier_total"))
    tiers = tiers.select(
        *by,
        "tier",
        (
            F.sum("tier_total").over(cumulative_window(by, "tier")) - col("tier_total")
        ).alias("before_tier"),
        F.sum("tier_total").over(Window.partitionBy(*by)).alias("group_total"),
    )
    block_offset = (
        col("before_tier")
        + F.sum("block_total").over(cumulative_window([*by, "tier"], "block"))
        - col("block_total")
    )
    return lookup_join(blocks, tiers, [*by, "tier"], "inner", nulls_match=True).select(
        *by, "block", "block_total", block_offset.alias("before"), "group_total"
    )


def number_by_id(
    df: DataFrame, id_column: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique id. Group keys must not be null.

    The numbering is deterministic, so a retried task assigns the same numbers.
    ``df`` is read more than once; cache it if it is expensive to compute.
    """
    offsets = block_totals(df, id_column, lit(1), by).select(*by, "block", "before")
    block_row_number = row_number().over(
        Window.partitionBy(*by, "block").orderBy(id_column)
    )
    with_offsets = df.withColumn("block", id_block(id_column)).join(
        offsets, [*by, "block"]
    )
    return with_offsets.select(
        *df.columns, (col("before") + block_row_number).alias(output_column)
    )


def assign_ids(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, ordered by the unique numeric column ``key``."""
    return number_by_id(df, key, "id").withColumn("id", col("id") + after)


def get_max_id(df: DataFrame) -> int:
    """Return the highest id in use, or 0 if there is no positive id. New ids must be greater than this."""
    return max(df.agg(F.max("id")).first()[0] or 0, 0)


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate, range-partitioning by group and sort keys so a skewed group spans many partitions.

    Range boundaries are sampled and would change on recomputation, so the partitioned rows are materialized.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumns(
        {"_slice": spark_partition_id(), "_value": value}
    )
    local_aggs = materialize(
        partitioned.withColumn(
            output_column,
            aggregate("_value").over(cumulative_window(["_slice", *by], *order_by)),
        )
    )
    partition_aggs = local_aggs.groupBy(*by, "_slice").agg(
        aggregate("_value").alias("_value")
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that starts in an earlier partition has a prefix aggregate: at most one per partition.
    prefix_aggs = filter_not_null(
        partition_aggs.select(
            *by, "_slice", aggregate("_value").over(preceding_window).alias("_before")
        ),
        "_before",
    )
    joined = lookup_join(local_aggs, prefix_aggs, [*by, "_slice"], nulls_match=True)
    return joined.select(
        *df.columns,
        coalesce(
            combine(col(output_column), col("_before")), output_column, "_before"
        ).alias(output_column),
    )


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. Ties in ``order_by`` break arbitrarily."""
    return _with_running_aggregate(
        df, by, order_by, value, output_column, F.sum, operator.add
    )


def with_running_min(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running minimum of ``value`` per group, including the current row."""
    return _with_running_aggregate(df, by, order_by, value, output_column, F.min, least)
