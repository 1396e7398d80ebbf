"""Per-column statistics and frequent values. Each profile scans a column once."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyfolio.functions.times import full_text
from tallyfolio.operators.groups import reduce_by_key, union_by_name
from tallyfolio.sources.schemas import CODE, COUNT, TEXT, TIME, Table

_COMMON_STATS_COLUMNS = {
    "table_name": TEXT,
    "column_name": TEXT,
    "row_count": COUNT,
    "null_count": COUNT,
}
_COLUMN_KEY = ("table_name", "column_name")

EXACT_STATISTICS = Table(
    "exact_statistics",
    {
        **_COMMON_STATS_COLUMNS,
        "distinct_count": COUNT,
        "min_value": TEXT,
        "max_value": TEXT,
    },
    _COLUMN_KEY,
)
ESTIMATED_STATISTICS = Table(
    "estimated_statistics",
    {**_COMMON_STATS_COLUMNS, "max_bytes": CODE, "distinct_estimate": COUNT},
    _COLUMN_KEY,
)

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has a count error of at most 0.03 percent of the rows.
_MAX_TRACKED_VALUES = 10_000


def _sketch_merge_group() -> Column:
    """Bucket input partitions in groups of 256, so sketches are merged in two stages instead of in a single task."""
    return shiftright(spark_partition_id(), 8)


def _profile_same_type_columns(df: DataFrame, row_count: int) -> DataFrame:
    """Compute exact statistics for same-type columns. The final aggregate is global, so string min/max need no sort."""
    to_string = full_text if df.dtypes[0][1] == TIME else lambda value: value.cast(TEXT)
    cells, column_stats = [], []
    for position, column in enumerate(df.columns):
        cells.append(
            struct(lit(position).alias("position"), col(column).alias("value"))
        )
        value, count = (
            when(col("position") == position, col(name)) for name in ("value", "count")
        )
        column_stats.append(
            struct(
                lit(column).alias("column_name"),
                coalesce(F.sum(count), lit(0)).alias("row_count"),
                coalesce(F.sum(when(value.isNull(), count)), lit(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                to_string(F.min(value)).alias("min_value"),
                to_string(F.max(value)).alias("max_value"),
            )
        )
    unpivoted = df.select(inline(array(*cells)), lit(1).cast(COUNT).alias("count"))
    value_counts = reduce_by_key(unpivoted, {"count": "sum"}, row_count * len(cells))
    return value_counts.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, and its min and max as strings.

    Columns are unpivoted, and those of the same type share one shuffle to find their distinct values. The
    rows are counted first, so that a larger table gets more tasks instead of larger ones.
    """
    columns_by_type = defaultdict(list)
    row_count = df.count()
    for column, dtype in df.dtypes:
        columns_by_type[dtype].append(column)
    return union_by_name(
        _profile_same_type_columns(df.select(*columns), row_count)
        for columns in columns_by_type.values()
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Return each column's row and null counts, maximum string length in bytes, and approximate distinct count."""
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    row_count = coalesce(F.sum("rows"), lit(0))
    for position, (column, dtype) in enumerate(df.dtypes):
        nulls_alias, width_alias, sketch_alias = (
            f"{prefix}_{position}" for prefix in ("nulls", "width", "sketch")
        )
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        partial_aggs += [
            count_if(col(column).isNull()).alias(nulls_alias),
            (
                F.max(octet_length(column)) if dtype == TEXT else lit(None).cast(CODE)
            ).alias(width_alias),
            hll_sketch_agg(value_hash, _REGISTER_BITS).alias(sketch_alias),
        ]
        final_aggs.append(
            struct(
                lit(column).alias("column_name"),
                row_count.alias("row_count"),
                coalesce(F.sum(nulls_alias), lit(0)).alias("null_count"),
                F.max(width_alias).alias("max_bytes"),
                hll_sketch_estimate(hll_union_agg(sketch_alias)).alias(
                    "distinct_estimate"
                ),
            )
        )
    return (
        df.groupBy(_sketch_merge_group())
        .agg(*partial_aggs)
        .agg(array(*final_aggs).alias("columns"))
        .select(inline("columns"))
    )


def profile_table(df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute statistics for every column of ``df``. Approximate mode is cheaper, as it shuffles only sketches."""
    return compute_exact_profile(df) if exact else compute_approx_profile(df)


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_support: float = 0.003
) -> DataFrame:
    """Return each named expression's values, as strings, whose estimated row fraction is at least ``min_support``.

    Only sketches are shuffled, regardless of cardinality. Nulls count toward the row total but aren't returned.
    """
    top_k = min(int(2 / min_support), _MAX_TRACKED_VALUES)
    string_df = df.select(
        *(value.cast(TEXT).alias(name) for name, value in columns.items())
    )
    sketch = call_function("approx_top_k_accumulate", "value", lit(_MAX_TRACKED_VALUES))
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(_MAX_TRACKED_VALUES)
    )
    return (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", _sketch_merge_group())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("table_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            "table_rows",
            inline(call_function("approx_top_k_estimate", "sketch", lit(top_k))),
        )
        .filter(
            col("item").isNotNull() & (col("count") >= min_support * col("table_rows"))
        )
        .select(
            "column_name",
            col("item").alias("value"),
            "table_rows",
            col("count").alias("row_estimate"),
        )
    )
