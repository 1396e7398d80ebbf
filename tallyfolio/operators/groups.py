"""Per-group row selection and aggregation.

These use aggregations rather than windows to handle skew: partial aggregation runs before the shuffle, so a group
that holds a third of the table shuffles one row per task instead of sending all its rows to a single task.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    max_by,
    min_by,
    percentile,
    struct,
    xxhash64,
)

# Approximate maximum number of keys per task in ``reduce_by_key``.
KEYS_PER_TASK = 500_000


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix composite grouping keys with their hash. Aggregating strings requires a sort, and integers sort faster."""
    return [xxhash64(*keys), *keys] if len(keys) > 1 else list(keys)


def _select_per_group(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    selected_row = agg_func(
        struct(*value_columns), struct(*by) if len(by) > 1 else by[0]
    )
    return (
        df.groupBy(hash_prefixed_keys(keys))
        .agg(selected_row.alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the first row of each group, ordered by the non-null columns ``by``."""
    return _select_per_group(df, keys, by, min_by)


def last_per_group(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the last row of each group, ordered by the non-null columns ``by``."""
    return _select_per_group(df, keys, by, max_by)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def find_duplicate_values(
    df: DataFrame, column: str, position_column: str
) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their count (``copies``) and ``first`` position."""
    counts = (
        filter_not_null(df, column)
        .groupBy(column)
        .agg(count("*").alias("copies"), F.min(position_column).alias("first"))
    )
    return counts.filter(col("copies") > 1)


def reduce_by_key(
    df: DataFrame, reductions: Mapping[str, str], max_keys: int
) -> DataFrame:
    """Compute the "sum", "min" or "max" of each column in ``reductions``, grouped by all others, preserving types.

    Intended for nearly unique keys, where a plain ``groupBy`` buffers every key that a task reads without shrinking
    the shuffle. Rows are pre-aggregated only within each Arrow batch, which is enough to mitigate a hot key, and are
    then repartitioned into a partition count derived from ``max_keys``. That value affects task size, never the result.
    """
    keys = [column for column in df.columns if column not in reductions]
    agg_specs = list(reductions.items())
    dtypes = dict(df.dtypes)
    result_columns = [
        f"{column}_{reductions[column]}" if column in reductions else column
        for column in df.columns
    ]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch).group_by(keys, use_threads=False).aggregate(agg_specs)
            )
            yield from aggregated.select(result_columns).rename_columns(
                batch.schema.names
            ).cast(batch.schema).to_batches()

    repartitioned = df.mapInArrow(aggregate_batches, df.schema).repartition(
        math.ceil(max_keys / KEYS_PER_TASK) or 1, *keys
    )
    agg_exprs = [
        call_function(func_name, column).cast(dtypes[column]).alias(column)
        for column, func_name in agg_specs
    ]
    return repartitioned.groupBy(*keys).agg(*agg_exprs)


def median_days(df: DataFrame, days: Column) -> float:
    """Compute the exact median of integer ``days`` from a histogram, or return 0 if there are no values."""
    histogram = df.groupBy(days.alias("days")).count()
    return histogram.agg(percentile("days", 0.5, col("count"))).first()[0] or 0.0


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table to avoid writing one small file per task."""
    return df.hint("rebalance")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union ``tables``, prepending a ``table_name`` column that holds each table's dictionary key."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
