"""Apply NumPy and Arrow kernels to a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from tallyfolio.llm.corpus import text_or_empty

# Target slice size, in bytes of text or list elements. A slice always holds at least one whole row.
SLICE_SIZE = 512 << 10

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def sanitised_text() -> Column:
    """Return Arrow-safe text: nulls become empty strings and invalid UTF-8 becomes the replacement character."""
    return make_valid_utf8(text_or_empty())


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of their last column to bound a kernel's memory usage."""
    for batch in batches:
        values = batch.columns[-1]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def map_column(
    df: DataFrame, column: Column, kernel: Kernel, schema: str, carry: Sequence[str]
) -> DataFrame:
    """Apply ``kernel`` to ``column`` without a shuffle, returning one row per input row.

    The result has the passthrough columns ``carry``, then the kernel outputs described by ``schema``.
    An output column replaces a passthrough column with the same name.
    """
    kernel_schema = StructType.fromDDL(schema)
    input_df = df.select(
        *(f"`{name}`" for name in carry if name.lower() not in kernel_schema.names),
        column,
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *kernel_schema.fields])
    output_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch([*passthrough, *kernel(values)], names=output_names)

    return input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns)))).mapInArrow(
        apply_kernel, output_schema
    )


def map_texts(
    docs: DataFrame, kernel: Kernel, schema: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply ``map_column`` to the full sanitised text of each document."""
    return map_column(docs, sanitised_text(), kernel, schema, carry)
