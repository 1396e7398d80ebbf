"""A lookup on two range conditions that avoids a per-key cross product, even when both sides are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    when,
)

from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ordering import with_running_min

# A sentinel cell beyond the 64 real bits, which groups every probe with the candidates that have no upper bound.
_UNBOUNDED_BIT = 64


def _flip_sign_bit(column: str) -> Column:
    """Flip the sign bit so that unsigned bit order matches signed numeric order."""
    return col(column).bitwiseXOR(lit(-(1 << 63)))


def _set_bit_positions(mask: Column) -> Column:
    return when(
        mask != 0,
        F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(mask, bit) == 1),
    )


def _explode_to_cells(df: DataFrame, column: str, bits: Column) -> DataFrame:
    higher_bits = shiftrightunsigned(
        call_function("shiftrightunsigned", _flip_sign_bit(column), col("bit")), 1
    )
    return df.withColumn("bit", explode(bits)).withColumn(
        "higher", when(col("bit") != _UNBOUNDED_BIT, higher_bits)
    )


def dominance_min_join(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each matched probe's unique ``position`` and the minimum ``value`` among its matching candidates.

    A candidate matches if it has the probe's ``keys``, its ``time`` is null or not after the probe's, and its ``until``
    is null or greater than the probe's position. The greater of two numbers has a 1 at the highest bit where they
    differ, so candidates are exploded to one cell per 1 bit and probes to one cell per 0 bit. A cell is identified by
    the bit position and all higher bits. Within a cell, the lookup reduces to a running minimum over time. Only bits
    that the other side uses are exploded.
    """
    one_bits = _flip_sign_bit("until")
    zero_bits = bitwise_not(_flip_sign_bit("position"))
    probe_rows = lookup_join(
        probes,
        candidates.groupBy(*keys).agg(bit_or(one_bits).alias("used")),
        keys,
        "inner",
    )
    candidate_rows = lookup_join(
        candidates,
        probes.groupBy(*keys).agg(bit_or(zero_bits).alias("used")),
        keys,
        "inner",
    )
    unbounded = array(lit(_UNBOUNDED_BIT))
    used_bits = col("used")
    probe_rows = _explode_to_cells(
        probe_rows,
        "position",
        coalesce(
            concat(_set_bit_positions(zero_bits.bitwiseAND(used_bits)), unbounded),
            unbounded,
        ),
    )
    candidate_rows = _explode_to_cells(
        candidate_rows,
        "until",
        when(one_bits.isNull(), unbounded).otherwise(
            _set_bit_positions(one_bits.bitwiseAND(used_bits))
        ),
    )
    # Nulls sort first, so a candidate precedes probes with the same time, and one with a null time precedes all probes.
    cells = candidate_rows.unionByName(probe_rows, allowMissingColumns=True).drop(
        "used", "until"
    )
    running_mins = with_running_min(
        cells, [*keys, "bit", "higher"], ["time", "position"], col("value"), "least"
    )
    return (
        filter_not_null(running_mins, "position", "least")
        .groupBy("position")
        .agg(F.min("least").alias("value"))
    )
