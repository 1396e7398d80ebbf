"""Bitmap encoding of id sets as 64-bit words.

Ids are sequential and roughly sorted within files, so grouping them by word shrinks a set about 30x
before the shuffle. In the worst case, with sparse ids, the bitmap is as large as a plain list.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright


def word_index(id_column: Column | str) -> Column:
    """Return the index of the bitmap word that contains the id."""
    return shiftright(id_column, 6)


def bit_mask(id_column: Column | str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(id_column, lit(64)).cast("int")
    )
