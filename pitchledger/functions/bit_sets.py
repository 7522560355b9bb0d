"""Bitmap-based exact distinct counts for mostly dense integers, such as file line numbers.

Each integer maps to one bit of a 64-bit word. Words are partially aggregated before the shuffle,
so up to 64 values and their duplicates are shuffled as one row, and per-group state is fixed-size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, lit, pmod, shiftright


def word_index(value_col: str) -> Column:
    """Return the index of the word containing the value's bit, aliased as ``word``."""
    return shiftright(value_col, 6).alias("word")


def bit_mask(value_col: str) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(value_col, 64).cast("int")
    )


def count_set_bits(bitmap_col: str) -> Column:
    """Return an aggregate that counts the set bits in a group's merged words."""
    return F.sum(bit_count(bitmap_col))
