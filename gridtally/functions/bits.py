"""Integer sets encoded as bitmasks, so that a day's periods, or 64 dates, fit in one row.

Group by `word` and aggregate `bit` with `bit_or`. Unlike a distinct count, this needs no extra
shuffle. Valid periods all fall in word 0; out-of-range values may use other words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, floor, lit, pmod

WORD_BITS = 64


def word(number: Column) -> Column:
    """Return the index of the 64-bit word that holds `number`."""
    return floor(number / WORD_BITS)


def bit(number: Column) -> Column:
    """Return a mask with only the bit for `number` set. Null maps to bit 0 of the null word."""
    bit_index = coalesce(pmod(number, lit(WORD_BITS)), lit(0))
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
