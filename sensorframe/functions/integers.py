"""Exact arithmetic on 64-bit ids and positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The ``/`` operator casts to double, losing precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def bitset_word_index(bit_index: Column) -> Column:
    """Return the index of the bitset word containing ``bit_index``, aliased as ``word``.

    Setting a bit is idempotent, so grouping by word and aggregating ``bitset_mask`` with ``bit_or`` both
    deduplicates redelivered rows and shrinks the data up to 64-fold before the shuffle.
    """
    return F.shiftright(bit_index, 6).alias("word")


def bitset_mask(bit_index: Column) -> Column:
    """Return the single-bit mask for ``bit_index`` within its 64-bit word."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        bit_index.bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def explode_below(count: int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
