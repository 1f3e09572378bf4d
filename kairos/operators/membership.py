"""A small bit filter that tells most rows outside a long list from those that may be in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^17 numbers of 64 bits, one megabyte: a list of a million values lets about one in nine others pass.
SLOTS = 1 << 17


def _place(value: Column, slots: int) -> tuple[Column, Column]:
    """Slot and bit of a value."""
    h = F.xxhash64(value)
    return F.pmod(F.shiftright(h, 6), F.lit(slots)), F.pmod(h, F.lit(64)).cast("int")


def member_bits(values: DataFrame, column: str, slots: int = SLOTS) -> Column:
    """The filter of all values of a column, as a constant of fixed size that the query computes by itself."""
    slot, bit = _place(F.col(column), slots)
    one = values.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    # every slot needs a number, so empty ones are added as zeros
    every = values.sparkSession.range(slots).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bit"))
    filled = one.unionByName(every).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    return filled.agg(F.sort_array(F.collect_list(F.struct("slot", "bits"))).alias("s")).select(F.col("s.bits")).scalar()


def maybe_member(value: Column, bits: Column, slots: int = SLOTS) -> Column:
    """False only for values that the filter's list does not hold."""
    slot, bit = _place(value, slots)
    return F.getbit(F.element_at(bits, (slot + 1).cast("int")), bit) == 1
