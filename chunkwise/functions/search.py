"""Binary search in a short sorted list, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``; exact for all 64-bit integers."""
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    table = F.lit(cuts).cast("array<bigint>")

    def narrowed(found: Column, step: Column) -> Column:
        there = found + step
        return F.when((there <= len(cuts)) & (F.get(table, there - 1) <= key), there).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), narrowed)
