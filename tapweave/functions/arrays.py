"""Binary search over sorted array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(
    sorted_array: Column,
    bound: Column,
    key: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Count elements whose `key` is below `bound` in a sorted, non-empty array by binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            key(F.get(sorted_array, candidate_count - 1)) < bound, candidate_count
        ).otherwise(count)

    highest_bit = F.ceil(F.log2(F.size(sorted_array))).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
