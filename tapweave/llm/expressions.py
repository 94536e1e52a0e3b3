"""Array and string column expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def one_based_range(n: Column) -> Column:
    """Return the integers from 1 to `n` inclusive, or an empty array if `n` is less than 1."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array())


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return the cumulative sum at each array index."""
    return _prefix_scan(
        values, lambda current, previous: current + F.coalesce(previous, F.lit(0))
    )


def running_maxima(values: Column) -> Column:
    """Return the cumulative maximum at each array index."""
    return _prefix_scan(values, F.greatest)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (`start`, `end`, `value`) structs.

    Offsets are zero-based and measured in code points, and `end` is exclusive. `pattern` must not
    match the empty string.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, running_sums(segment_lengths), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan in log n passes. Appending each item would copy the array n times."""

    def scan_step(items: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            items, lambda item, i: combine(item, F.get(items, i - stride))
        )

    def scan(items: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), items, scan_step)

    return let(values, scan)
