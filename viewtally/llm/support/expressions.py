"""Array and string expressions composed from Spark's built-in functions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression inside a higher-order function would otherwise be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count.cast("int"))).otherwise(
        F.array()
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a literal bigint array from a single SQL expression, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def constant_map(entries: Mapping) -> Column:
    """Build a literal map column from a small mapping."""
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def count_up_to(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = long_array(1 << bit for bit in reversed(range(max_length.bit_length())))

    def advance(count: Column, stride: Column) -> Column:
        next_count = (count + stride).cast("int")
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def running_totals(values: Column) -> Column:
    """Return the prefix sums of an integer array."""
    return _prefix_scan(
        values, lambda current, previous: current + F.coalesce(previous, F.lit(0))
    )


def running_max(values: Column) -> Column:
    """Return the cumulative maximum at each position of an array."""
    return _prefix_scan(values, F.greatest)


def plain_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def shingles(words: Column, width: int, map_fn: Callable[[Column], Column]) -> Column:
    """Apply ``map_fn`` to each shingle of ``width`` words, in order.

    A non-empty array with fewer than ``width`` words produces a single shingle.
    """

    def build_shingles(tokens: Column) -> Column:
        count = F.greatest(
            F.size(tokens) - (width - 1), F.least(F.size(tokens), F.lit(1))
        )
        return F.transform(
            indexes(count), lambda start: map_fn(F.slice(tokens, start, width))
        )

    return bind(words, build_shingles)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array.

    Appending one result at a time would copy the array for each element. Combining the array with
    itself at doubling offsets (Hillis-Steele) takes only a logarithmic number of copies.
    """

    def combine_shifted(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level - 1)
        return F.transform(acc, lambda value, i: combine(value, F.get(acc, i - offset)))

    return bind(
        values,
        lambda arr: F.aggregate(
            indexes(F.ceil(F.log2(F.size(arr)))), arr, combine_shifted
        ),
    )
