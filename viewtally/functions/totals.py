"""Exact sums that fail on overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.values import or_zero

# Data type for partial sums, which may temporarily exceed 64 bits.
SUBTOTAL_TYPE = "DECIMAL(38,0)"


def to_wide_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that sums and products cannot wrap around."""
    return value.cast("decimal(19,0)")


def to_bigint(value: Column) -> Column:
    """Cast a decimal to a 64-bit integer, failing the job on overflow."""
    return F.coalesce(
        value.try_cast("bigint"), F.raise_error("a total does not fit 64 bits")
    )


def subtotal(value: Column | str) -> Column:
    """Aggregate integers or other subtotals into a wide decimal sum, treating null as 0."""
    column = F.col(value) if isinstance(value, str) else value
    return or_zero(F.sum(column.cast(SUBTOTAL_TYPE)))


def exact_sum(value: Column | str) -> Column:
    """Aggregate with ``subtotal`` and cast the final total to a 64-bit integer.

    Fails only if the final total overflows 64 bits. The result is independent of the order in
    which partial sums are merged and of the session's ANSI setting.
    """
    return to_bigint(subtotal(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
