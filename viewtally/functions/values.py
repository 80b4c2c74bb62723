"""Strict parsers for string values.

Spark's built-in ``trim`` and casts do not match the rules of the export format: ``trim``
removes only spaces, and a cast to date accepts ``2024-2-9``. These parsers return null for
invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.layout import UNKNOWN

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_WIDTH = len("yyyy-mm-dd")
MONTH_WIDTH = len("yyyy-mm")
TRENDING_DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}"

_MIN_YEAR_LOOKAHEAD = r"(?=19|[2-9])"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def regexp_extract_or_null(text: Column, pattern: str, group: int = 0) -> Column:
    """Return a group of the first match, or null. Unlike ``regexp_extract``, '' means a match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def trimmed(text: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, preserving other whitespace."""
    # ``btrim`` would also work, but would put raw control characters into every logged plan.
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes, including doubled ones."""
    return F.replace(text, F.lit('"'), F.lit(""))


def count_occurrences(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(char), F.lit(""))
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    return count_occurrences(text, '"') % 2 == 1


def or_unknown(name: Column) -> Column:
    """Replace a null name with ``UNKNOWN``. Empty strings are unchanged."""
    return F.coalesce(name, F.lit(UNKNOWN))


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def or_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return regexp_extract_or_null(text, r"\A[+-]?[0-9]++\z").try_cast("bigint")


def boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring ASCII case."""
    return regexp_extract_or_null(text, r"(?i)\A(?:true|false)\z").cast("boolean")


def date_shaped(text: Column) -> Column:
    """Return the text if it matches dddd-dd-dd exactly, even if it is not a valid date."""
    return regexp_extract_or_null(text, rf"\A{DATE_PATTERN}\z")


def leading_date_text(text: Column) -> Column:
    """Extract a dddd-dd-dd prefix, even if it is not a valid date."""
    return regexp_extract_or_null(text, rf"\A{DATE_PATTERN}")


def leading_real_date(text: Column) -> Column:
    """Parse the text's prefix as a valid date in 1900 or later, ignoring time zones."""
    return regexp_extract_or_null(
        text, rf"\A{_MIN_YEAR_LOOKAHEAD}{DATE_PATTERN}"
    ).try_cast("date")


def list_date(text: Column) -> Column:
    """Parse a string matching yy.dd.mm exactly as a date in 2000-2099."""
    date_text = regexp_extract_or_null(text, rf"\A{TRENDING_DATE_PATTERN}\z")
    return F.regexp_replace(date_text, r"(..)\.(..)\.(..)", "20$1-$3-$2").try_cast(
        "date"
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a complete ISO 8601 timestamp with a zone offset, in 1900 or later."""
    return regexp_extract_or_null(
        text,
        rf"\A{_MIN_YEAR_LOOKAHEAD}{DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z",
    ).try_cast("timestamp")


def month_text(date_text: Column) -> Column:
    """Extract yyyy-mm from a yyyy-mm-dd string."""
    return F.substring(date_text, 1, MONTH_WIDTH)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, regardless of the session time zone."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    return F.floor(second_of_day / _SECONDS_PER_HOUR).cast("int")
