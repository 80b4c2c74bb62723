"""Parsing for the export's custom CSV dialect.

Fields are delimited by commas outside double quotes. Every quote toggles quoting, regardless of
position; an unclosed quote extends to the end of the line, and backslash is not an escape
character. Spark's CSV reader differs on all of these, so lines are read as text and parsed here.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.values import (
    regexp_extract_or_null,
    count_occurrences,
    trimmed,
    remove_quotes,
)

# Matches one raw field without a backtracking stack, which would overflow on a field with many
# thousands of quoted segments. The inner quantifiers are greedy because Java runs those
# faster than possessive ones.
FIELD_PATTERN = r'(?>[^,"]*(?:"[^"]*"?[^,"]*)*+)'


def skip_fields_pattern(count: int) -> str:
    """Build a regex matching ``count`` raw fields, each with its trailing comma."""
    if count < 0:
        raise ValueError(f"field positions count from 0, not {count}")
    return f"(?:{FIELD_PATTERN},){{{count}}}+"


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Every line has at least one field."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )


def raw_field(line: Column, position: int) -> Column:
    """Return one field with its quotes preserved, or null if the line has too few fields.

    Matching stops after the field, so a few calls are cheaper than ``raw_fields``.
    """
    return regexp_extract_or_null(
        line, rf"\A{skip_fields_pattern(position)}({FIELD_PATTERN})", 1
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line."""
    return count_occurrences(F.regexp_replace(line, r'"[^"]*"?', ""), ",") + 1


def cleaned(field: Column) -> Column:
    """Remove the quotes from a raw field, then trim it."""
    return trimmed(remove_quotes(field))


def field_value(line: Column, position: int) -> Column:
    """Return the cleaned value of one field, or null if the line has too few fields."""
    return cleaned(raw_field(line, position))


def field_values(line: Column) -> Column:
    """Return the cleaned values of all fields in a line."""
    return F.transform(raw_fields(line), cleaned)


def value_at(fields: Column, position: Column | int) -> Column:
    """Return the cleaned value at ``position`` in a line already split by ``raw_fields``."""
    return cleaned(F.get(fields, position))


def join_fields(fields: Column) -> Column:
    """Join raw fields into a line without adding quotes. The inverse of ``raw_fields``."""
    return F.array_join(fields, ",")


def select_fields(line: Column, positions: Sequence[int]) -> Column:
    """Build a line from the raw fields at ``positions``, in that order; missing ones are empty."""
    if not positions or min(positions) < 0:
        raise ValueError(f"expected field positions that count from 0, not {positions}")
    pattern = "".join(
        f"(?<field{n}>{FIELD_PATTERN}),?+" for n in range(max(positions) + 1)
    )
    replacement = ",".join(f"${{field{n}}}" for n in positions)
    return F.regexp_replace(line, rf"(?s)\A{pattern}.*", replacement)


def rewrite_field(
    line: Column, position: int, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace one raw field with the result of applying ``rewrite`` to it.

    The line is unchanged if the field is missing or ``rewrite`` returns null.
    """
    prefix = F.regexp_extract(line, rf"\A{skip_fields_pattern(position)}", 0)
    field = raw_field(line, position)
    # Slice by byte offset to avoid scanning every character of the line.
    end_offset = F.octet_length(prefix) + F.octet_length(field)
    suffix = F.substr(line.cast("binary"), end_offset + 1).cast("string")
    return F.coalesce(F.concat(prefix, rewrite(field), suffix), line)


def truncate_field(line: Column, position: int, width: int) -> Column:
    """Truncate one field of a line to ``width`` code points, including quotes and spaces."""
    return rewrite_field(line, position, lambda field: F.substring(field, 1, width))
