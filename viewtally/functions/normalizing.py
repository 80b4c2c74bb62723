"""Normalisation of a line's publish timestamp to a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.fields import cleaned, rewrite_field, truncate_field
from viewtally.functions.layout import HEADER_PREFIX, PUBLISH_TIME
from viewtally.functions.values import DATE_WIDTH, has_unclosed_quote, leading_date_text

# Length of the prefix that normalisation never changes: five commas plus the retained date.
STABLE_WIDTH = PUBLISH_TIME + DATE_WIDTH


def normalized_line(line: Column) -> Column:
    """Truncate a line's publish time to ten code points, leaving headers unchanged.

    Truncation ignores quoting: a quoted timestamp loses its closing quote, which shifts every
    later field. This is intentional, because the published reports are defined on such lines.
    Use ``quote_safe_line`` to preserve field boundaries.
    """
    record = F.when(~line.startswith(HEADER_PREFIX), line)
    return F.coalesce(truncate_field(record, PUBLISH_TIME, DATE_WIDTH), line)


def quote_safe_line(line: Column) -> Column:
    """Replace a line's publish time with the unquoted date prefix of its value.

    A value with no date prefix or with an unclosed quote is left unchanged, so the operation
    preserves the field count and is idempotent.
    """
    return rewrite_field(
        line,
        PUBLISH_TIME,
        lambda field: F.when(
            ~has_unclosed_quote(field), leading_date_text(cleaned(field))
        ),
    )
