"""Parse export lines into the columns used by reports.

``video_id``
    Field 0.
``channel_title``
    Field 3, even if empty; ``UNKNOWN`` if the line is too short.
``publish_date``
    Field 5 if it matches dddd-dd-dd exactly, even if not a valid date; otherwise null.
``stated_views``
    Field 7 if it is an integer; otherwise null.
``views``
    ``stated_views``, with null replaced by 0.
``raw_views``
    ``views`` of the line before it is normalised.
``field_count``
    The number of fields.

Parsing dominates the cost of the reports. Nine lines in ten are *plain*: their date and views
have no quotes or padding, so they need no cleaning and normalising cannot shift them. These take
a fast path with a single regex match. Other lines fall back to the general parser, which
produces the same values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.fields import (
    cleaned,
    field_count,
    field_value,
    raw_field,
    skip_fields_pattern,
)
from viewtally.functions.layout import (
    CHANNEL_TITLE,
    HEADER_PREFIX,
    PUBLISH_TIME,
    VIDEO_ID,
    VIEWS,
)
from viewtally.functions.normalizing import normalized_line
from viewtally.functions.values import (
    DATE_PATTERN,
    date_shaped,
    integer,
    regexp_extract_or_null,
    or_unknown,
    or_zero,
)
from viewtally.operators.headers import drop_normalized_header, get_normalized_header
from viewtally.sources.tables import read_table

# ``normalized_line`` or ``quote_safe_line``; both give the same result on plain lines.
Normalizer = Callable[[Column], Column]


def as_measure(value: Column) -> Column:
    """Parse a value as an integer ranking metric, defaulting to 0 if it is not an integer."""
    return or_zero(integer(value))


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expressions so they are evaluated once per row, regardless of downstream filters.

    Predicate pushdown copies projected expressions into the filter, which would parse each
    line again. Spark cannot push a filter below this single-row generator.
    """
    return df.select(*columns).select(F.inline(F.array(F.struct("*"))))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Truncate each line's publish time to a date, keeping other columns. Supports streaming."""
    return lines.withColumn("value", normalized_line(F.col("value")))


def line_values(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse the given report columns without normalising. Other requested columns pass through."""
    return _extract_values(lines, columns, None)


def normalized_values(
    lines: DataFrame, *columns: str, normalize: Normalizer = normalized_line
) -> DataFrame:
    """Return ``line_values`` of the normalised lines. Plain lines bypass the normaliser."""
    return _extract_values(lines, columns, normalize)


def parse_report_values(
    lines: DataFrame, header: str | None, *columns: str
) -> DataFrame:
    """Drop the header and parse normalised report columns from raw lines."""
    return normalized_values(drop_normalized_header(lines, header), *columns)


def read_report_values(
    spark: SparkSession, tables_dir: str, *columns: str
) -> DataFrame:
    """Read the ``export_lines`` table and apply ``parse_report_values``."""
    lines = read_table(spark, tables_dir, "export_lines")
    return parse_report_values(lines, get_normalized_header(lines), *columns)


def filter_with_publish_date(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null publish date, which excludes short lines and malformed dates."""
    return df.filter(F.col("publish_date").isNotNull())


def _extract_values(
    lines: DataFrame, columns: Sequence[str], normalize: Normalizer | None
) -> DataFrame:
    line = F.col("value")
    plain_span = F.col("_plain")
    fallback_line = F.col("_other")
    start_field = CHANNEL_TITLE if "channel_title" in columns else PUBLISH_TIME
    include_views = not {"views", "stated_views", "raw_views"}.isdisjoint(columns)
    pattern = _plain_span_pattern(
        start_field, include_views, time_follows=normalize is not None
    )
    lines = lines.withColumn("_plain", regexp_extract_or_null(line, pattern, 1))
    lines = lines.withColumn("_other", F.when(plain_span.isNull(), line))
    if normalize:
        lines = lines.withColumn("_other", normalize(fallback_line))

    def parse_channel_title() -> Column:
        return or_unknown(
            cleaned(
                F.coalesce(
                    raw_field(plain_span, 0), raw_field(fallback_line, CHANNEL_TITLE)
                )
            )
        )

    def parse_publish_date() -> Column:
        date = F.regexp_extract(
            plain_span,
            rf"\A{skip_fields_pattern(PUBLISH_TIME - start_field)}({DATE_PATTERN})",
            1,
        )
        return F.coalesce(date, date_shaped(field_value(fallback_line, PUBLISH_TIME)))

    def parse_views(source_line: Column) -> Column:
        digits = F.substring_index(plain_span, ",", -1)
        return F.coalesce(
            digits.cast("bigint"), integer(field_value(source_line, VIEWS))
        )

    parsers = {
        "video_id": lambda: field_value(line, VIDEO_ID),
        "channel_title": parse_channel_title,
        "publish_date": parse_publish_date,
        "stated_views": lambda: parse_views(fallback_line),
        "views": lambda: or_zero(parse_views(fallback_line)),
        "raw_views": lambda: or_zero(parse_views(line)),
        "field_count": lambda: field_count(F.coalesce(fallback_line, line)),
    }
    return select_with_pushdown_barrier(
        lines,
        *(parsers[name]().alias(name) if name in parsers else name for name in columns),
    )


def _plain_span_pattern(
    start_field: int, include_views: bool, time_follows: bool
) -> str:
    """Build a regex capturing a plain line from ``start_field`` through its date or views."""
    span = skip_fields_pattern(PUBLISH_TIME - start_field) + DATE_PATTERN
    if time_follows:
        span += r'[^,"]*'
    if include_views:
        span += rf",{skip_fields_pattern(VIEWS - PUBLISH_TIME - 1)}[0-9]{{1,18}}"
    return rf"\A(?!{HEADER_PREFIX}){skip_fields_pattern(start_field)}({span})(?:,|\z)"
