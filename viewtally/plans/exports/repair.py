"""Repair lines whose fields are misaligned by incorrectly quoted free text.

Title, channel and tags are the only free-text fields before the counts. The surrounding fields
can be matched by pattern without relying on quotes: the trending date, the category with the
publish time, and the counts with the three flags. The text between these anchors is extracted
and re-quoted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import FIELD_PATTERN, skip_fields_pattern
from viewtally.functions.normalizing import quote_safe_line
from viewtally.functions.values import (
    TRENDING_DATE_PATTERN,
    has_unclosed_quote,
    regexp_extract_or_null,
)
from viewtally.operators.records import normalized_values, select_with_pushdown_barrier
from viewtally.sources.tables import read_table

_BALANCED_FIELD = r'(?>[^,"]*(?:"[^"]*"[^,"]*)*+)'
_QUOTED_TEXT = r'"(?:[^"\\]++|\\.|"")*+"'
_FLAGS = r'(?i:(?:,"?(?:true|false)"?){3})(?:,|\z)'
_FIRST_FLAG_INDEX = layout.FIELD_NAMES.index("comments_disabled")

_ALIGNED_LINE = (
    rf"\A{skip_fields_pattern(_FIRST_FLAG_INDEX - 1)}{FIELD_PATTERN}{_FLAGS}"
)
_LINE_PREFIX = rf'\A[^,]*+,"?{TRENDING_DATE_PATTERN}"?,'
_CATEGORY = r',(?:[0-9]*+|"[0-9]*+"),'
# Title and channel end at a category followed by a date or, as a fallback, by a time and tags.
_TITLE_AND_CHANNEL = (
    rf"(?s)\A(?:.*?(?={_CATEGORY}[^,0-9]{{0,4}}[0-9]{{4}}-[0-9])"
    rf'|.*?(?={_CATEGORY}[^,]*+,["\[]))'
)
# End-of-title patterns, most reliable first. A comma followed by a space is likely free text.
_TITLE = (
    rf"(?s)\A(?:{_BALANCED_FIELD}(?=,{_BALANCED_FIELD}\z)"
    rf"|{_QUOTED_TEXT}(?=,)"
    rf"|.*?(?=,{_QUOTED_TEXT}\z)"
    r"|.*(?=,(?! ))"
    r"|.*(?=,))"
)
_TAGS = rf"(?s)\A,(.*?),{_BALANCED_FIELD}(?:,[^,]*+){{4}}{_FLAGS}"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Realign shifted fields in ``value`` and record the error type in ``damage``.

    ``damage`` is ``backslash_quote``, ``lost_quote`` or ``bare_comma``. It is null for lines left
    unchanged: valid lines, headers, fragments and lines without the anchor fields.
    """
    line = F.col("value")
    parsed_lines = lines.withColumn("rest", F.when(~line.rlike(_ALIGNED_LINE), line))
    for name, pattern in (
        ("lead", _LINE_PREFIX),
        ("names", _TITLE_AND_CHANNEL),
        ("category", rf"\A{_CATEGORY}"),
        ("time", r"\A[^,]*+"),
    ):
        parsed_lines = parsed_lines.withColumn(
            name, regexp_extract_or_null(F.col("rest"), pattern)
        )
        parsed_lines = parsed_lines.withColumn(
            "rest", _drop_prefix(F.col("rest"), F.length(name))
        )
    parsed_lines = select_with_pushdown_barrier(
        parsed_lines,
        "*",
        regexp_extract_or_null(F.col("names"), _TITLE).alias("title"),
        regexp_extract_or_null(F.col("rest"), _TAGS, 1).alias("tags"),
    )

    title, time, tags, rest = map(F.col, ("title", "time", "tags", "rest"))
    channel = _drop_prefix(F.col("names"), F.length(title) + 1)
    comma = F.lit(",")
    suffix = F.coalesce(
        F.concat(comma, _repair_field(tags), _drop_prefix(rest, F.length(tags) + 1)),
        rest,
    )
    rebuilt_line = F.concat(
        "lead",
        _repair_field(title),
        comma,
        _repair_field(channel),
        "category",
        _repair_field(time),
        suffix,
    )
    damage_type = F.when(
        title.isNotNull(),
        F.coalesce(*map(_classify_damage, (title, channel, time, tags))),
    )
    repaired_line = F.when(F.col("damage").isNotNull(), rebuilt_line).otherwise(line)
    parsed_lines = parsed_lines.withColumn("damage", damage_type).withColumn(
        "value", repaired_line
    )
    return select_with_pushdown_barrier(parsed_lines, *lines.columns, "damage")


def repair_damaged_quoting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair incorrectly quoted lines, then parse each line's channel, date and views.

    Returns all lines, so the result can replace the export; see ``repair_lines``. Missing or
    malformed dates and counts are null.
    """
    repaired_lines = repair_lines(read_table(spark, tables_dir, "export_lines"))
    columns = (*repaired_lines.columns, "channel_title", "publish_date", "stated_views")
    report_values = normalized_values(
        repaired_lines, *columns, normalize=quote_safe_line
    )
    return report_values.withColumnRenamed("stated_views", "views")


def _drop_prefix(text: Column, length: Column) -> Column:
    return F.substr(text, length + 1)


def _match_single_field(text: Column) -> Column:
    return regexp_extract_or_null(text, rf"\A{_BALANCED_FIELD}\z")


def _repair_field(text: Column) -> Column:
    """Apply the smallest quoting fix that makes the text parse as a single field."""
    quote, escaped_quote = F.lit('"'), F.lit('""')
    csv_escaped = F.replace(text, F.lit('\\"'), escaped_quote)
    return F.coalesce(
        _match_single_field(text),
        _match_single_field(csv_escaped),
        _match_single_field(F.concat(csv_escaped, quote)),
        F.concat(quote, F.replace(text, quote, escaped_quote), quote),
    )


def _classify_damage(text: Column) -> Column:
    return (
        F.when(text.isNull() | _match_single_field(text).isNotNull(), None)
        .when(text.contains('\\"'), "backslash_quote")
        .when(has_unclosed_quote(text), "lost_quote")
        .otherwise("bare_comma")
    )
