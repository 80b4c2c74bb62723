"""Inspect and profile the lines, fields and report values of delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import select_fields, cleaned, raw_fields
from viewtally.functions.values import integer, remove_quotes
from viewtally.operators.records import read_report_values
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table
from viewtally.sources.text import write_lines
from viewtally.sources.uploads import extract_upload_lines

REPORT_POSITIONS = (
    layout.VIDEO_ID,
    layout.CHANNEL_TITLE,
    layout.PUBLISH_TIME,
    layout.VIEWS,
)


def explode_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per field: ``passthrough_cols``, zero-based ``position`` and ``raw_field``."""
    fields = F.posexplode(raw_fields(F.col("value")))
    return lines.select(*passthrough_cols, fields.alias("position", "raw_field"))


def read_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode plain or gzip uploads into numbered lines for downstream jobs."""
    return extract_upload_lines(read_table(spark, tables_dir, "raw_uploads"))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every field of every line in both raw and unquoted form."""
    fields = explode_fields(read_table(spark, tables_dir, "export_lines"), *LINE_ORDER)
    return fields.withColumn("bare_field", remove_quotes(F.col("raw_field")))


def select_export_fields(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    positions: Sequence[int] = REPORT_POSITIONS,
) -> DataFrame:
    """Write an export with only the fields at ``positions``; return its lines with their keys."""
    lines = read_table(spark, tables_dir, "export_lines")
    projected_lines = materialize(
        lines.withColumn("value", select_fields(F.col("value"), positions))
    )
    write_lines(projected_lines, output_dir or new_output_path(spark))
    return projected_lines


def extract_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each line's channel, views and date, to trace report totals to their source."""
    columns = ("field_count", "channel_title", "views", "publish_date")
    return read_report_values(spark, tables_dir, *LINE_ORDER, *columns)


def profile_export_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the values at each field position to reveal shifted or oversized fields.

    Values are pre-aggregated, so each distinct value is evaluated only once per position.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    fields = explode_fields(
        lines.filter(~F.col("value").startswith(layout.HEADER_PREFIX))
    )
    value_counts = fields.groupBy(
        "position", cleaned(F.col("raw_field")).alias("value")
    ).count()
    value, count = F.col("value"), F.col("count")
    return value_counts.groupBy("position").agg(
        F.sum(count).alias("line_count"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
        F.sum(F.when(integer(value).isNotNull(), count).otherwise(0)).alias(
            "integer_count"
        ),
        F.count("*").alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )
