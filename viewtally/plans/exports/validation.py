"""Data quality checks for delivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import raw_fields, value_at
from viewtally.functions.values import (
    has_unclosed_quote,
    integer,
    leading_real_date,
    or_zero,
    trimmed,
)
from viewtally.sources.scratch import new_output_path
from viewtally.sources.tables import read_table, write_table


def with_verdicts(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each line's first failed check, or ``ok`` if all pass."""
    line, fields = F.col("value"), F.col("fields")
    verdict = (
        F.when(value_at(fields, layout.VIDEO_ID) == "video_id", "header")
        .when((F.size(fields) == 1) & (trimmed(line) == ""), "blank")
        .when(F.size(fields) <= layout.VIEWS, "short")
        # Only a line's last field can contain an unclosed quote.
        .when(has_unclosed_quote(F.element_at(fields, -1)), "open_quote")
        .when(value_at(fields, layout.CHANNEL_TITLE) == "", "no_channel")
        .when(
            leading_real_date(value_at(fields, layout.PUBLISH_TIME)).isNull(),
            "bad_date",
        )
        .when(integer(value_at(fields, layout.VIEWS)) >= 0, "ok")
        .otherwise("bad_views")
    )
    split_lines = lines.withColumn("fields", raw_fields(line))
    return split_lines.select(*lines.columns, verdict.alias("verdict"))


def quarantine(lines: DataFrame, output_dir: str, mode: str = "error") -> DataFrame:
    """Validate the lines, write them partitioned by status and return the written table.

    A single pass writes each line unchanged, with its keys and verdict, to ``status=ok``,
    ``status=quarantined`` or ``status=header``.
    """
    verdict = F.col("verdict")
    status = F.when(verdict.isin("ok", "header"), verdict).otherwise("quarantined")
    checked_lines = with_verdicts(lines).withColumn("status", status)
    return write_table(checked_lines, output_dir, "status", mode)


def count_verdicts(checked_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate line statistics by file and verdict; files with no lines get ``empty_file``."""
    counts = checked_lines.groupBy("file_id", "verdict").agg(
        F.count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.sum(F.length("value")).alias("char_count"),
    )
    return counts.join(files, "file_id", "full").select(
        "file_id",
        "file_name",
        F.coalesce("verdict", F.lit("empty_file")).alias("verdict"),
        or_zero(F.col("line_count")).alias("line_count"),
        "first_line_no",
        "last_line_no",
        or_zero(F.col("char_count")).alias("char_count"),
    )


def validate_export_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return the verdict counts for every delivered file."""
    lines = read_table(spark, tables_dir, "export_lines")
    checked_lines = quarantine(lines, output_dir or new_output_path(spark))
    counts = count_verdicts(
        checked_lines, read_table(spark, tables_dir, "export_files")
    )
    return counts.select("file_id", "verdict", "line_count", "first_line_no")
