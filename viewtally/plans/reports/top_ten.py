"""Top-ten reports: channels by total views and publish dates by line count.

Each report takes one scan and one shuffle of partial aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.headers import drop_header, find_first_line, matches_line_key
from viewtally.operators.ranking import (
    REPORT_SIZE,
    count_by_key,
    sum_by_key,
    top_k,
    top_k_per_group,
)
from viewtally.operators.records import (
    filter_with_publish_date,
    line_values,
    normalize_lines,
    select_with_pushdown_barrier,
)
from viewtally.plans.reports.formats import CHANNELS, DATES, Report
from viewtally.sources.scratch import new_output_path, scratch_scope
from viewtally.sources.tables import read_table
from viewtally.sources.text import read_first_line, read_lines, write_lines


def sum_views_by_channel(values: DataFrame) -> DataFrame:
    """Return ``total_views`` per ``channel_title``, without deduplicating videos."""
    return sum_by_key(values, [CHANNELS.key], "views", CHANNELS.total)


def count_lines_by_date(values: DataFrame) -> DataFrame:
    """Return ``video_count`` per ``publish_date``, counting lines rather than distinct videos."""
    return count_by_key(filter_with_publish_date(values), [DATES.key], DATES.total)


def rank_channels(values: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` channels by total views."""
    return top_k(sum_views_by_channel(values), CHANNELS.total, CHANNELS.key, k)


def rank_dates(values: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` publish dates by line count."""
    return top_k(count_lines_by_date(values), DATES.total, DATES.key, k)


def build_report_entries(
    values: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each line into a ``report``, ``report_key`` and ``amount`` row per report."""

    def build_entry(report: Report, amount: Column) -> Column:
        return F.struct(
            F.lit(report.name).alias("report"),
            F.col(report.key).alias("report_key"),
            amount.cast("bigint").alias("amount"),
        )

    entries = F.array(
        build_entry(CHANNELS, F.col("views")), build_entry(DATES, F.lit(1))
    )
    return values.select(*group_cols, F.inline(entries)).filter(
        F.col("report_key").isNotNull()
    )


def rank_channels_and_dates(
    values: DataFrame, group_cols: Sequence[str] = (), k: int = REPORT_SIZE
) -> DataFrame:
    """Compute both rankings per group in one pass.

    Returns the grouping columns plus ``report``, ``rank``, ``report_key`` and ``total``.
    """
    entries = build_report_entries(values, group_cols)
    totals = sum_by_key(
        entries, [*group_cols, "report", "report_key"], "amount", "total"
    )
    ranked = top_k_per_group(totals, [*group_cols, "report"], "total", "report_key", k)
    return ranked.select(*group_cols, "report", "rank", "report_key", "total")


def read_export_values(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read report values from a normalised text export, treating its first line as the header."""
    lines = select_with_pushdown_barrier(read_lines(spark, path), "value")
    return line_values(drop_header(lines, read_first_line(spark, path)), *columns)


def write_channel_report(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Write the top ten channels of a normalised text export. Fails if the output exists."""
    values = read_export_values(spark, input_path, "channel_title", "views")
    CHANNELS.write(rank_channels(values), output_path)


def write_date_report(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the top ten publish dates of a normalised text export. Fails if the output exists."""
    DATES.write(
        rank_dates(read_export_values(spark, input_path, "publish_date")), output_path
    )


def write_header_first(lines: DataFrame, path: str) -> None:
    """Write table lines as text, with the header first and the remaining lines in any order.

    The reports need no other ordering, and this avoids the shuffle that a full sort requires.
    """
    first_line = find_first_line(lines)
    if first_line is not None:
        header = lines.sparkSession.range(1, numPartitions=1).select(
            F.lit(first_line.value)
        )
        lines = header.toDF("value").union(
            lines.filter(~matches_line_key(first_line)).select("value")
        )
    write_lines(lines, path)


def top_channels_by_views(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten channels by views summed over their export lines.

    Normalises ``export_lines`` into text, runs ``write_channel_report`` on it and returns the
    report as read back.
    """
    output_dir = output_dir or new_output_path(spark)
    with scratch_scope(spark) as scratch_dir:
        write_channel_report(
            spark, _write_normalized_text(spark, tables_dir, scratch_dir), output_dir
        )
    return CHANNELS.read(spark, output_dir)


def top_publish_dates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten publish dates by export line count.

    Normalises ``export_lines`` into text, runs ``write_date_report`` on it and returns the
    report as read back.
    """
    output_dir = output_dir or new_output_path(spark)
    with scratch_scope(spark) as scratch_dir:
        write_date_report(
            spark, _write_normalized_text(spark, tables_dir, scratch_dir), output_dir
        )
    return DATES.read(spark, output_dir)


def _write_normalized_text(
    spark: SparkSession, tables_dir: str, scratch_dir: str
) -> str:
    path = f"{scratch_dir}/normalized"
    write_header_first(
        normalize_lines(read_table(spark, tables_dir, "export_lines")), path
    )
    return path
