"""Run all export cleanup steps and measure their effect on the channel report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.fields import field_value
from viewtally.functions.layout import VIDEO_ID
from viewtally.functions.normalizing import quote_safe_line
from viewtally.operators.deliveries import get_latest_deliveries, exclude_files
from viewtally.operators.ranking import REPORT_SIZE
from viewtally.operators.records import line_values, read_report_values
from viewtally.plans.exports.deliveries import find_duplicate_files
from viewtally.plans.exports.rejoin import rejoin_records
from viewtally.plans.exports.repair import repair_lines
from viewtally.plans.reports.top_ten import sum_views_by_channel, rank_channels
from viewtally.sources.scratch import new_output_path, scratch_scope
from viewtally.sources.tables import LINE_ORDER, read_table, write_table

# No description spans this many lines. A longer record means all or part of a file is not export data.
MAX_RECORD_LINES = 1000


def clean_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return one line per record, with fields aligned and the publish time truncated to a date.

    Superseded deliveries are dropped before duplicate files, so a copy is kept if its original was
    superseded. Multiline records are then rejoined and repaired, and headers are dropped. Records
    over ``MAX_RECORD_LINES`` are returned as separate, unchanged lines flagged as ``quarantined``.
    """
    latest_files = get_latest_deliveries(files, "latest").select("latest.file_id")
    lines = exclude_files(lines, files.join(latest_files, "file_id", "left_anti"))
    lines = exclude_files(lines, find_duplicate_files(lines))
    records = rejoin_records(lines, MAX_RECORD_LINES).withColumn(
        "value", F.col("record")
    )
    is_quarantined = F.col("line_count") > MAX_RECORD_LINES
    is_header = field_value(F.col("value"), VIDEO_ID) == "video_id"
    records = repair_lines(records.filter(is_quarantined | ~is_header))
    value = F.when(is_quarantined, F.col("record")).otherwise(
        quote_safe_line(F.col("value"))
    )
    return records.select(
        *LINE_ORDER, value.alias("value"), is_quarantined.alias("quarantined")
    )


def top_channels_after_cleanup(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Write a cleaned export and rank its channels to show how data errors affect the report.

    ``reported_views`` is the channel's total in the standard report, or null if it is absent there.
    """
    output_dir = output_dir or new_output_path(spark)
    lines = read_table(spark, tables_dir, "export_lines")
    files = read_table(spark, tables_dir, "export_files")
    with scratch_scope(spark):
        records = write_table(clean_records(lines, files), output_dir)
    valid_records = records.filter(~F.col("quarantined"))
    top_channels = rank_channels(
        line_values(valid_records, "channel_title", "views"), k
    )
    reported_totals = sum_views_by_channel(
        read_report_values(spark, tables_dir, "channel_title", "views")
    )
    reported_totals = reported_totals.withColumnRenamed("total_views", "reported_views")
    return top_channels.join(reported_totals, "channel_title", "left").select(
        "rank", "channel_title", "total_views", "reported_views"
    )
