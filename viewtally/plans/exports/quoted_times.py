"""Normalize quoted publish times safely and measure the views lost to naive truncation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.normalizing import quote_safe_line
from viewtally.functions.totals import exact_sum
from viewtally.operators.records import normalized_values
from viewtally.sources.scratch import new_output_path
from viewtally.sources.tables import read_table
from viewtally.sources.text import write_lines


def normalize_dates_quote_safe(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export with date-only publish times, without corrupting quoted or padded lines.

    Returns the written lines with their keys. See ``quote_safe_line`` for the rule.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    normalized_lines = lines.withColumn("value", quote_safe_line(F.col("value")))
    write_lines(normalized_lines, output_dir or new_output_path(spark))
    return normalized_lines


def normalization_loss_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the channels that lose views when truncation drops a timestamp's closing quote.

    Every line, including headers, is parsed before and after normalization and counts as damaged
    if its views differ. Both totals cover all of a channel's lines.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    report_values = normalized_values(lines, "channel_title", "raw_views", "views")
    channel_stats = report_values.groupBy("channel_title").agg(
        F.count_if(F.col("raw_views") != F.col("views")).alias("damaged_lines"),
        exact_sum("raw_views").alias("views_before"),
        exact_sum("views").alias("views_after"),
    )
    return channel_stats.filter(F.col("damaged_lines") > 0)
