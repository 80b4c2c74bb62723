"""Store the normalized export partitioned by publish month."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.totals import exact_sum
from viewtally.functions.values import month_text
from viewtally.operators.headers import get_normalized_header
from viewtally.operators.records import normalize_lines, parse_report_values
from viewtally.sources.filesystem import glob_paths
from viewtally.sources.scratch import new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table, write_table

STORE_FOLDER = "lines_by_month"
UNDATED = "undated"


def with_publish_month(lines: DataFrame, header: str | None) -> DataFrame:
    """Return the normalized non-header lines with ``views`` and ``publish_month`` columns."""
    report_values = parse_report_values(
        lines, header, *LINE_ORDER, "value", "views", "publish_date"
    )
    month = F.coalesce(month_text(F.col("publish_date")), F.lit(UNDATED))
    return (
        normalize_lines(report_values)
        .withColumn("publish_month", month)
        .drop("publish_date")
    )


def write_all_months(lines: DataFrame, store_dir: str) -> None:
    """Overwrite the entire store so that no stale partitions remain from earlier loads.

    The rebalance hint produces evenly sized files for each month and splits a large month across
    multiple tasks.
    """
    write_table(
        lines.hint("rebalance", "publish_month"),
        store_dir,
        "publish_month",
        "overwrite",
    )


def write_one_month(lines: DataFrame, store_dir: str, month: str) -> None:
    """Overwrite one month's partition with the matching lines, even if there are none."""
    if not re.fullmatch(rf"[0-9]{{4}}-[0-9]{{2}}|{UNDATED}", month):
        raise ValueError(f"expected yyyy-mm or {UNDATED}, not {month!r}")
    month_lines = lines.filter(F.col("publish_month") == month).drop("publish_month")
    write_table(
        month_lines.hint("rebalance"),
        f"{store_dir}/publish_month={month}",
        mode="overwrite",
    )


def list_stored_months(spark: SparkSession, store_dir: str) -> list[str]:
    """List the store's month partitions in ascending order, with ``undated`` last."""
    return [
        path.rpartition("=")[2]
        for path in glob_paths(spark, store_dir, "publish_month=*")
    ]


def store_lines_by_publish_month(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Partition the export by publish month so that a single month can be read or reprocessed.

    Writes to ``lines_by_month``. If ``month`` is given, only that partition is reloaded. A full
    load ends by backfilling its last partition, so backfill bugs surface before a real backfill
    is needed. Returns the line count and total views per month, read back from the store.
    """
    store_dir = f"{output_dir or new_output_path(spark)}/{STORE_FOLDER}"
    lines = read_table(spark, tables_dir, "export_lines")
    lines = with_publish_month(lines, get_normalized_header(lines))
    if month is None:
        write_all_months(lines, store_dir)
        month = max(list_stored_months(spark, store_dir), default=UNDATED)
    write_one_month(lines, store_dir, month)
    stored_lines = spark.read.schema(lines.schema).parquet(store_dir)
    return stored_lines.groupBy("publish_month").agg(
        F.count("*").alias("line_count"), exact_sum("views").alias("total_views")
    )
