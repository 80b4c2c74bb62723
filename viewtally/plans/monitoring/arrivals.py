"""Gap detection for delivered lists and latency profiling for the live feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.fields import field_value
from viewtally.functions.layout import TRENDING_DATE, UNKNOWN
from viewtally.functions.values import list_date, or_unknown
from viewtally.operators.readings import deduplicate_readings
from viewtally.operators.records import select_with_pushdown_barrier
from viewtally.sources.tables import read_table

_MICROSECONDS_PER_HOUR = 3600 * 10**6


def missing_list_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date ranges for which a market delivered no list, for backfill requests.

    Only days between a market's first and last list are checked. Files without a market are grouped
    under ``UNKNOWN``, where ``can_be_asked`` is false as there is no source to backfill from. Lines
    are deduplicated by file and day before the join, and by market and day before the window.
    """
    day = list_date(field_value(F.col("value"), TRENDING_DATE)).alias("day")
    file_days = select_with_pushdown_barrier(
        read_table(spark, tables_dir, "export_lines"), "file_id", day
    )
    market_days = (
        file_days.dropna()
        .distinct()
        .join(read_table(spark, tables_dir, "export_files"), "file_id", "left")
        .select(or_unknown(F.col("market")).alias("market"), "day")
        .distinct()
    )
    next_day = F.lead("day").over(Window.partitionBy("market").orderBy("day"))
    gaps = market_days.select(
        "market",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub(next_day, 1).alias("last_day"),
        (F.datediff(next_day, "day") - 1).alias("day_count"),
        (F.col("market") != UNKNOWN).alias("can_be_asked"),
    )
    return gaps.filter(F.col("day_count") > 0)


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of arrival delays per market, for tuning the allowed lateness.

    ``delay_hours`` is rounded up, with a minimum of 0. ``cumulative_share`` is therefore the share
    of the market's readings that a stream with that allowed lateness would include.
    """
    readings = read_table(spark, tables_dir, "video_snapshots")
    delay = (
        F.unix_micros("received_at") - F.unix_micros("captured_at")
    ) / _MICROSECONDS_PER_HOUR
    delays = readings.withColumn("delay_hours", F.greatest(F.ceil(delay), F.lit(0)))
    counts = (
        deduplicate_readings(delays, "market", "delay_hours")
        .groupBy(or_unknown(F.col("market")).alias("market"), "delay_hours")
        .agg(F.count("*").alias("reading_count"))
    )
    market_window = Window.partitionBy("market")
    running_total = F.sum("reading_count").over(market_window.orderBy("delay_hours"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("reading_count").over(market_window)
    )
