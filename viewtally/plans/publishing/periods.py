"""Publishing activity aggregated by calendar period and by hour of the week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.periods import explode_periods
from viewtally.functions.totals import exact_sum, subtotal
from viewtally.functions.values import (
    parse_iso_timestamp,
    leading_real_date,
    non_empty,
    trimmed,
    utc_date,
    utc_hour,
)
from viewtally.operators.ranking import count_by_key
from viewtally.operators.readings import get_latest_per_video
from viewtally.operators.records import (
    filter_with_publish_date,
    read_report_values,
    select_with_pushdown_barrier,
)
from viewtally.sources.tables import read_table

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def publish_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up lines, views and exact video and channel counts by day, month, year and overall.

    A video's repeated lines are pre-aggregated before being exploded into the four levels.
    """
    keys = ("publish_date", "video_id", "channel_title")
    videos = (
        filter_with_publish_date(read_report_values(spark, tables_dir, *keys, "views"))
        .groupBy(*keys)
        .agg(F.count("*").alias("line_count"), subtotal("views").alias("views"))
    )
    exploded = videos.select(
        "*", explode_periods(F.col("publish_date"), "day", "month", "year", "all")
    )
    return exploded.groupBy("level", "period").agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct(non_empty(F.col("video_id"))).alias("video_count"),
        F.count_distinct("channel_title").alias("channel_count"),
        exact_sum("views").alias("total_views"),
    )


def publish_date_rolling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return gap-filled line counts per publish date, with rolling 7-day and running totals.

    The unpartitioned windows process one row per calendar day, regardless of input size.
    """
    values = filter_with_publish_date(
        read_report_values(spark, tables_dir, "publish_date")
    )
    counts = count_by_key(values, ["publish_date"], "lines")
    day = F.col("day")
    parsed = select_with_pushdown_barrier(
        counts, leading_real_date(F.col("publish_date")).alias("day"), "lines"
    )
    next_day = F.lead(day).over(Window.orderBy(day))
    date_ranges = parsed.filter(day.isNotNull()).withColumn(
        "until", F.date_sub(next_day, 1)
    )
    series = date_ranges.select(
        "lines",
        F.posexplode(F.sequence(day, F.coalesce("until", day))).alias(
            "offset", "publish_date"
        ),
    ).select(
        "publish_date",
        F.when(F.col("offset") == 0, F.col("lines")).otherwise(0).alias("line_count"),
    )
    date_window = Window.orderBy("publish_date")
    week_window = date_window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    return series.withColumns(
        {
            "week_count": F.sum("line_count").over(week_window),
            "running_count": F.sum("line_count").over(date_window),
        }
    )


def publish_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count videos and average their views for each of the 168 UTC hours of the week.

    Weekdays start at 1 (Monday). Videos without a complete publish timestamp are excluded.
    """
    readings = read_table(spark, tables_dir, "video_snapshots")
    videos = select_with_pushdown_barrier(
        get_latest_per_video(readings, "publish_time", "views"),
        parse_iso_timestamp(trimmed(F.col("publish_time"))).alias("published"),
        "views",
    )
    published = F.col("published")
    video_slots = videos.filter(published.isNotNull()).select(
        (F.weekday(utc_date(published)) + 1).alias("weekday"),
        utc_hour(published).alias("publish_hour"),
        "views",
    )
    # Add a row with null views for each hour of the week so hours with no videos still appear.
    all_slots = spark.range(_DAYS_PER_WEEK * _HOURS_PER_DAY, numPartitions=1).select(
        (F.col("id") / _HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (F.col("id") % _HOURS_PER_DAY).cast("int").alias("publish_hour"),
    )
    return (
        video_slots.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("weekday", "publish_hour")
        .agg(F.count("views").alias("video_count"), F.avg("views").alias("mean_views"))
    )
