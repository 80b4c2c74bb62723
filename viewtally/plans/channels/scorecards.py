"""Summary metrics with one row per channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.totals import exact_sum, safe_divide
from viewtally.functions.values import leading_real_date
from viewtally.operators.readings import get_channel_videos
from viewtally.operators.records import filter_with_publish_date, read_report_values
from viewtally.operators.scans import group_size, running_count, scan_groups
from viewtally.sources.tables import read_table

# Maps each rate to its numerator column; the denominator is views.
_RATES = {
    "like_rate": "likes",
    "dislike_rate": "dislikes",
    "comment_rate": "comment_count",
}


def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each channel's video count, total and median views, and engagement rates.

    Uses each video's latest reading. The median is exact and uses row numbers to avoid collecting
    a channel's videos. Each rate excludes videos whose count is hidden (null or negative).
    """
    videos = get_channel_videos(
        read_table(spark, tables_dir, "video_snapshots"), *_RATES.values()
    )
    videos = scan_groups(
        videos,
        ["channel_title"],
        ["views", "video_id"],
        place=running_count(),
        size=group_size(),
    )
    is_median_row = (2 * F.col("place")).between(F.col("size"), F.col("size") + 2)
    return videos.groupBy("channel_title").agg(
        F.count("*").alias("video_count"),
        exact_sum("views").alias("total_views"),
        F.avg(F.when(is_median_row, F.col("views"))).alias("median_views"),
        *(
            _rate_per_view(F.col(count_col)).alias(rate_col)
            for rate_col, count_col in _RATES.items()
        ),
    )


def channel_publish_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each channel's publishing cadence from the gaps between its publish dates.

    Dates are deduplicated first, so each channel's window has at most one row per calendar day.
    """
    records = read_report_values(spark, tables_dir, "channel_title", "publish_date")
    records = filter_with_publish_date(
        records.withColumn("publish_date", leading_real_date(F.col("publish_date")))
    )
    previous_date = F.lag("publish_date").over(
        Window.partitionBy("channel_title").orderBy("publish_date")
    )
    publish_days = records.distinct().withColumn(
        "gap", F.datediff("publish_date", previous_date)
    )
    return publish_days.groupBy("channel_title").agg(
        F.count("*").alias("publish_days"),
        F.min("publish_date").alias("first_date"),
        F.max("publish_date").alias("last_date"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
    )


def _rate_per_view(count: Column) -> Column:
    is_valid = count >= 0
    return safe_divide(
        exact_sum(F.when(is_valid, count)), exact_sum(F.when(is_valid, F.col("views")))
    )
