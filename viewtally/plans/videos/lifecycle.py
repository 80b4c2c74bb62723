"""Lifecycle metrics for videos on the trending lists.

Readings are aggregated to one row per day before any window function, so window size is bounded
by the number of days, regardless of how many readings a video has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.values import leading_real_date, trimmed
from viewtally.operators.ranking import count_by_key
from viewtally.operators.readings import (
    capture_order,
    aggregate_daily_views,
    list_day,
    filter_listings,
    with_category_name,
)
from viewtally.operators.records import select_with_pushdown_barrier
from viewtally.operators.skew import lookup_join
from viewtally.sources.tables import read_table


def daily_view_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert cumulative view counts into views gained since each video's previous list day."""
    video_window = Window.partitionBy("video_id").orderBy("list_day")
    return aggregate_daily_views(
        read_table(spark, tables_dir, "video_snapshots")
    ).withColumns(
        {
            "days_elapsed": F.datediff(
                "list_day", F.lag("list_day").over(video_window)
            ),
            "gain": F.col("views") - F.lag("views").over(video_window),
        }
    )


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every streak of consecutive days that a video stayed on a market's list."""
    daily_listings = (
        filter_listings(read_table(spark, tables_dir, "video_snapshots"))
        .groupBy("video_id", "market", list_day())
        .agg(F.max(F.when(F.col("views") >= 0, F.col("views"))).alias("views"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("video_id", "market").orderBy("list_day")
    )
    return (
        daily_listings.withColumn("streak", F.date_sub("list_day", row_number))
        .groupBy("video_id", "market", "streak")
        .agg(
            F.min("list_day").alias("first_day"),
            F.max("list_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )


def listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate per category the probability that a video stays listed beyond each number of days.

    Each observation is a video's first streak of consecutive days in a market, assigned to the
    category of its first reading. A streak that reaches the market's last list day may still be
    ongoing, so it is right-censored. ``survival`` is the Kaplan-Meier estimate.
    """
    readings = filter_listings(read_table(spark, tables_dir, "video_snapshots"))
    daily_listings = readings.groupBy("video_id", "market", list_day()).agg(
        F.min_by("category_id", capture_order()).alias("category_id")
    )
    listing_window = Window.partitionBy("video_id", "market").orderBy("list_day")
    day_offset = F.datediff("list_day", F.min("list_day").over(listing_window))
    first_streaks = (
        daily_listings.withColumn(
            "unbroken", day_offset + 1 == F.row_number().over(listing_window)
        )
        .filter("unbroken")
        .groupBy("video_id", "market")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.max("list_day").alias("last_day"),
            F.min_by("category_id", "list_day").alias("category_id"),
        )
    )
    market_last_days = readings.groupBy("market").agg(
        F.max(list_day()).alias("horizon")
    )
    first_streaks = lookup_join(first_streaks, market_last_days, ["market"], "video_id")
    categories = read_table(spark, tables_dir, "video_categories")
    is_censored = F.col("last_day") == F.col("horizon")
    duration_counts = (
        with_category_name(first_streaks, categories, "video_id")
        .groupBy("category_name", "day_count")
        .agg(
            F.count_if(~is_censored).alias("ended"),
            F.count_if(is_censored).alias("censored"),
        )
    )
    category_window = Window.partitionBy("category_name")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        category_window.orderBy(F.desc("day_count"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        category_window.orderBy("day_count")
    )
    return duration_counts.select(
        "category_name", "day_count", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn("survival", survival)


def days_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each market's distribution of days from publication to first listing.

    Only readings with a valid publish date are included. A listing before publication produces a
    negative lag, which is kept.
    """
    publish_date = leading_real_date(trimmed(F.col("publish_time")))
    readings = select_with_pushdown_barrier(
        filter_listings(read_table(spark, tables_dir, "video_snapshots")),
        "video_id",
        "market",
        capture_order().alias("order"),
        F.datediff(list_day(), publish_date).alias("lag_days"),
    )
    first_listings = (
        readings.filter(F.col("lag_days").isNotNull())
        .groupBy("video_id", "market")
        .agg(F.min_by("lag_days", "order").alias("lag_days"))
    )
    market_window = Window.partitionBy("market")
    cumulative_count = F.sum("video_count").over(market_window.orderBy("lag_days"))
    lag_counts = count_by_key(first_listings, ["market", "lag_days"], "video_count")
    return lag_counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("video_count").over(market_window)
    )
