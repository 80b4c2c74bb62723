"""Channel rankings from the live feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.totals import (
    exact_sum,
    to_bigint,
    safe_divide,
    to_wide_decimal,
)
from viewtally.functions.values import or_unknown
from viewtally.operators.ranking import (
    REPORT_SIZE,
    rank_all,
    sum_by_key,
    top_k,
    top_k_per_group,
)
from viewtally.operators.readings import (
    channel_name,
    get_channel_videos,
    filter_valid_views,
    latest_reading_agg,
    list_day,
    deduplicate_readings,
    with_category_name,
)
from viewtally.operators.scans import (
    group_size,
    group_sum,
    running_count,
    running_sum,
    scan_groups,
)
from viewtally.plans.models.suspect_counts import flag_suspect_readings
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table


def top_channels_by_latest_views(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank channels by the sum of each video's latest view count.

    View counts are cumulative, so summing all readings overcounts videos that stay listed;
    ``summed_views`` reports that inflated total for comparison.
    """
    readings = filter_valid_views(read_table(spark, tables_dir, "video_snapshots"))
    videos = (
        deduplicate_readings(
            readings, "captured_at", "video_id", "channel_title", "views"
        )
        .groupBy("video_id")
        .agg(
            latest_reading_agg("channel_title", "views"),
            exact_sum("views").alias("summed_views"),
        )
        .select("latest.*", "summed_views")
    )
    channels = videos.groupBy(channel_name()).agg(
        F.count("*").alias("video_count"),
        exact_sum("views").alias("latest_views"),
        exact_sum("summed_views").alias("summed_views"),
    )
    return top_k(channels, "latest_views", "channel_title", k)


def top_channels_per_category(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Return each category's top channels and their share of its views.

    Categories with the same name are merged; videos without a category name fall under ``UNKNOWN``.
    """
    videos = get_channel_videos(
        read_table(spark, tables_dir, "video_snapshots"), "category_id"
    )
    totals = materialize(
        sum_by_key(videos, ["category_id", "channel_title"], "views", "views")
    )
    categories = read_table(spark, tables_dir, "video_categories")
    enriched = with_category_name(totals, categories, "channel_title")
    channels = sum_by_key(
        enriched, ["category_name", "channel_title"], "views", "total_views"
    )
    top_channels = top_k_per_group(
        channels, ["category_name"], "total_views", "channel_title", k
    )
    category_totals = sum_by_key(enriched, ["category_name"], "views", "category_views")
    return top_channels.join(category_totals, "category_name").select(
        "category_name",
        "rank",
        "channel_title",
        "total_views",
        safe_divide(F.col("total_views"), F.col("category_views")).alias("view_share"),
    )


def channel_rank_movement(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Return each month's top channels with their rank and views in the previous month.

    The previous rank comes from that month's full ranking, so it can exceed ``k``. It is null if
    the channel had no readings that month.
    """
    readings = read_table(spark, tables_dir, "video_snapshots")
    readings = deduplicate_readings(
        readings, "captured_at", "channel_title", "views"
    ).select(F.trunc(list_day(), "month").alias("list_month"), channel_name(), "views")
    totals = sum_by_key(
        readings, ["list_month", "channel_title"], "views", "total_views"
    )
    ranked = rank_all(totals, ["list_month"], "total_views", "channel_title")
    channel_window = Window.partitionBy("channel_title").orderBy("list_month")
    is_consecutive = F.lag("list_month").over(channel_window) == F.add_months(
        "list_month", -1
    )
    rank_changes = ranked.select(
        "list_month",
        "rank",
        "channel_title",
        "total_views",
        F.when(is_consecutive, F.lag("rank").over(channel_window)).alias(
            "previous_rank"
        ),
        F.when(is_consecutive, F.lag("total_views").over(channel_window)).alias(
            "previous_views"
        ),
    )
    return rank_changes.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_channels_by_gained_views(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank each month's channels by the views that their videos gained while listed.

    Unlike a sum of cumulative counts, this counts every view once. A gain is attributed to the month
    of the list day it is observed on, and to the channel in that day's latest reading. Readings
    flagged as inflated or collapsed are excluded first and counted in ``readings_left_out``.
    """
    readings = flag_suspect_readings(
        read_table(spark, tables_dir, "video_snapshots"), "channel_title"
    )
    is_corrupt = F.col("reason").isin("inflated", "collapsed").eqNullSafe(True)
    daily_views = filter_valid_views(readings).groupBy("video_id", list_day())
    daily_views = daily_views.agg(
        F.max(F.when(~is_corrupt, F.col("views"))).alias("views"),
        F.count_if(is_corrupt).alias("left_out"),
        latest_reading_agg("channel_title"),
    )
    video_window = Window.partitionBy("video_id").orderBy("list_day")
    gain = F.col("views") - F.expr("lag(views) IGNORE NULLS").over(video_window)
    month = F.trunc("list_day", "month").alias("list_month")
    totals = (
        daily_views.select(month, "latest.*", gain.alias("gain"), "left_out")
        .groupBy("list_month", channel_name())
        .agg(
            exact_sum("gain").alias("gained_views"),
            F.sum("left_out").alias("readings_left_out"),
            F.count("gain").alias("gains"),
        )
        .filter(F.col("gains") > 0)
    )
    ranked = top_k_per_group(totals, ["list_month"], "gained_views", "channel_title", k)
    return ranked.select(
        "list_month", "rank", "channel_title", "gained_views", "readings_left_out"
    )


def channel_view_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how concentrated each market's views are among its channels.

    Returns the top ten channels' view share, the minimum number of channels covering half the
    views, and the Gini coefficient. Each video counts once per market, using its latest views there.
    """
    videos = (
        filter_valid_views(read_table(spark, tables_dir, "video_snapshots"))
        .groupBy(or_unknown(F.col("market")).alias("market"), "video_id")
        .agg(latest_reading_agg("channel_title", "views"))
        .select("market", "latest.*")
    )
    totals = videos.groupBy("market", channel_name()).agg(
        exact_sum("views").alias("views")
    )
    views = to_wide_decimal(F.col("views"))
    running_totals = scan_groups(
        totals,
        ["market"],
        ["views", "channel_title"],
        place=running_count(),
        channels=group_size(),
        views_so_far=running_sum(views),
        market_views=group_sum(views),
    )
    row_number = F.col("place")
    channel_count = F.col("channels")
    market_views = F.col("market_views")
    larger_channel_views = market_views - F.col("views_so_far")
    top_views = F.sum(F.when(row_number > channel_count - REPORT_SIZE, views))
    weighted_views = F.sum(to_wide_decimal(2 * row_number - channel_count - 1) * views)
    return (
        running_totals.filter(market_views > 0)
        .groupBy("market")
        .agg(
            F.count("*").alias("channel_count"),
            to_bigint(F.sum(views)).alias("total_views"),
            safe_divide(top_views, F.sum(views)).alias("top_ten_share"),
            F.count_if(2 * larger_channel_views < market_views).alias(
                "channels_for_half"
            ),
            (safe_divide(weighted_views, F.sum(views)) / F.count("*")).alias("gini"),
        )
    )
