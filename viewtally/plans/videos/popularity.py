"""The most viewed videos and tags. Each video is counted once, using its latest reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.tags import tag_list
from viewtally.functions.totals import exact_sum
from viewtally.operators.ranking import REPORT_SIZE, top_k, top_k_per_group
from viewtally.operators.readings import get_channel_videos, get_latest_per_video
from viewtally.sources.tables import read_table


def top_videos_per_channel(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` videos by views for each channel."""
    videos = get_channel_videos(
        read_table(spark, tables_dir, "video_snapshots"), "title"
    )
    ranked = top_k_per_group(videos, ["channel_title"], "views", "video_id", k)
    return ranked.select("channel_title", "rank", "video_id", "title", "views")


def top_tags_by_views(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` tags by the total views of their videos."""
    videos = get_latest_per_video(
        read_table(spark, tables_dir, "video_snapshots"), "tags", "views"
    )
    tag_totals = (
        videos.select(F.explode(tag_list(F.col("tags"))).alias("tag"), "views")
        .groupBy("tag")
        .agg(F.count("*").alias("video_count"), exact_sum("views").alias("total_views"))
    )
    return top_k(tag_totals, "total_views", "tag", k)
