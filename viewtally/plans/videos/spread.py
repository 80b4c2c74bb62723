"""How videos spread between markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.ranking import count_by_key, sum_by_key
from viewtally.operators.readings import list_day, filter_listings
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table


def count_market_routes(readings: DataFrame) -> DataFrame:
    """Count ``videos`` per ``route``, the order in which markets first listed a video.

    A route is an array of a video's markets sorted by name, each with a ``step``: the dense rank
    of its first list day, so markets that first listed it on the same day share a step. It has
    one entry per market, regardless of how many readings the video has.
    """
    first_day = F.min(list_day()).alias("day")
    first_days = filter_listings(readings).groupBy("video_id", "market").agg(first_day)
    videos = first_days.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct("market", "day"))).alias("stops"),
        F.sort_array(F.collect_set("day")).alias("days"),
    )
    route = F.transform(
        "stops",
        lambda entry: F.struct(
            entry["market"].alias("market"),
            F.array_position("days", entry["day"]).alias("step"),
        ),
    )
    return count_by_key(videos.select(route.alias("route")), ["route"], "videos")


def market_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of market pairs, and how often each listed a video first.

    Videos are pre-aggregated by route, so markets are compared once per route rather than once
    per video.
    """
    routes = materialize(
        count_market_routes(read_table(spark, tables_dir, "video_snapshots"))
    )
    route_entries = routes.select("*", F.posexplode("route").alias("index", "a"))
    remaining_entries = F.slice("route", F.col("index") + 2, F.size("route"))
    video_count = F.col("videos")
    step_a = F.col("a.step")
    step_b = F.col("b.step")
    overlaps = (
        route_entries.select("videos", "a", F.explode(remaining_entries).alias("b"))
        .groupBy(
            F.col("a.market").alias("market_a"), F.col("b.market").alias("market_b")
        )
        .agg(
            F.sum(video_count).alias("shared_videos"),
            F.sum(F.when(step_a < step_b, video_count).otherwise(0)).alias("a_first"),
            F.sum(F.when(step_b < step_a, video_count).otherwise(0)).alias("b_first"),
        )
    )
    market_sizes = sum_by_key(
        route_entries.select("a.market", "videos"), ["market"], "videos", "size"
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_videos")
    return (
        overlaps.join(market_sizes.toDF("market_a", "size_a"), "market_a")
        .join(market_sizes.toDF("market_b", "size_b"), "market_b")
        .withColumn("jaccard", F.col("shared_videos") / union_size)
        .select(
            "market_a", "market_b", "shared_videos", "jaccard", "a_first", "b_first"
        )
    )
