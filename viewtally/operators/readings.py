"""Shared transformations of the live feed, ``video_snapshots``: one row per video reading.

These use aggregations, so partial aggregation reduces a video with very many readings to one
row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.values import or_unknown, trimmed, utc_date
from viewtally.operators.skew import lookup_join


def channel_name() -> Column:
    """Return ``channel_title`` as used in rankings: trimmed, or ``UNKNOWN`` if null."""
    return or_unknown(trimmed(F.col("channel_title"))).alias("channel_title")


def list_day() -> Column:
    """Return a reading's trending list day: the UTC date of ``captured_at``."""
    return utc_date(F.col("captured_at")).alias("list_day")


def capture_order() -> Column:
    """Return the sort key for readings: ``captured_at``, with ties broken by ``snapshot_id``."""
    return F.struct("captured_at", "snapshot_id")


def latest_reading_agg(*columns: str) -> Column:
    """Aggregate the given columns of each group's latest reading into a ``latest`` struct."""
    return F.max_by(F.struct(*columns), capture_order()).alias("latest")


def filter_valid_views(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``video_id`` and a non-negative view count."""
    return readings.filter(F.col("video_id").isNotNull() & (F.col("views") >= 0))


def filter_listings(readings: DataFrame) -> DataFrame:
    """Keep readings where both ``video_id`` and ``market`` are non-null."""
    return readings.filter(F.col("video_id").isNotNull() & F.col("market").isNotNull())


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``snapshot_id`` and the given columns, dropping exact duplicates from resends."""
    return readings.select("snapshot_id", *columns).distinct()


def get_latest_per_video(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``video_id`` with the given columns of its latest valid reading."""
    videos = (
        filter_valid_views(readings)
        .groupBy("video_id")
        .agg(latest_reading_agg(*columns))
    )
    return videos.select("video_id", "latest.*")


def get_channel_videos(readings: DataFrame, *columns: str) -> DataFrame:
    """Return ``get_latest_per_video`` including ``views`` and the cleaned ``channel_title``."""
    videos = get_latest_per_video(readings, "channel_title", "views", *columns)
    return videos.withColumn("channel_title", channel_name())


def with_category_name(df: DataFrame, categories: DataFrame, salt_by: str) -> DataFrame:
    """Add ``category_name`` by ``category_id``, using ``UNKNOWN`` for nulls and unmatched IDs.

    ``salt_by`` names a column that varies within a category; see ``lookup_join``.
    """
    joined = lookup_join(df, categories, ["category_id"], salt_by, "left")
    return joined.withColumn("category_name", or_unknown(F.col("category_name")))


def aggregate_daily_views(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the maximum valid ``views`` across markets per ``video_id`` and ``list_day``.

    A video has at most one row per calendar day, so windows over the result need no skew handling.
    """
    by_video_day = filter_valid_views(readings).groupBy("video_id", list_day())
    return by_video_day.agg(F.max("views").alias("views"), *aggregates)
