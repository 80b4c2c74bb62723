"""Latest stats per video, upserted from readings that may arrive out of order.

The table is an append-only log. A batch appends one row per changed video, and readers select the
latest row per video, so unchanged videos are not rewritten. The log is compacted once appended
rows have doubled its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.readings import (
    capture_order,
    filter_valid_views,
    latest_reading_agg,
)
from viewtally.operators.skew import lookup_join
from viewtally.sources.replay import DEFAULT_BATCHES, arrival_batch_filters
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table

VIDEO_STATS = Table(
    "video_stats",
    "video_id STRING, snapshot_id BIGINT, captured_at TIMESTAMP, first_captured_at TIMESTAMP, "
    "market STRING, title STRING, channel_title STRING, publish_time STRING, views BIGINT",
    log=True,
)

_LATEST_READING_COLUMNS = (
    "snapshot_id",
    "captured_at",
    "market",
    "title",
    "channel_title",
    "publish_time",
    "views",
)


def current_stats(store: Store) -> DataFrame:
    """Return the current stats, with one row per video."""
    return _aggregate_per_video(store.read(VIDEO_STATS))


def upsert_readings(store: Store, readings: DataFrame) -> None:
    """Insert the batch's new videos and update existing ones.

    An older reading never overwrites a newer one, and a replayed batch writes nothing. Only the
    stored table's key and ordering columns are scanned.
    """
    with scratch_scope(store.spark):
        valid_readings = filter_valid_views(readings).withColumn(
            "first_captured_at", F.col("captured_at")
        )
        incoming = materialize(_aggregate_per_video(valid_readings))
        video_ids = incoming.select("video_id")
        existing = (
            lookup_join(store.read(VIDEO_STATS), video_ids, ["video_id"], "snapshot_id")
            .groupBy("video_id")
            .agg(
                F.min("first_captured_at").alias("oldest"),
                F.max(capture_order()).alias("newest"),
            )
        )
        first_capture_unchanged = F.col("first_captured_at") >= F.col("oldest")
        is_unchanged = (
            first_capture_unchanged & (capture_order() <= F.col("newest"))
        ).eqNullSafe(True)
        changed = incoming.join(existing, "video_id", "left").filter(~is_unchanged)
        if not changed.isEmpty():
            store.commit({VIDEO_STATS: changed.drop("oldest", "newest")})
            store.compact_if_due(VIDEO_STATS, _aggregate_per_video)


def upsert_latest_video_stats(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of each video's latest reading, so lookups avoid scanning the feed."""
    store = Store(spark, output_dir or new_output_path(spark))
    readings = read_table(spark, tables_dir, "video_snapshots")
    for batch_filter in arrival_batch_filters(readings, batches):
        upsert_readings(store, readings.filter(batch_filter))
    return current_stats(store)


def _aggregate_per_video(rows: DataFrame) -> DataFrame:
    videos = rows.groupBy("video_id").agg(
        latest_reading_agg(*_LATEST_READING_COLUMNS),
        F.min("first_captured_at").alias("first_captured_at"),
    )
    snapshot_id, captured_at, *other_columns = (
        f"latest.{name}" for name in _LATEST_READING_COLUMNS
    )
    return videos.select(
        "video_id", snapshot_id, captured_at, "first_captured_at", *other_columns
    )
