"""SCD Type 2 history of each video's title and channel.

A late-arriving reading can split a stored validity period, and rebuilding the part after the split
requires the underlying readings, so they are kept in an append-only log. The history is also
append-only: a batch writes a new ``revision`` of each affected video's periods, and readers select
the latest revision per video.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.values import trimmed
from viewtally.operators.scans import lead, lag, running_count, scan_groups
from viewtally.operators.skew import lookup_join
from viewtally.sources.replay import DEFAULT_BATCHES, arrival_batch_filters
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table

TITLE_HISTORY = Table(
    "title_history",
    "video_id STRING, version INT, title STRING, channel_title STRING, valid_from TIMESTAMP, "
    "valid_to TIMESTAMP, revision BIGINT",
    log=True,
)
# ``moment`` is in microseconds: Parquet's default timestamps lack min/max stats for data skipping.
SIGHTINGS = Table(
    "sightings",
    "video_id STRING, moment BIGINT, snapshot_id BIGINT, title STRING, channel_title STRING",
    log=True,
)


def current_history(store: Store) -> DataFrame:
    """Return the latest revision of each video's validity periods."""
    return _keep_latest_revisions(store.read(TITLE_HISTORY)).drop("revision")


def merge_readings(store: Store, readings: DataFrame) -> None:
    """Merge a batch of readings into the history; a replayed batch writes nothing.

    For each video in the batch, periods that began before its earliest reading keep their start.
    From that reading on, its periods are recomputed from the log and the batch. Rows for other
    videos are filtered out during the scan.
    """
    incoming = _extract_sightings(readings)
    timestamp, since = F.col("moment"), F.col("since")
    with scratch_scope(store.spark):
        affected_videos = materialize(
            incoming.groupBy("video_id").agg(F.min(timestamp).alias("since"))
        )
        min_timestamp = affected_videos.agg(F.min(since)).first()[0]
        if min_timestamp is None:
            return
        recent = store.read(SIGHTINGS).filter(timestamp >= min_timestamp)
        existing = lookup_join(
            recent, affected_videos, ["video_id"], "snapshot_id"
        ).filter(timestamp >= since)
        new_rows = materialize(
            incoming.distinct().join(existing, "snapshot_id", "left_anti")
        )
        if new_rows.isEmpty():
            return
        periods = lookup_join(
            store.read(TITLE_HISTORY), affected_videos, ["video_id"], "version"
        )
        starts = _keep_latest_revisions(periods).withColumn(
            "moment", F.unix_micros("valid_from")
        )
        unchanged_starts = starts.filter(timestamp < since).select(
            "video_id", timestamp, _titles_struct()
        )
        timeline = _resolve_titles_per_timestamp(
            new_rows.unionByName(existing.drop("since"))
        ).union(unchanged_starts)
        revised = _build_validity_periods(timeline).withColumn(
            "revision", F.lit(store.version + 1).cast("bigint")
        )
        store.commit({TITLE_HISTORY: revised, SIGHTINGS: new_rows})
        store.compact_if_due(TITLE_HISTORY, _keep_latest_revisions)
        store.compact_if_due(SIGHTINGS, lambda df: df.orderBy("moment"))


def merge_video_title_history(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a history table for point-in-time lookups of a video's title and channel."""
    store = Store(spark, output_dir or new_output_path(spark))
    readings = read_table(spark, tables_dir, "video_snapshots")
    for batch_filter in arrival_batch_filters(readings, batches):
        merge_readings(store, readings.filter(batch_filter))
    return current_history(store)


def _extract_sightings(readings: DataFrame) -> DataFrame:
    valid_readings = readings.dropna(subset=["video_id", "title", "channel_title"])
    return valid_readings.select(
        "video_id",
        F.unix_micros("captured_at").alias("moment"),
        "snapshot_id",
        trimmed(F.col("title")).alias("title"),
        trimmed(F.col("channel_title")).alias("channel_title"),
    )


def _titles_struct() -> Column:
    return F.struct("title", "channel_title")


def _keep_latest_revisions(periods: DataFrame) -> DataFrame:
    """Drop revisions superseded by a later revision of the same video."""
    next_revision = F.lead("revision").over(
        Window.partitionBy("video_id").orderBy("revision")
    )
    revisions = periods.filter(F.col("version") == 1).withColumn("later", next_revision)
    superseded = revisions.filter(F.col("later").isNotNull()).select(
        "video_id", "revision"
    )
    return lookup_join(
        periods, superseded, ["video_id", "revision"], "version", "left_anti"
    )


def _resolve_titles_per_timestamp(sightings: DataFrame) -> DataFrame:
    """Return ``names`` from the row with the highest ``snapshot_id`` per video and timestamp."""
    titles = F.max_by(_titles_struct(), "snapshot_id")
    return sightings.groupBy("video_id", "moment").agg(titles.alias("names"))


def _build_validity_periods(timeline: DataFrame) -> DataFrame:
    """Build validity periods, starting a new one whenever the title or channel changes."""
    titles = F.col("names")
    timestamp = F.col("moment")
    timeline = scan_groups(timeline, ["video_id"], ["moment"], names_before=lag(titles))
    starts = timeline.filter(~titles.eqNullSafe(F.col("names_before"))).drop(
        "names_before"
    )
    starts = scan_groups(
        starts, ["video_id"], ["moment"], version=running_count(), end=lead(timestamp)
    )
    return starts.select(
        "video_id",
        F.col("version").cast("int"),
        "names.*",
        F.timestamp_micros(timestamp).alias("valid_from"),
        F.timestamp_micros("end").alias("valid_to"),
    )
