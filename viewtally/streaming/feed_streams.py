"""Streaming queries that compute daily totals and milestone alerts from the readings feed."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.totals import SUBTOTAL_TYPE, exact_sum, to_bigint, subtotal
from viewtally.functions.values import utc_date
from viewtally.operators.readings import channel_name, list_day
from viewtally.sources.replay import DEFAULT_BATCHES, arrival_batch_filters
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table
from viewtally.streaming.runner import (
    append_batch_idempotently,
    read_landing_stream,
    replay,
    start,
)

ALLOWED_LATENESS = timedelta(hours=48)
MILESTONES = (100_000, 1_000_000, 10_000_000)

DAILY_VIEWS = Table(
    "daily_views",
    f"list_day DATE, channel_title STRING, reading_count BIGINT, total_views {SUBTOTAL_TYPE}, "
    "list_month DATE",
    split_by="list_month",
)
SEEN_READINGS = Table(
    "seen_readings",
    "snapshot_id BIGINT, receipt_day DATE",
    split_by="receipt_day",
    log=True,
)
ALERT_SCHEMA = "video_id STRING, milestone BIGINT, snapshot_id BIGINT, received_at TIMESTAMP, views BIGINT"

_READING_COLUMNS = (
    "snapshot_id",
    "captured_at",
    "received_at",
    "market",
    "video_id",
    "channel_title",
    "views",
)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an arbitrary
    row, whereas an aggregation combines them map-side first. A key is new if its minimum and
    maximum batch timestamps are equal; the checkpoint preserves them across restarts.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    grouped = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_new.alias("is_new"), *aggregates).filter("is_new").drop("is_new")
    )


def filter_unseen_readings(store: Store, readings_df: DataFrame) -> DataFrame:
    """Return deduplicated readings that are not yet in the store, with ``receipt_day`` added.

    Duplicates share the same ``received_at``, so only the ``receipt_day`` partitions present in
    the input are scanned for existing IDs.
    """
    receipt_day = utc_date(F.col("received_at")).alias("receipt_day")
    distinct_df = readings_df.select(*_READING_COLUMNS, receipt_day).distinct()
    seen_df = store.read(
        SEEN_READINGS, SEEN_READINGS.parts_of(readings_df.select(receipt_day))
    )
    return distinct_df.join(seen_df, "snapshot_id", "left_anti")


def merge_daily_views(store: Store, readings_df: DataFrame) -> DataFrame:
    """Return the affected months' stored totals with the new, deduplicated readings added."""
    increments_df = readings_df.select(
        list_day(),
        channel_name(),
        F.lit(1).alias("reading_count"),
        F.col("views").alias("total_views"),
        F.trunc(list_day(), "month").alias("list_month"),
    )
    return (
        store.read(DAILY_VIEWS, DAILY_VIEWS.parts_of(increments_df))
        .unionByName(increments_df)
        .groupBy("list_month", "list_day", "channel_title")
        .agg(
            exact_sum("reading_count").alias("reading_count"),
            subtotal("total_views").alias("total_views"),
        )
    )


def start_daily_views(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that maintains totals per list day and channel in the ``totals`` store.

    Readings received more than ``lateness`` after capture are written to ``late`` instead.
    Lateness depends only on the reading itself, so batch boundaries cannot affect the totals.
    The query uses no watermark or streaming state. All reading IDs are committed in the same
    version as the totals, so files may arrive in any order and each reading counts exactly once.
    """
    store = Store(spark, f"{output_dir}/totals")
    is_late = F.unix_micros("received_at") - F.unix_micros("captured_at") > (
        lateness // timedelta(microseconds=1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip retried batches that are already committed: version n includes all batches before n.
        if store.version > batch_id:
            return
        with scratch_scope(spark):
            unseen_df = materialize(filter_unseen_readings(store, batch_df))
            append_batch_idempotently(
                unseen_df.filter(is_late).drop("receipt_day"),
                f"{output_dir}/late",
                batch_id,
            )
            ids_df = unseen_df.select("snapshot_id", "receipt_day").hint(
                "rebalance", "receipt_day"
            )
            totals_df = merge_daily_views(store, unseen_df.filter(~is_late))
            store.commit({DAILY_VIEWS: totals_df, SEEN_READINGS: ids_df}, batch_id + 1)

    writer = read_landing_stream(
        spark, landing_dir, "video_snapshots"
    ).writeStream.foreachBatch(process_batch)
    return start(writer, output_dir, keep_running)


def start_milestone_alerts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    milestones: Sequence[int] = MILESTONES,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a query that appends a video's first reading at or above each milestone to ``alerts``.

    Emitted alerts are never evicted from the streaming state, so none is emitted twice, even if
    the view count drops and rises again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(batch_df, f"{output_dir}/alerts", batch_id)

    reached_df = (
        read_landing_stream(spark, landing_dir, "video_snapshots")
        .withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter(F.col("video_id").isNotNull() & (F.col("views") >= F.col("milestone")))
    )
    earliest_reading = F.min(F.struct("received_at", "snapshot_id", "views")).alias(
        "first"
    )
    alerts_df = deduplicate_stream(
        reached_df, ["video_id", "milestone"], earliest_reading
    ).select(
        "video_id", "milestone", "first.snapshot_id", "first.received_at", "first.views"
    )
    writer = alerts_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, output_dir, keep_running)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts that ``start_milestone_alerts`` has written under ``output_dir``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{output_dir}/alerts").drop("batch")


def stream_daily_channel_views(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Incrementally sum views per channel and list day, excluding duplicate and late readings."""
    output_dir = output_dir or new_output_path(spark)
    readings_df = read_table(spark, tables_dir, "video_snapshots")
    start_stream = partial(start_daily_views, lateness=lateness)
    replay(
        readings_df,
        arrival_batch_filters(readings_df, batches),
        start_stream,
        output_dir,
    )
    totals_df = (
        Store(spark, f"{output_dir}/totals").read(DAILY_VIEWS).drop("list_month")
    )
    return totals_df.withColumn("total_views", to_bigint(F.col("total_views")))


def stream_view_milestones(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    milestones: Sequence[int] = MILESTONES,
) -> DataFrame:
    """Emit one alert when a video first reaches each view milestone, and return all alerts."""
    output_dir = output_dir or new_output_path(spark)
    readings_df = read_table(spark, tables_dir, "video_snapshots")
    start_stream = partial(start_milestone_alerts, milestones=milestones)
    replay(
        readings_df,
        arrival_batch_filters(readings_df, batches),
        start_stream,
        output_dir,
    )
    return read_alerts(spark, output_dir)
