"""Purge the records of removed videos from a stored export."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import field_count, field_value
from viewtally.functions.values import boolean
from viewtally.operators.skew import fits_broadcast, lookup_join
from viewtally.operators.sparse import split_by_keys
from viewtally.plans.exports.rejoin import line_key, assign_record_starts
from viewtally.sources.filesystem import (
    create_empty_file,
    exists,
    glob_paths,
    resolve_hadoop_path,
    qualify_path,
)
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.tables import LINE_ORDER, SCHEMAS, read_table, write_table

STORE_FOLDER = "purged_lines"
LOG_FOLDER = "erased_records"

_LOG_SCHEMA = "video_id STRING, file_id BIGINT, line_no BIGINT, line_count BIGINT"
_STAGED = "_STAGED"
_APPLIED = "_APPLIED"


def find_lines_to_erase(lines: DataFrame) -> DataFrame:
    """Return the keys, ``starts`` and ``video_id`` of every line in a removed video's records.

    A video is removed if the first line of any of its records has sixteen fields and the removed
    flag set. A single pass finds both these videos and the continuation lines (fragments). Only
    lines with a removed video's ID are then materialized and joined to the fragments.
    """
    line = F.col("value")
    removed_flag = boolean(field_value(line, layout.VIDEO_REMOVED))
    is_removed = F.when(removed_flag, field_count(line) == len(layout.FIELD_NAMES))
    video_id = field_value(line, layout.VIDEO_ID)
    flagged_lines = lines.withColumn("removed_id", F.when(is_removed, video_id))
    # A line with a null file_id or line_no is never a continuation line.
    is_continuation = F.col("file_id").isNotNull() & (
        F.col("starts") != F.col("line_no")
    )
    fragments_and_removals = materialize(
        assign_record_starts(flagged_lines, "removed_id")
        .select(
            *LINE_ORDER,
            "starts",
            "removed_id",
            is_continuation.eqNullSafe(True).alias("fragment"),
        )
        .filter(F.col("fragment") | (F.col("removed_id") != ""))
    )
    fragments = fragments_and_removals.filter("fragment").select(*LINE_ORDER, "starts")
    removed_ids = fragments_and_removals.filter(~F.col("fragment")).select(
        F.col("removed_id").alias("video_id")
    )
    removed_ids = materialize(removed_ids.distinct())

    # With a nullable join key, Spark would add a null filter that parses each line a second time.
    video_lines = lines.select(
        *LINE_ORDER, F.coalesce(video_id, F.lit("")).alias("video_id")
    )
    if not fits_broadcast(removed_ids):
        candidates, _ = split_by_keys(video_lines, removed_ids, "video_id")
        video_lines = materialize(candidates)
    video_lines = materialize(
        lookup_join(video_lines, removed_ids, ["video_id"], "line_no")
    )
    video_lines = video_lines.select(
        *LINE_ORDER, F.col("line_no").alias("starts"), "video_id"
    )
    start_lines = lookup_join(
        video_lines, fragments.drop("starts"), LINE_ORDER, "line_no", "left_anti"
    )
    continuation_lines = lookup_join(
        fragments, video_lines.drop("line_no"), ["file_id", "starts"], "line_no"
    )
    return start_lines.unionByName(continuation_lines)


def purge_store(spark: SparkSession, store_dir: str, log_dir: str) -> DataFrame:
    """Rewrite a table of export lines without the removed videos and return the full audit log.

    The log has one row per erased record with its location, ``video_id`` and ``line_count``, but
    no text. It is written first. The retained lines are then staged, unshuffled, under
    ``<store_dir>.staged`` before the store is overwritten. If interrupted at any point, calling
    this again completes the purge without losing any other lines.
    """
    resume_interrupted_purge(spark, store_dir)
    lines = _read_stored_lines(spark, store_dir)
    with scratch_scope(spark):
        lines_to_erase = materialize(find_lines_to_erase(lines).select("*", line_key()))
        log_entries = lines_to_erase.groupBy(
            "video_id", "file_id", F.col("starts").alias("line_no")
        )
        log_entries = log_entries.agg(F.count("*").alias("line_count"))
        if exists(spark, log_dir):
            log_entries = log_entries.subtract(
                spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
            )
        audit_log = write_table(log_entries, log_dir, mode="append")
        if lines_to_erase.isEmpty():
            return audit_log
        candidates, unmatched_lines = split_by_keys(
            lines.select("*", line_key()), lines_to_erase, "line"
        )
        retained_lines = unmatched_lines.unionByName(
            candidates.join(lines_to_erase, "line", "left_anti")
        ).drop("line")
        staging_dir = f"{_staging_root(spark, store_dir)}/{uuid.uuid4().hex}"
        write_table(retained_lines, staging_dir)
    create_empty_file(spark, f"{staging_dir}/{_STAGED}")
    _commit_staged(spark, staging_dir, store_dir)
    # Delete the marker first so that a partially deleted copy is never treated as complete.
    for cleanup_path in (f"{staging_dir}/{_STAGED}", staging_dir):
        filesystem, path = resolve_hadoop_path(spark, cleanup_path)
        filesystem.delete(path, True)
    return audit_log


def resume_interrupted_purge(spark: SparkSession, store_dir: str) -> bool:
    """Commit the lines staged by an interrupted purge, and return whether there was one.

    The staged copy contains only the lines that purge retained. It belongs to an earlier run, so
    it is marked as applied and left under ``<store_dir>.staged``. Delete it before later purges
    make it stale.
    """
    markers = glob_paths(spark, _staging_root(spark, store_dir), f"*/{_STAGED}")
    for staging_dir in map(posixpath.dirname, markers):
        if not exists(spark, f"{staging_dir}/{_APPLIED}"):
            _commit_staged(spark, staging_dir, store_dir)
            return True
    return False


def purge_removed_videos(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge removed videos from a stored copy of the export and return per-file statistics.

    Overwrites ``purged_lines`` and the ``erased_records`` log. If the previous run was interrupted
    while overwriting the store, completes that purge instead. Statistics for retained lines are
    read back from the store.
    """
    output_dir = output_dir or new_output_path(spark)
    store_dir = f"{output_dir}/{STORE_FOLDER}"
    log_dir = f"{output_dir}/{LOG_FOLDER}"
    if not resume_interrupted_purge(spark, store_dir):
        write_table(
            read_table(spark, tables_dir, "export_lines"), store_dir, mode="overwrite"
        )
        write_table(
            spark.createDataFrame([], _LOG_SCHEMA).limit(0), log_dir, mode="overwrite"
        )
        purge_store(spark, store_dir, log_dir)
    stored_lines = _read_stored_lines(spark, store_dir)
    audit_log = spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
    retained_stats = stored_lines.groupBy("file_id").agg(
        F.count("*").alias("kept_lines"), F.sum(F.length("value")).alias("kept_chars")
    )
    erased_stats = audit_log.groupBy("file_id").agg(
        F.sum("line_count").alias("erased_lines"),
        F.count("*").alias("erased_records"),
        F.count_distinct("video_id").alias("erased_videos"),
    )
    return retained_stats.join(erased_stats, "file_id", "full").fillna(0)


def _read_stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["export_lines"]).parquet(folder)


def _staging_root(spark: SparkSession, store_dir: str) -> str:
    return f"{qualify_path(spark, store_dir)}.staged"


def _commit_staged(spark: SparkSession, staged: str, store_dir: str) -> None:
    write_table(_read_stored_lines(spark, staged), store_dir, mode="overwrite")
    create_empty_file(spark, f"{staged}/{_APPLIED}")
