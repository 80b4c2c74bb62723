"""Detect duplicate files and diff redeliveries.

Lines are compared by SHA-256 digest to avoid shuffling their text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.totals import to_wide_decimal
from viewtally.functions.values import or_zero
from viewtally.operators.scans import lead, lag, running_count, scan_groups
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import LINE_ORDER, read_table

# A file's fingerprint is one sum of 64-bit hashes per seed, 256 bits in total.
_FINGERPRINT_SEEDS = range(4)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each duplicate file with the lowest ``file_id`` that has the same line sequence.

    A cheap, order-insensitive checksum rules out most files without shuffling their lines. Only
    the remaining candidates get row numbers for an order-sensitive fingerprint. That fingerprint
    is also a sum, so no task has to hold an entire file.
    """
    checksums = _fingerprint_files(lines, [F.xxhash64("value")])
    candidate_ids = _find_matching_fingerprints(checksums).select("file_id")
    candidate_lines = lookup_join(
        _hash_lines(lines), candidate_ids, ["file_id"], "line_no"
    )
    numbered_lines = scan_groups(
        candidate_lines, ["file_id"], ["line_no"], place=running_count()
    )
    hashes = [F.xxhash64(F.lit(seed), "place", "digest") for seed in _FINGERPRINT_SEEDS]
    fingerprints = _fingerprint_files(numbered_lines, hashes)
    duplicates = _find_matching_fingerprints(fingerprints).filter(
        F.col("file_id") != F.col("original_file_id")
    )
    return duplicates.select("file_id", "original_file_id", "line_count")


def diff_redeliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count lines kept, added and removed since the previous delivery of the same file name.

    Line order is ignored and duplicate lines are counted. A delivery with no lines is treated as
    empty rather than missing.
    """
    file_id = F.col("file_id")
    previous_id = F.col("previous_file_id")
    next_id = F.col("next_file_id")
    deliveries = scan_groups(
        files.select("file_name", "delivered_at", "file_id"),
        ["file_name"],
        ["delivered_at", "file_id"],
        previous_file_id=lag(file_id),
        next_file_id=lead(file_id),
    ).select(file_id, previous_id, next_id)
    deliveries_to_diff = deliveries.filter(
        previous_id.isNotNull() | next_id.isNotNull()
    )

    def tag_side(delivery_id: Column, is_new: bool) -> Column:
        return F.struct(delivery_id.alias("file_id"), F.lit(is_new).alias("is_new"))

    # Each line is on the new side of its own delivery's diff and the old side of the next one.
    diff_sides = F.array(
        tag_side(F.when(previous_id.isNotNull(), file_id), True),
        tag_side(next_id, False),
    )
    digest_counts = (
        lookup_join(_hash_lines(lines), deliveries_to_diff, ["file_id"], "line_no")
        .select("digest", F.inline(diff_sides))
        .filter(file_id.isNotNull())
        .groupBy("file_id", "digest")
        .agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
        )
    )
    kept_count = F.least("new", "old")
    metrics = {
        "kept_lines": kept_count,
        "added_lines": F.col("new") - kept_count,
        "removed_lines": F.col("old") - kept_count,
    }
    totals = digest_counts.groupBy("file_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    redeliveries = deliveries.filter(previous_id.isNotNull()).join(
        totals, "file_id", "left"
    )
    return redeliveries.select(
        file_id, previous_id, *(or_zero(F.col(name)).alias(name) for name in metrics)
    )


def find_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that duplicate another line for line and are double-counted in every report."""
    return find_duplicate_files(read_table(spark, tables_dir, "export_lines"))


def diff_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff each redelivery's lines to distinguish resends from corrections and withdrawals."""
    lines = read_table(spark, tables_dir, "export_lines")
    return diff_redeliveries(lines, read_table(spark, tables_dir, "export_files"))


def _hash_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_ORDER, F.unhex(F.sha2("value", 256)).alias("digest"))


def _fingerprint_files(lines: DataFrame, hashes: list[Column]) -> DataFrame:
    """Return each file's ``line_count`` and ``content``, the sum of each hash over its lines."""
    hash_sums = F.array(*(F.sum(to_wide_decimal(line_hash)) for line_hash in hashes))
    return lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), hash_sums.alias("content")
    )


def _find_matching_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return files that share ``line_count`` and ``content``, with each group's lowest file ID."""
    fingerprints = materialize(fingerprints)
    join_keys = ["line_count", "content"]
    groups = fingerprints.groupBy(*join_keys).agg(
        F.min("file_id").alias("original_file_id"), F.count("*").alias("file_count")
    )
    return lookup_join(
        fingerprints, groups.filter(F.col("file_count") > 1), join_keys, "file_id"
    )
