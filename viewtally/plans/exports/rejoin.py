"""Reassemble multiline records caused by line breaks in the description field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import field_value
from viewtally.functions.values import TRENDING_DATE_PATTERN
from viewtally.operators.scans import (
    lead,
    group_size,
    running_max,
    running_min,
    scan_groups,
)
from viewtally.operators.sparse import split_by_keys
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table
from viewtally.sources.text import write_lines

# Large files are scanned in slices of this many line numbers to keep tasks balanced.
_SLICE_LINES = 10_000


def is_record_start(line: Column) -> Column:
    """Return whether a line looks like a header or the start of a record."""
    has_trending_date = field_value(line, layout.TRENDING_DATE).rlike(
        rf"\A{TRENDING_DATE_PATTERN}\z"
    )
    return F.coalesce(has_trending_date, F.lit(False)) | (
        field_value(line, layout.VIDEO_ID) == "video_id"
    )


def line_key() -> Column:
    """Return the composite key of ``file_id`` and ``line_no`` as a struct named ``line``."""
    return F.struct(*LINE_ORDER).alias("line")


def assign_record_starts(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each line's keys, record start line (``starts``) and multiline flag (``broken``).

    A line that does not start a record continues the previous one in its file. A file's first
    line always starts a record. Only the keys and ``passthrough_cols`` are shuffled, and large
    files are scanned in slices.
    """
    line_no = F.col("line_no")
    is_start = F.col("opens")
    scanned_lines = scan_groups(
        lines.select(
            *LINE_ORDER,
            *passthrough_cols,
            is_record_start(F.col("value")).alias("opens"),
        ),
        ["file_id"],
        ["line_no"],
        slice_width=_SLICE_LINES,
        opener=running_max(F.when(is_start, line_no)),
        first=running_min(line_no),
        next_opens=lead(is_start),
    )
    start_line_no = F.coalesce("opener", "first")
    is_multiline = (start_line_no != line_no) | F.col("next_opens").eqNullSafe(False)
    return scanned_lines.select(
        *LINE_ORDER,
        *passthrough_cols,
        start_line_no.alias("starts"),
        is_multiline.alias("broken"),
    )


def rejoin_records(lines: DataFrame, max_lines: int | None = None) -> DataFrame:
    """Return one row per record: its first line's keys, ``line_count`` and the ``record`` text.

    Only the text of multiline records is shuffled. Each record is a single value built by one
    task. Records longer than ``max_lines`` are left as separate lines, each carrying the
    ``line_count`` of the full record.
    """
    fragments = materialize(assign_record_starts(lines).filter("broken"))
    fragments = scan_groups(
        fragments, ["file_id", "starts"], ["line_no"], line_count=group_size()
    )
    fragments = materialize(fragments.select(line_key(), "starts", "line_count"))
    candidates, single_lines = split_by_keys(
        lines.select("*", line_key()), fragments, "line"
    )
    candidates = candidates.join(fragments, "line", "left").fillna({"line_count": 1})
    within_limit = (
        F.lit(True) if max_lines is None else F.col("line_count") <= max_lines
    )
    start_line_no = F.coalesce(F.when(within_limit, F.col("starts")), "line_no").alias(
        "line_no"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))
    records = candidates.groupBy("file_id", start_line_no, "line_count").agg(
        F.array_join(sorted_lines["value"], " ").alias("record")
    )
    single_lines = single_lines.select(
        *LINE_ORDER, F.lit(1).alias("line_count"), F.col("value").alias("record")
    )
    return records.unionByName(single_lines)


def rejoin_broken_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export with one record per line so that fragments are not parsed as records."""
    records = rejoin_records(read_table(spark, tables_dir, "export_lines"))
    write_lines(
        records.select(F.col("record").alias("value")),
        output_dir or new_output_path(spark),
    )
    return records
