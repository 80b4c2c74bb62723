"""Approximate distinct counts of videos and channels, using HyperLogLog sketches per list day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.periods import explode_periods
from viewtally.operators.readings import channel_name, list_day
from viewtally.operators.skew import task_group
from viewtally.sources.scratch import new_output_path
from viewtally.sources.tables import read_table, write_table

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_summaries(readings: DataFrame) -> DataFrame:
    """Return ``reading_count`` and the ``videos`` and ``channels`` sketches per ``list_day``."""
    return (
        readings.filter(F.col("video_id").isNotNull())
        .groupBy(list_day(), task_group())
        .agg(
            F.count("*").alias("reading_count"),
            _hll_sketch(F.col("video_id")).alias("videos"),
            _hll_sketch(channel_name()).alias("channels"),
        )
        .transform(merge_summaries, "list_day")
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries by key. A value present in multiple sketches is counted once."""
    return summaries.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_union_agg("videos").alias("videos"),
        F.hll_union_agg("channels").alias("channels"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts using only the daily summaries."""
    periods = explode_periods(F.col("list_day").cast("string"), "day", "month", "all")
    return merge_summaries(summaries.select("*", periods), "level", "period").select(
        "level",
        "period",
        "reading_count",
        F.hll_sketch_estimate("videos").alias("estimated_videos"),
        F.hll_sketch_estimate("channels").alias("estimated_channels"),
    )


def approx_distinct_videos(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily summaries and estimate distinct counts per period without rescanning readings."""
    summaries = build_daily_summaries(read_table(spark, tables_dir, "video_snapshots"))
    return estimate_distinct_counts(
        write_table(summaries, output_dir or new_output_path(spark))
    )


def _hll_sketch(column: Column) -> Column:
    # Hash the value first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)
