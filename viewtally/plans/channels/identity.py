"""Entity resolution for channels that the rankings split across multiple titles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.totals import exact_sum
from viewtally.functions.values import trimmed
from viewtally.operators.components import group_linked_nodes
from viewtally.operators.ranking import sum_by_key
from viewtally.operators.readings import deduplicate_readings
from viewtally.operators.records import read_report_values
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table


def normalize_title(title: Column) -> Column:
    """Lowercase and trim a title, collapsing spaces, no-break spaces and control characters."""
    return F.trim(F.regexp_replace(F.lower(title), r"[\x00-\x20\xA0]++", " "))


def channel_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find titles that differ only in case or whitespace, and sum their views.

    ``main_title`` is the variant that appears on the most lines; ``main_views`` is that variant's
    total in the ranking.
    """
    records = read_report_values(spark, tables_dir, "channel_title", "views")
    variants = records.groupBy("channel_title").agg(
        F.count("*").alias("line_count"), exact_sum("views").alias("views")
    )
    main_variant = F.min(F.struct(-F.col("line_count"), "channel_title", "views"))
    channels = variants.groupBy(
        normalize_title(F.col("channel_title")).alias("folded_title")
    ).agg(
        F.count("*").alias("spelling_count"),
        main_variant["channel_title"].alias("main_title"),
        main_variant["views"].alias("main_views"),
        exact_sum("views").alias("total_views"),
    )
    return channels.filter(F.col("spelling_count") > 1)


def channel_rename_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group titles that share videos, so that a renamed channel's views are summed under one name.

    Groups are connected components, each named after its lexicographically smallest title.
    """
    readings = (
        read_table(spark, tables_dir, "video_snapshots")
        .withColumn("channel_title", trimmed(F.col("channel_title")))
        .filter(F.col("channel_title") != "")
    )
    components = group_linked_nodes(
        readings.dropna(subset="video_id"), "video_id", "channel_title"
    )
    deduplicated = deduplicate_readings(readings, "channel_title", "views")
    titles = materialize(
        sum_by_key(deduplicated, ["channel_title"], "views", "title_views")
        .join(components, "channel_title", "left")
        .withColumn("group_title", F.coalesce("root", "channel_title"))
        .drop("root")
    )
    groups = titles.groupBy("group_title").agg(
        F.count("*").alias("group_size"), exact_sum("title_views").alias("group_views")
    )
    return lookup_join(titles, groups, ["group_title"], "channel_title").select(
        "channel_title", "group_title", "group_size", "title_views", "group_views"
    )
