"""The feed as a star schema: one fact per video, market and list day, and three dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.layout import UNKNOWN
from viewtally.functions.values import or_unknown
from viewtally.operators.readings import (
    channel_name,
    latest_reading_agg,
    list_day,
    filter_listings,
)
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.tables import read_table, write_table

# Key column of each dimension. These are natural keys, so they are stable across loads.
DIMENSION_KEYS = {
    "videos": "video_id",
    "channels": "channel_title",
    "categories": "category_key",
}

_COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
_VIDEO_ATTRIBUTES = ("title", "publish_time", "tags")


def build_warehouse_tables(
    readings: DataFrame, categories: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``listings`` fact table, its dimensions and the ``set_aside`` quarantine table.

    Each listing takes its values from its latest reading. Null or unmatched categories map to an
    extra ``UNKNOWN`` category. Readings with a null ``video_id`` or ``market`` are quarantined.
    """
    daily = filter_listings(readings).groupBy("video_id", "market", list_day())
    daily = materialize(
        daily.agg(latest_reading_agg("channel_title", "category_id", *_COUNT_COLUMNS))
        .select("video_id", "market", "list_day", "latest.*")
        .withColumn("channel_title", channel_name())
    )
    category_dim = categories.withColumn(
        "category_key", F.col("category_id").cast("string")
    )
    facts = lookup_join(
        daily, category_dim.drop("category_name"), ["category_id"], "video_id", "left"
    )
    unknown_category = readings.sparkSession.range(1).select(
        F.lit(UNKNOWN).alias("category_key")
    )
    videos = (
        filter_listings(readings)
        .groupBy("video_id")
        .agg(latest_reading_agg(*_VIDEO_ATTRIBUTES))
    )
    return {
        "listings": facts.drop("category_id").fillna({"category_key": UNKNOWN}),
        "videos": videos.select("video_id", "latest.*"),
        "channels": daily.groupBy("channel_title").agg(
            F.min("list_day").alias("first_day"), F.max("list_day").alias("last_day")
        ),
        "categories": category_dim.unionByName(
            unknown_category, allowMissingColumns=True
        ).withColumn("category_name", or_unknown(F.col("category_name"))),
        "set_aside": readings.filter(
            F.col("video_id").isNull() | F.col("market").isNull()
        ),
    }


def check_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless every listing matches exactly one row in each dimension."""
    for name, key in DIMENSION_KEYS.items():
        unique_keys = tables[name].groupBy(key).count().filter(F.col("count") == 1)
        violation = (
            tables["listings"]
            .select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .first()
        )
        if violation is not None:
            raise ValueError(
                f"{name} does not have exactly one row for {violation[0]!r}"
            )


def build_listing_warehouse(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into a warehouse of daily listings, and report each market's category mix.

    Overwrites every table from ``build_warehouse_tables``, checks referential integrity, and
    computes the report from the stored tables only.
    """
    output_dir = output_dir or new_output_path(spark)
    readings = read_table(spark, tables_dir, "video_snapshots")
    categories = read_table(spark, tables_dir, "video_categories")
    with scratch_scope(spark):
        tables = {
            name: write_table(df, f"{output_dir}/{name}", mode="overwrite")
            for name, df in build_warehouse_tables(readings, categories).items()
        }
    check_referential_integrity(tables)
    category_mix = (
        lookup_join(
            tables["listings"], tables["categories"], ["category_key"], "video_id"
        )
        .groupBy(
            "market", F.trunc("list_day", "month").alias("list_month"), "category_name"
        )
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("video_id").alias("video_count"),
            F.count_distinct("channel_title").alias("channel_count"),
        )
    )
    monthly_total = F.sum("listing_count").over(
        Window.partitionBy("market", "list_month")
    )
    return category_mix.withColumn(
        "listing_share", F.col("listing_count") / monthly_total
    )
