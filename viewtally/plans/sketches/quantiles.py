"""Approximate quantiles of view counts, using KLL sketches (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.values import month_text
from viewtally.operators.records import filter_with_publish_date, read_report_values
from viewtally.operators.skew import task_group

PERCENTILES = (25, 50, 75, 90, 99)

# This size gives a normalised rank error of at most about 0.07%, with 99% confidence.
_SKETCH_SIZE = 4096


def approx_view_quantiles(
    spark: SparkSession, tables_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate view count percentiles per publish month, without sorting the lines.

    The sketches store 64-bit integers, so every estimate is a value present in the input.
    """
    values = filter_with_publish_date(
        read_report_values(spark, tables_dir, "publish_date", "stated_views")
    )
    sketches = (
        values.filter(F.col("stated_views") >= 0)
        .groupBy(month_text(F.col("publish_date")).alias("publish_month"), task_group())
        .agg(F.kll_sketch_agg_bigint("stated_views", _SKETCH_SIZE).alias("sketch"))
        .groupBy("publish_month")
        .agg(F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    monthly_quantiles = sketches.select(
        "publish_month",
        F.kll_sketch_get_n_bigint("sketch").alias("line_count"),
        F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("estimates"),
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return monthly_quantiles.select(
        "*", estimates.alias("percentile", "estimated_views")
    ).select("publish_month", "percentile", "line_count", "estimated_views")
