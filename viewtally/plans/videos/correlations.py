"""Correlations between views and engagement measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.readings import get_latest_per_video, with_category_name
from viewtally.operators.scans import running_sum, scan_groups
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table

MEASURES = ("views", "likes", "dislikes", "comment_count")

_PAIR_KEYS = ("category_name", "measure_a", "measure_b")


def engagement_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate views, likes, dislikes and comments per category, using each video's latest counts.

    Each pair of measures uses only the videos that have both. ``log_pearson`` is the Pearson
    correlation of ln(1 + x); ``spearman`` uses exact ranks, with ties given their mean rank. Both
    are null if either measure is constant.
    """

    def build_pair(measure_a: str, measure_b: str) -> Column:
        both_valid = (F.col(measure_a) >= 0) & (F.col(measure_b) >= 0)
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.when(both_valid, F.col(measure_a)).alias("a"),
            F.when(both_valid, F.col(measure_b)).alias("b"),
        )

    readings = read_table(spark, tables_dir, "video_snapshots")
    videos = get_latest_per_video(readings, "category_id", *MEASURES)
    categories = read_table(spark, tables_dir, "video_categories")
    videos = materialize(with_category_name(videos, categories, "video_id"))
    pairs = F.array(*(build_pair(*names) for names in combinations(MEASURES, 2)))
    points = videos.select("video_id", "category_name", F.inline(pairs))
    ranked = points
    for value_col in ("a", "b"):
        ranks = _compute_mean_ranks(points, value_col)
        ranked = lookup_join(
            ranked,
            ranks,
            [*_PAIR_KEYS, value_col],
            "video_id",
            "left",
            key_source=points,
        )
    return ranked.groupBy(*_PAIR_KEYS).agg(
        F.count("a").alias("video_count"),
        _correlation(F.log1p("a"), F.log1p("b")).alias("log_pearson"),
        _correlation(F.col("rank_a"), F.col("rank_b")).alias("spearman"),
    )


def _compute_mean_ranks(points: DataFrame, value_col: str) -> DataFrame:
    """Return the mean rank of each distinct value. Ties are aggregated first to avoid hot keys."""
    tie_count = F.col("count")
    value_counts = (
        points.dropna(subset=value_col).groupBy(*_PAIR_KEYS, value_col).count()
    )
    value_counts = scan_groups(
        value_counts, _PAIR_KEYS, [value_col], last_place=running_sum(tie_count)
    )
    return value_counts.select(
        *_PAIR_KEYS,
        value_col,
        (F.col("last_place") - (tie_count - 1) / 2).alias(f"rank_{value_col}"),
    )


def _correlation(x: Column, y: Column) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
