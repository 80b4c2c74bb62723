"""K-means segmentation of channels by video count, mean views and mean days listed."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.readings import (
    channel_name,
    filter_valid_views,
    latest_reading_agg,
    list_day,
)
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table

_FEATURE_COLUMNS = ("video_count", "mean_views", "mean_days")
_MAX_STARTS = 5
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def build_channel_profiles(readings: DataFrame) -> DataFrame:
    """Return each channel's ``video_count``, ``mean_views`` and ``mean_days`` listed."""
    videos = (
        filter_valid_views(readings)
        .groupBy("video_id")
        .agg(
            latest_reading_agg("channel_title", "views"),
            F.size(F.collect_set(list_day())).alias("days"),
        )
        .select("latest.*", "days")
    )
    return videos.groupBy(channel_name()).agg(
        F.count("*").alias("video_count"),
        F.avg("views").alias("mean_views"),
        F.avg("days").alias("mean_days"),
    )


def segment_channels(profiles: DataFrame, segments: int) -> DataFrame:
    """Add each channel's ``segment``, numbered from 0 in ascending order of mean views.

    Features are log-transformed and standardised so that neither their scale nor a few very
    large channels dominate the clustering.
    """
    profiles = materialize(profiles)
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stat_aggs = (
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features
    )
    channel_count, *feature_stats = profiles.agg(F.count("*"), *stat_aggs).first()
    if not channel_count:
        return profiles.withColumn("segment", F.lit(0))
    standardised = (
        (feature - mean) / stddev if stddev > _MIN_SPREAD else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    total_sum_of_squares = channel_count * sum(
        stddev > _MIN_SPREAD for _, stddev in feature_stats
    )
    model = _fit_kmeans(points, segments, total_sum_of_squares)
    centroid_views = [
        centroid[_FEATURE_COLUMNS.index("mean_views")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_views = sorted(
        range(len(centroid_views)), key=centroid_views.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_views), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(points).select(*profiles.columns, segment.alias("segment"))


def cluster_channels(
    spark: SparkSession, tables_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster channels into peer groups so each can be compared with similar channels."""
    profiles = build_channel_profiles(read_table(spark, tables_dir, "video_snapshots"))
    return segment_channels(profiles, segments)


def _fit_kmeans(
    points: DataFrame, segments: int, total_sum_of_squares: float
) -> KMeansModel:
    """Fit k-means with up to ``_MAX_STARTS`` seeds and return the best model.

    Stops early once a model has no empty clusters and explains at least half of
    ``total_sum_of_squares``, the points' summed squared distance from their overall mean.
    """

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return len(model.clusterCenters()) - non_empty_count, model.summary.trainingCost

    models = []
    for seed in range(_MAX_STARTS):
        models.append(KMeans(k=segments, seed=seed, maxIter=200, tol=0.005).fit(points))
        if selection_key(models[-1]) <= (0, total_sum_of_squares / 2):
            break
    return min(models, key=selection_key)
