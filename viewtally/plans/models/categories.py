"""Naive Bayes classification of video categories from title and tag tokens."""

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.readings import latest_reading_agg, list_day
from viewtally.operators.skew import lookup_join
from viewtally.plans.models import DEFAULT_CUTOFF
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.02


def build_labelled_videos(readings: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each video's latest ``words``, its ``first_day`` and its ``known_category_id``.

    ``known_category_id`` is null if the video's category is not in ``categories``.
    """
    videos = materialize(
        readings.filter(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            latest_reading_agg("title", "tags", "category_id"),
            F.min(list_day()).alias("first_day"),
        )
        .select(
            "video_id",
            "first_day",
            "latest.category_id",
            _tokenize(F.concat_ws(" ", "latest.title", "latest.tags")).alias("words"),
        )
    )
    category_lookup = categories.select(
        "category_id", F.col("category_id").alias("known_category_id")
    )
    return lookup_join(
        videos, category_lookup, ["category_id"], "video_id", "left"
    ).drop("category_id")


def predict_categories(videos: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled videos first listed before the cutoff and predict the rest.

    The prediction is null only if the training set is empty.
    """
    is_training = F.col("known_category_id").isNotNull() & (F.col("first_day") < cutoff)
    training_df = videos.filter(is_training)
    inference_df = videos.filter(~is_training)
    if training_df.isEmpty():
        predicted = F.lit(None)
    else:
        stages = [
            StringIndexer(inputCol="known_category_id", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""),
        ]
        # Each task emits a full set of term counts, so coalesce to one partition per core.
        num_cores = videos.sparkSession.sparkContext.defaultParallelism
        indexer, hasher, model = (
            Pipeline(stages=stages).fit(training_df.coalesce(num_cores)).stages
        )
        inference_df = model.transform(hasher.transform(inference_df))
        predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return inference_df.select(
        "video_id",
        "known_category_id",
        predicted.cast("bigint").alias("predicted_category_id"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled holdout videos and the prediction accuracy on them."""
    is_correct = F.col("predicted_category_id") == F.col("known_category_id")
    return predictions.agg(
        F.count("known_category_id").alias("held_out_videos"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def predict_video_category(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict categories from titles and tags to impute those missing from the feed.

    Also logs and writes the accuracy on the labelled holdout set.
    """
    readings = read_table(spark, tables_dir, "video_snapshots")
    videos = build_labelled_videos(
        readings, read_table(spark, tables_dir, "video_categories")
    )
    predictions = materialize(predict_categories(videos, cutoff))
    accuracy = write_table(
        compute_holdout_accuracy(predictions), output_dir or new_output_path(spark)
    )
    _log.info("video categories: %s", accuracy.first().asDict())
    return predictions


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
