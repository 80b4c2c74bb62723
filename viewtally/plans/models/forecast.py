"""Next-day view forecasts for listed videos.

A video's daily growth (the increase in its log views) decays by a roughly constant factor per day.
The log of next-day growth is therefore approximately linear in the logs of the last two growth
values or, for a video with no growth history, of its age. A single regression fits the weights.
"""

import logging
import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.values import leading_real_date, or_zero, trimmed
from viewtally.operators.readings import aggregate_daily_views
from viewtally.plans.models import DEFAULT_CUTOFF
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)

# A count that changes more than fivefold in a day is treated as an outlier.
_MAX_GROWTH = math.log(5)
_FEATURE_COLUMNS = ("growth", "growth_before", "age", "age_when_new", "days_listed")


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Return views, point-in-time features and ``next_views`` per video and list day.

    ``level`` is the log view count, or the previous list day's value if the count is an outlier.
    """
    video_window = Window.partitionBy("video_id").orderBy("list_day")
    publish_date = F.min(leading_real_date(trimmed(F.col("publish_time")))).alias(
        "published"
    )
    log_views = F.log1p("views")

    def daily_growth(offset: int) -> Column:
        elapsed_days = F.datediff(
            "list_day", F.lag("list_day", offset).over(video_window)
        )
        return (log_views - F.lag(log_views, offset).over(video_window)) / elapsed_days

    # A jump that only reverses the previous day's jump is a recovery, not an outlier.
    is_outlier = (F.abs(daily_growth(1)) > _MAX_GROWTH) & (
        F.abs(daily_growth(2)) > _MAX_GROWTH / 2
    )
    is_listed_next_day = F.lead("list_day").over(video_window) == F.date_add(
        "list_day", 1
    )
    age = F.datediff("list_day", "published")
    features = aggregate_daily_views(readings, publish_date).select(
        "video_id",
        "list_day",
        "views",
        F.when(is_listed_next_day, F.lead("views").over(video_window)).alias(
            "next_views"
        ),
        F.when(is_outlier, F.lag(log_views).over(video_window))
        .otherwise(log_views)
        .alias("level"),
        _plausible_growth_or_null(daily_growth(1)).alias("growth"),
        F.when(age >= 0, age + 1).alias("age"),
        F.row_number().over(video_window).alias("days_listed"),
    )
    return features.withColumns(
        {
            "growth_before": F.coalesce(F.lag("growth").over(video_window), "growth"),
            "age_when_new": F.when(F.col("days_listed") == 1, F.col("age")),
        }
    )


def forecast_views(features: DataFrame, cutoff: date) -> DataFrame:
    """Forecast next-day views for ``build_daily_features`` rows on or after the cutoff.

    Trains on rows whose next day is before the cutoff. If the training set is empty, falls back
    to a no-change forecast.
    """
    columns = {f"log_{name}": or_zero(F.log(name)) for name in _FEATURE_COLUMNS}
    columns |= {f"lacks_{name}": F.col(name).isNull() for name in _FEATURE_COLUMNS}
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    features = assembler.transform(features.withColumns(columns))
    training_df = (
        features.filter(F.date_add("list_day", 1) < cutoff)
        .withColumn(
            "label",
            F.log(_plausible_growth_or_null(F.log1p("next_views") - F.col("level"))),
        )
        .dropna(subset="label")
    )
    inference_df = features.filter(F.col("list_day") >= cutoff)
    if training_df.isEmpty():
        predicted = F.col("views").cast("double")
    else:
        inference_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training_df)
            .transform(inference_df)
        )
        predicted = F.expm1(
            F.col("level") + F.least(F.exp("prediction"), F.lit(_MAX_GROWTH))
        )
    return inference_df.select(
        "video_id",
        "list_day",
        "views",
        "next_views",
        predicted.alias("predicted_views"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the median absolute log error of the forecast and of a no-change baseline."""

    def median_log_error(forecast_column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.log1p(forecast_column) - F.log1p("next_views")), 0.5
        )

    return forecasts.agg(
        F.count("next_views").alias("scored_days"),
        median_log_error("predicted_views").alias("forecast_error"),
        median_log_error("views").alias("no_change_error"),
    )


def forecast_next_day_views(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast next-day views for every listed video to identify those still growing.

    Also logs and writes the forecast error alongside that of a no-change baseline.
    """
    features = materialize(
        build_daily_features(read_table(spark, tables_dir, "video_snapshots"))
    )
    forecasts = forecast_views(features, cutoff)
    errors = write_table(
        compute_forecast_errors(forecasts), output_dir or new_output_path(spark)
    )
    _log.info("next-day views: %s", errors.first().asDict())
    return forecasts


def _plausible_growth_or_null(growth: Column) -> Column:
    return F.when((growth > 0) & (growth <= _MAX_GROWTH), growth)
