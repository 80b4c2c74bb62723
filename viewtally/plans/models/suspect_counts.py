"""Outlier detection for view counts.

Each count is compared with three estimates. Two are extrapolated from the video's previous and
next list days along the feed's baseline growth curve. The third is the reading's likes times the
video's baseline views per like. Baselines and tolerances are derived from medians and quartiles,
which are robust to outliers.

Where several estimates exist, a count must deviate from two of them, so an outlier's valid
neighbours are not flagged. On a first or last day with hidden likes, the second-nearest day
provides the second estimate. Throughout this module, a "level" is the logarithm of a count.
"""

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.operators.readings import list_day, deduplicate_readings
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table

# Growth is fitted per age band. Bands are log-spaced, so even centuries need fewer than 100.
_BANDS_PER_DOUBLING = 4
# In a band with fewer day-over-day samples than this, one outlier could determine the quartiles.
_MIN_STEPS = 8
# The tolerance is this many interquartile ranges, with a minimum of a factor of two.
_IQR_MULTIPLIER = 3.0
_MIN_TOLERANCE = math.log(2)
# Counts are cumulative, but markets capture them at different times, so a small decrease is noise.
_MAX_LOG_DECREASE = math.log(1.01)


class Normal(NamedTuple):
    """Baseline for a metric: its median and the allowed deviation from it."""

    median: float = 0.0
    tolerance: float = _MIN_TOLERANCE

    @classmethod
    def of(cls, quartiles: list[float] | None) -> "Normal":
        if not quartiles:
            return cls()
        q1, median, q3 = quartiles
        return cls(median, max(_MIN_TOLERANCE, _IQR_MULTIPLIER * (q3 - q1)))


class GrowthCurve:
    """Baseline daily growth in log views by age (days since a video's first listing)."""

    def __init__(self, daily_levels: DataFrame):
        consecutive_days = daily_levels.filter(F.col("before.age") == F.col("age") - 1)
        growth_quartiles = _quartiles(F.col("level") - F.col("before.level"))
        band_stats = (
            consecutive_days.groupBy(self._band(F.col("age")))
            .agg(growth_quartiles, F.count("*"))
            .collect()
        )
        baselines = {
            band: self._normal(quartiles, count)
            for band, quartiles, count in band_stats
        }
        # An extra zero-growth band covers all ages beyond the observed bands.
        bands = range(max(baselines, default=0) + 2)
        self._normals = [baselines.get(band, Normal()) for band in bands]
        self._ages_before = [
            math.ceil(2 ** (band / _BANDS_PER_DOUBLING) - 1.5) for band in bands
        ]

    def growth_until(self, age: Column) -> Column:
        """Return the expected cumulative growth in log views from first listing to ``age``."""
        rates = [baseline.median for baseline in self._normals]
        widths = (end - start for start, end in pairwise(self._ages_before))
        growth_before_band = [
            0.0,
            *accumulate(width * rate for width, rate in zip(widths, rates)),
        ]
        days_in_band = age - self._of_band(self._ages_before, age)
        return self._of_band(growth_before_band, age) + days_in_band * self._of_band(
            rates, age
        )

    def tolerance_at(self, age: Column) -> Column:
        """Return the allowed deviation from baseline growth between ``age - 1`` and ``age``."""
        return self._of_band([baseline.tolerance for baseline in self._normals], age)

    def _of_band(self, values: list[float], age: Column) -> Column:
        return F.get(F.lit(values), F.least(self._band(age), F.lit(len(values) - 1)))

    @staticmethod
    def _normal(quartiles: list[float], sample_count: int) -> Normal:
        baseline = Normal.of(quartiles)
        clamped = Normal(min(max(baseline.median, 0.0), _MIN_TOLERANCE))
        return baseline if sample_count >= _MIN_STEPS else clamped

    @staticmethod
    def _band(age: Column) -> Column:
        return F.greatest(
            F.floor(_BANDS_PER_DOUBLING * F.log2(age + 0.5)), F.lit(0)
        ).cast("int")


def flag_suspect_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return ``expected_views``, ``reason`` and ``is_suspect`` per reading with a video and views.

    ``reason`` is ``negative``, ``inflated``, ``collapsed`` or ``falling``, or null if the count
    looks valid. ``expected_views`` is the count clamped to the range of the estimates, or null if
    there are none. ``columns`` names additional input columns to pass through.
    """
    non_null_readings = readings.dropna(subset=["video_id", "views"])
    columns = ("captured_at", "market", "video_id", "views", *columns)
    level = F.when(F.col("views") >= 0, F.log1p("views"))
    readings = materialize(
        deduplicate_readings(non_null_readings, *columns, "likes").select(
            "*",
            list_day(),
            level.alias("level"),
            F.when(F.col("likes") > 0, F.log("likes")).alias("like_level"),
        )
    )
    with_estimates = _with_likes_estimate(
        _with_neighbour_day_estimates(readings), readings
    )

    estimates = [F.col(name) for name in ("before", "after", "by_likes")]
    estimates.append(F.when(F.col("by_likes").isNull(), F.col("beyond")))
    level = F.col("level")
    deviations = [
        (level - estimate["expected"]) / estimate["tolerance"] for estimate in estimates
    ]
    high_votes = sum(F.when(deviation > 1, 1).otherwise(0) for deviation in deviations)
    low_votes = sum(F.when(deviation < -1, 1).otherwise(0) for deviation in deviations)
    estimate_count = sum(estimate.isNotNull().cast("int") for estimate in estimates)
    required_votes = F.when(estimate_count == 1, 1).otherwise(2)
    # With only two days, either could be wrong. Assume inflation (more common) unless views is 0.
    can_flag_low = (
        (estimate_count > 1) | F.col("by_likes").isNotNull() | (F.col("views") == 0)
    )
    reason = (
        F.when(F.col("views") < 0, "negative")
        .when(high_votes >= required_votes, "inflated")
        .when((low_votes >= required_votes) & can_flag_low, "collapsed")
        .when(
            (F.col("level_before") - level).between(_MAX_LOG_DECREASE, _MIN_TOLERANCE),
            "falling",
        )
    )
    expected_levels = [estimate["expected"] for estimate in estimates]
    lower_bound = F.least(*expected_levels)
    upper_bound = F.greatest(*expected_levels)
    expected = F.when(
        lower_bound.isNotNull(), F.least(upper_bound, F.greatest(lower_bound, level))
    )
    return with_estimates.select(
        "snapshot_id",
        *columns,
        F.expm1(expected).alias("expected_views"),
        reason.alias("reason"),
    ).withColumn("is_suspect", F.col("reason").isNotNull())


def flag_suspect_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag view counts that look inflated or corrupt so that rankings can exclude them."""
    return flag_suspect_readings(read_table(spark, tables_dir, "video_snapshots"))


def _with_neighbour_day_estimates(readings: DataFrame) -> DataFrame:
    """Add the ``before``, ``after`` and ``beyond`` estimates and the unadjusted ``level_before``.

    ``beyond`` uses the second-nearest day and is only set on a video's first or last day. Zero
    counts are excluded from the estimates.
    """
    video_window = Window.partitionBy("video_id").orderBy("list_day")
    day = F.when(F.col("level").isNotNull(), F.struct("age", "level"))

    def neighbour(window_function: str, offset: int) -> Column:
        return F.expr(f"{window_function}(day, {offset}) IGNORE NULLS").over(
            video_window
        )

    daily_levels = materialize(
        readings.filter(F.col("level").isNotNull())
        .groupBy("video_id", "list_day")
        .agg(_median(F.when(F.col("views") > 0, F.col("level"))).alias("level"))
        .withColumn("age", F.datediff("list_day", F.min("list_day").over(video_window)))
        .withColumn("day", day)
        .withColumns(
            {
                "before": neighbour("lag", 1),
                "after": neighbour("lead", 1),
                "beyond": F.coalesce(neighbour("lag", 2), neighbour("lead", 2)),
            }
        )
    )
    curve = GrowthCurve(daily_levels)

    def estimate_from(name: str) -> Column:
        age = F.col("age")
        neighbour_age = F.col(f"{name}.age")
        expected = (
            F.col(f"{name}.level")
            + curve.growth_until(age)
            - curve.growth_until(neighbour_age)
        )
        return _estimate_struct(
            expected, curve.tolerance_at(F.least(age, neighbour_age) + 1)
        )

    is_boundary_day = F.col("before").isNull() | F.col("after").isNull()
    estimates = daily_levels.select(
        "video_id",
        "list_day",
        F.col("before.level").alias("level_before"),
        estimate_from("before").alias("before"),
        estimate_from("after").alias("after"),
        F.when(is_boundary_day, estimate_from("beyond")).alias("beyond"),
    )
    return lookup_join(
        readings, estimates, ["video_id", "list_day"], "snapshot_id", "left"
    )


def _with_likes_estimate(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the ``by_likes`` estimate.

    A video's baseline is its median views per like. With only two readings, the ratio closer to
    the feed-wide median is used. With a single reading, the feed-wide median itself is used.
    """
    log_views_per_like = F.col("level") - F.col("like_level")
    video_stats = materialize(
        readings.filter(log_views_per_like.isNotNull())
        .groupBy("video_id")
        .agg(
            _quartiles(log_views_per_like).alias("quartiles"),
            F.count("*").alias("readings"),
        )
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    reading_count = F.col("readings")
    feed_quartiles, median_iqr = video_stats.agg(
        _quartiles(median), _median(F.when(reading_count > 2, q3 - q1))
    ).first()
    feed_baseline = Normal.of(feed_quartiles)
    video_tolerance = max(_MIN_TOLERANCE, _IQR_MULTIPLIER * (median_iqr or 0.0))

    closest_to_feed = F.when((q1 + q3) / 2 < feed_baseline.median, q3).otherwise(q1)
    baseline = F.when(reading_count > 2, median).otherwise(closest_to_feed)
    video_baselines = video_stats.filter(reading_count > 1).select(
        "video_id", baseline.alias("per_like")
    )
    df = lookup_join(
        df, video_baselines, ["video_id"], "snapshot_id", "left", key_source=readings
    )
    video_estimate = _estimate_struct(
        F.col("like_level") + F.col("per_like"), F.lit(video_tolerance)
    )
    feed_estimate = _estimate_struct(
        F.col("like_level") + feed_baseline.median, F.lit(feed_baseline.tolerance)
    )
    return df.withColumn("by_likes", F.coalesce(video_estimate, feed_estimate))


def _estimate_struct(expected: Column, tolerance: Column) -> Column:
    estimate = F.struct(
        F.greatest(expected, F.lit(0.0)).alias("expected"), tolerance.alias("tolerance")
    )
    return F.when(expected.isNotNull(), estimate)


def _quartiles(value: Column) -> Column:
    return F.percentile_approx(value, [0.25, 0.5, 0.75], 1000)


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1000)
