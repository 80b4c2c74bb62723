"""Model tests. Predictions are evaluated on held-out data; corrupted counts are synthetic."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    make_snapshot,
    collect_sorted_rows,
    run_sql,
)
from viewtally.operators.readings import list_day
from viewtally.plans.channels.leaders import top_channels_by_gained_views
from viewtally.plans.models.categories import predict_video_category
from viewtally.plans.models.forecast import (
    forecast_next_day_views,
    forecast_views,
    build_daily_features,
)
from viewtally.plans.models.segments import cluster_channels
from viewtally.plans.models.suspect_counts import flag_suspect_view_counts
from viewtally.sources.tables import read_table

APRIL = 31 * 24


def test_forecast_halves_naive_baseline_error(spark, data_dir, output_dir):
    rows = collect_sorted_rows(
        forecast_next_day_views(spark, str(data_dir / "sf0.01"), output_dir)
    )
    log_views = [
        [math.log1p(count) for count in row[2:]] for row in rows if row[3] is not None
    ]
    error = median(abs(predicted - actual) for _, actual, predicted in log_views)
    baseline_error = median(abs(current - actual) for current, actual, _ in log_views)
    assert error <= baseline_error / 2
    metrics = spark.read.parquet(output_dir).first()
    assert tuple(metrics) == pytest.approx(
        (len(log_views), error, baseline_error), rel=0.02
    )


def test_forecast_learns_decaying_growth_and_is_robust_to_spikes(spark, tables):
    rng = random.Random(2)
    rows = [
        make_snapshot(-1, video_id=None),
        make_snapshot(-2, APRIL, views=None),
        make_snapshot(-3, views=-1),
    ]
    for video in range(200):
        start_day = rng.randrange(45)
        views = rng.randrange(10**4, 10**6)
        growth = rng.uniform(0.1, 1)
        for day in range(8):
            reported_views = int(views) * (10 if day == 4 and video % 20 == 0 else 1)
            rows.append(
                make_snapshot(
                    len(rows),
                    24 * (start_day + day),
                    video_id=f"v{video}",
                    views=reported_views,
                )
            )
            views *= math.exp(growth * 0.7**day)
    result = collect_sorted_rows(
        forecast_next_day_views(spark, tables(video_snapshots=rows + rows[::7]))
    )
    labelled = [row[2:] for row in result if row[3] is not None]
    assert (
        median(abs(math.log(predicted / actual)) for _, actual, predicted in labelled)
        < 0.02
    )
    post_spike_ratios = [
        predicted / actual
        for current, actual, predicted in labelled
        if current > actual
    ]
    assert post_spike_ratios and all(0.5 < ratio < 2 for ratio in post_spike_ratios)


def test_forecast_does_not_leak_future_data(spark, data_dir):
    snapshots_df = read_table(spark, str(data_dir / "sf0.01"), "video_snapshots")
    as_of_date = date(2024, 4, 10)
    with_future_df, without_future_df = (
        forecast_views(build_daily_features(df), date(2024, 4, 1)).drop("next_views")
        for df in (snapshots_df, snapshots_df.filter(list_day() <= as_of_date))
    )
    assert_same_rows(
        collect_sorted_rows(with_future_df.filter(F.col("list_day") <= as_of_date)),
        collect_sorted_rows(without_future_df),
    )


@pytest.mark.parametrize("history", [[], [100, 150], [100, 200, 400, 0, 5, 2**62]])
def test_forecast_is_finite_with_little_or_no_training_data(spark, tables, history):
    rows = [
        make_snapshot(n, 24 * n, video_id="old", views=views)
        for n, views in enumerate(history)
    ]
    holdout_views = {0: 0, 1: 7, 1.5: 2**63 - 1, 2: 3, 4: 9, 5: None}
    rows += [
        make_snapshot(99 + n, APRIL + 24 * day, views=holdout_views[day])
        for n, day in enumerate(holdout_views)
    ]
    result = collect_sorted_rows(
        forecast_next_day_views(spark, tables(video_snapshots=rows))
    )
    assert [row[2:4] for row in result] == [
        (0, 2**63 - 1),
        (2**63 - 1, 3),
        (3, None),
        (9, None),
    ]
    assert all(0 <= row[4] < math.inf for row in result)


def test_category_classifier_beats_majority_class_baseline(spark, data_dir, output_dir):
    rows = collect_sorted_rows(
        predict_video_category(spark, str(data_dir / "sf0.01"), output_dir)
    )
    labelled = [row[1:] for row in rows if row[1] is not None]
    accuracy = sum(actual == predicted for actual, predicted in labelled) / len(
        labelled
    )
    baseline_accuracy = max(Counter(actual for actual, _ in labelled).values()) / len(
        labelled
    )
    assert accuracy >= baseline_accuracy + 0.25
    metrics = spark.read.parquet(output_dir).first()
    assert tuple(metrics) == pytest.approx((len(labelled), accuracy))


@pytest.mark.parametrize(
    ("listed", "expected"),
    [
        (
            [-1, 2**60 + 1],
            [("bare", None, -1), ("new", -1, 2**60 + 1), ("odd", None, -1)],
        ),
        ([9], [(video, None, 9) for video in ("a", "b", "bare", "c", "new")]),
        ([], [(video, None, None) for video in ("a", "b", "bare", "c", "new", "odd")]),
    ],
)
def test_category_classifier_trains_only_on_valid_labels_before_cutoff(
    spark, tables, listed, expected
):
    rows = [
        make_snapshot(1, 0, video_id="a", title="goal", category_id=9),
        make_snapshot(2, APRIL, video_id="a", title="soup", category_id=-1),
        make_snapshot(
            3, 0, video_id="b", title=None, tags='"goal"', category_id=2**60 + 1
        ),
        make_snapshot(4, 0, video_id="c", title="soup", category_id=-1),
        make_snapshot(5, APRIL, video_id="new", title="GOAL!", category_id=-1),
        make_snapshot(6, 0, video_id="odd", title="Soup", category_id=9),
        make_snapshot(7, 0, video_id="bare", title=None),
        make_snapshot(8, 0, video_id=None),
    ]
    tables_dir = tables(
        video_snapshots=rows, video_categories=[(n, None) for n in listed]
    )
    assert collect_sorted_rows(predict_video_category(spark, tables_dir)) == expected


def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = collect_sorted_rows(cluster_channels(spark, str(data_dir / "sf0.01")))
    features = np.log1p([row[1:4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row[4] for row in rows])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array([features[cluster_ids == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= (features**2).sum() / 2
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_clustering_separates_five_channel_profiles(spark, tables):
    rows = [make_snapshot(-1, video_id=None), make_snapshot(-2, views=-1)]
    expected = []
    for cluster_id, (num_videos, num_days) in enumerate(
        [(1, 1), (9, 1), (1, 9), (9, 9), (3, 3)]
    ):
        for channel in range(40 if cluster_id == 0 else 6):
            title = f"{cluster_id}-{channel}"
            views = 10 ** (cluster_id + 3) + channel
            expected.append((title, num_videos, views, num_days, cluster_id))
            for video, day in product(range(num_videos), range(num_days)):
                columns = {
                    "video_id": f"{title}-{video}",
                    "channel_title": title,
                    "views": views,
                }
                rows.append(make_snapshot(len(rows), 24 * day, **columns))
    result = cluster_channels(spark, tables(video_snapshots=rows + rows[::5]))
    assert collect_sorted_rows(result) == sorted(expected)


def test_channels_with_identical_features_share_a_cluster(spark, tables):
    rows = [
        make_snapshot(
            10 * n + step,
            20 * step,
            video_id=f"v{n}",
            channel_title=title,
            views=7 + step,
        )
        for n, title in enumerate(["A", " A", "", "", None, "UNKNOWN"])
        for step in range(3)
    ]
    result = collect_sorted_rows(
        cluster_channels(spark, tables(video_snapshots=rows + rows[:2]))
    )
    assert result == [(title, 2, 9.0, 2.0, 0) for title in ("", "A", "UNKNOWN")]


def test_flags_injected_anomalies_without_false_positives(spark, tables):
    rng = random.Random(11)
    rows, expected_reasons = [], {}
    for video in range(300):
        views = 10 ** rng.uniform(3, 6)
        growth = rng.uniform(0.2, 0.9)
        likes_per_view = 0.03
        anomaly_day = rng.randrange(1, 16)
        for day in range(8):
            anomalies = dict(
                inflated=views * 20, collapsed=0, negative=-1, falling=views * 0.9
            )
            views *= math.exp(growth * 0.75**day)
            reported_views = views
            if day == anomaly_day:
                expected_reasons[len(rows)], reported_views = rng.choice(
                    list(anomalies.items())
                )
            likes = None if video % 10 == 0 and day < 7 else int(views * likes_per_view)
            rows.append(
                make_snapshot(
                    len(rows),
                    24 * day,
                    video_id=f"v{video}",
                    views=int(reported_views),
                    likes=likes,
                )
            )
    result = flag_suspect_view_counts(spark, tables(video_snapshots=rows + rows[:50]))
    result_rows = collect_sorted_rows(result.select("snapshot_id", "reason"))
    assert len(result_rows) == len(rows)
    assert {
        snapshot_id: reason for snapshot_id, reason in result_rows if reason
    } == expected_reasons


def collect_flag_reasons(spark, tables, *view_series):
    """Return anomaly reasons keyed by (video index, day) for daily view counts with null likes."""
    rows = [
        make_snapshot(
            1000 * video + day, 24 * day, video_id=f"v{video}", views=int(views)
        )
        for video, counts in enumerate(view_series)
        for day, views in enumerate(counts)
        if views is not None
    ]
    result = flag_suspect_view_counts(spark, tables(video_snapshots=rows)).filter(
        "is_suspect"
    )
    return {divmod(row.snapshot_id, 1000): row.reason for row in result.collect()}


def test_flags_large_anomalies_on_first_or_last_day_without_likes(spark, tables):
    baseline = [100_000 + 25_000 * day for day in range(5)]
    anomalies = list(
        product((0, 4), [(10, "inflated"), (0.1, "collapsed"), (0, "collapsed")])
    )
    anomalous_series = [
        [*baseline[:day], baseline[day] * factor, *baseline[day + 1 :]]
        for day, (factor, _) in anomalies
    ]
    expected = {(n, day): reason for n, (day, (_, reason)) in enumerate(anomalies)}
    two_day_series = [[100_000, 1_250_000], [100_000, 0], [0, 125_000]]
    expected |= {(6, 1): "inflated", (7, 1): "collapsed", (8, 0): "collapsed"}
    assert (
        collect_flag_reasons(
            spark, tables, *anomalous_series, *two_day_series, *[baseline] * 30
        )
        == expected
    )


def test_expected_growth_is_learned_for_all_video_ages(spark, tables):
    steady = [1000 * 1.1**day for day in range(90)]
    sparse = [
        views if day in (0, 40, 60, 80) else None for day, views in enumerate(steady)
    ]
    stalled = [*sparse[:80], steady[60]]
    assert collect_flag_reasons(spark, tables, steady, steady, sparse, stalled) == {
        (3, 80): "collapsed"
    }


def test_month_end_spike_does_not_change_ranking(spark, tables):
    daily_gains = {"A": 3000, "B": 2000, "C": 1000}
    rows = [
        make_snapshot(
            10 * gain + n, APRIL + 24 * (n - 5), video_id=name, channel_title=name
        )
        | {"views": (100_000 + gain * n) * (10 if (name, n) == ("C", 4) else 1)}
        for name, gain in daily_gains.items()
        for n in range(5)
    ]
    march = date(2024, 3, 1)
    assert collect_sorted_rows(
        top_channels_by_gained_views(spark, tables(video_snapshots=rows * 2))
    ) == [
        (march, 1, "A", 12_000, 0),
        (march, 2, "B", 8000, 0),
        (march, 3, "C", 3000, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_anomaly_detection_evaluates_each_edge_case_snapshot_once(spark, awkward_dir):
    eligible_snapshots_sql = (
        "video_snapshots WHERE video_id IS NOT NULL AND views IS NOT NULL"
    )
    expected = run_sql(
        awkward_dir, f"SELECT DISTINCT snapshot_id FROM {eligible_snapshots_sql}"
    )
    result = collect_sorted_rows(flag_suspect_view_counts(spark, awkward_dir))
    assert [row[:1] for row in result] == collect_sorted_rows(expected)
