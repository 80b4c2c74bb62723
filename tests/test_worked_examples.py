"""Test analysis jobs on small synthetic inputs against hand-calculated results."""

from datetime import date
from math import log1p
from statistics import correlation

import pytest

from tests.support.tables import (
    HEADER,
    assert_same_rows,
    timestamp_at,
    line,
    make_numbered_rows,
    make_snapshot,
    collect_sorted_rows,
)
from viewtally.plans.channels import identity, leaders, scorecards
from viewtally.plans.exports import deliveries, inspection, quoted_times
from viewtally.plans.monitoring import arrivals
from viewtally.plans.publishing import periods
from viewtally.plans.reports import rankings
from viewtally.plans.videos import correlations, lifecycle, popularity, spread

FIRST, SECOND, THIRD = (f"2024-01-0{day}" for day in (1, 2, 3))
CATEGORIES = [(1, "Music"), (2, "Music"), (3, None)]


def march(day):
    return date(2024, 3, day)


def make_daily_snapshot(video_id, day=1, **columns):
    """Return snapshot fields for midnight on a day of March 2024; days past 31 roll over."""
    return {"video_id": video_id, "captured": 24 * (day - 1)} | columns


@pytest.fixture
def on_lines(spark, tables):
    """Return a function that runs a job on one file containing a header and the given lines."""
    return lambda job, *lines, **options: collect_sorted_rows(
        job(
            spark, tables(export_lines=make_numbered_rows(1, HEADER, *lines)), **options
        )
    )


@pytest.fixture
def on_feed(spark, tables):
    """Return a function that runs a job on the given snapshots, with each one duplicated."""

    def run_job(job, *snapshots, **options):
        rows = [make_snapshot(n, **columns) for n, columns in enumerate(snapshots)]
        tables_dir = tables(video_snapshots=rows * 2, video_categories=CATEGORIES)
        return collect_sorted_rows(job(spark, tables_dir, **options))

    return run_job


def test_date_ranking_breaks_ties_lexicographically(on_lines):
    times = [SECOND, FIRST, "9999-99-99", "9999-99-99T1", "soon"]
    assert on_lines(
        rankings.publish_date_ranking_full, *(line(time=time) for time in times)
    ) == [
        (FIRST, 1, 2),
        (SECOND, 1, 3),
        ("9999-99-99", 2, 1),
    ]


def test_top_dates_and_channels_are_limited_to_k_despite_ties(on_lines):
    lines = [line(channel, THIRD, 5) for channel in "CBA"] + [line("Z", THIRD, 3)] * 2
    lines += [line("A", FIRST, -1)] * 2 + [line("A", SECOND, 2**63 - 1)] * 2
    assert on_lines(rankings.top_channels_on_top_dates, *lines, k=2) == [
        (1, THIRD, 1, "Z", 6),
        (1, THIRD, 2, "A", 5),
        (2, FIRST, 1, "A", -2),
    ]


def test_repeated_video_does_not_inflate_date_rank(on_lines):
    lines = [line(time=FIRST)] * 4 + [
        line(time=SECOND, video_id=video_id) for video_id in ("a", "A", "")
    ]
    ranking = on_lines(
        rankings.top_dates_by_distinct_videos, *lines, line(time=THIRD), k=2
    )
    assert ranking == [(1, SECOND, 2, 3), (2, FIRST, 1, 4)]


def test_normalization_loss_counts_only_lines_with_changed_views(on_lines):
    quoted_time = f'"{FIRST}T10"'
    lines = [
        line("A", quoted_time, 7),
        line("A", views=5),
        line("B", quoted_time, 0),
        line("C"),
    ]
    assert on_lines(quoted_times.normalization_loss_by_channel, *lines) == [
        ("A", 1, 12, 5)
    ]


def test_field_profile_ignores_quotes_and_padding(on_lines):
    assert on_lines(
        inspection.profile_export_fields, '" 7",😂é', "7,,x", "", f"{2**63}"
    ) == [
        (0, 4, 1, 2, 3, 19),
        (1, 2, 1, 0, 2, 2),
        (2, 1, 0, 0, 1, 1),
    ]


def test_resent_file_detection_requires_same_lines_in_same_order(spark, tables):
    lines = (
        make_numbered_rows(1, "a", "b")
        + make_numbered_rows(2, "b", "a")
        + make_numbered_rows(3, "a", "b", "b")
    )
    lines += [
        (4, 10, "a"),
        (4, 30, "b"),
        *make_numbered_rows(5, "a", "b"),
        *make_numbered_rows(6, "ab", ""),
    ]
    resent_df = deliveries.find_resent_files(spark, tables(export_lines=lines))
    assert collect_sorted_rows(resent_df) == [(4, 1, 2), (5, 1, 2)]


def test_redelivered_file_is_diffed_against_previous_delivery(spark, tables):
    tables_dir = tables(
        export_lines=make_numbered_rows(3, "a", "a", "b")
        + make_numbered_rows(1, "c", "a", "c")
        + make_numbered_rows(4, "a"),
        export_files=[
            (3, "x", None, timestamp_at(0)),
            (1, "x", None, timestamp_at(1)),
            (2, "x", None, timestamp_at(1)),
        ],
    )
    diff_df = deliveries.diff_redelivered_files(spark, tables_dir)
    assert collect_sorted_rows(diff_df) == [(1, 3, 1, 2, 2), (2, 1, 0, 0, 3)]


def test_rollup_counts_distinct_videos_per_period(on_lines):
    max_int64 = 2**63 - 1
    lines = [
        line("A", FIRST, max_int64),
        line("A", FIRST, 3),
        line("B", FIRST, -5, video_id=""),
    ]
    assert on_lines(
        periods.publish_calendar_rollup, *lines, line("A", "2024-02-01", 1), "x"
    ) == [
        ("all", "all", 4, 1, 2, max_int64 - 1),
        ("day", FIRST, 3, 1, 2, max_int64 - 2),
        ("day", "2024-02-01", 1, 1, 1, 1),
        ("month", "2024-01", 3, 1, 2, max_int64 - 2),
        ("month", "2024-02", 1, 1, 1, 1),
        ("year", "2024", 4, 1, 2, max_int64 - 1),
    ]


def test_rolling_counts_fill_date_gaps_across_leap_day(on_lines):
    times = ["2024-02-23", "2024-02-23", "2024-02-30", "2024-03-01", "1899-12-31"]
    assert on_lines(
        periods.publish_date_rolling_counts, *(line(time=time) for time in times)
    ) == [
        (date(2024, 2, 23), 2, 2, 2),
        *((date(2024, 2, day), 0, 2, 2) for day in range(24, 30)),
        (march(1), 1, 1, 3),
    ]


def test_utc_offset_shifts_publish_time_across_midnight(on_feed):
    buckets = on_feed(
        periods.publish_weekday_hour,
        make_daily_snapshot("a", publish_time=f"{FIRST}T00:30:00+01:00", views=1),
        make_daily_snapshot("b", publish_time=" 2023-12-31T23:59:59.5Z", views=4),
        make_daily_snapshot("c", publish_time=FIRST),
    )
    assert len(buckets) == 168
    assert [bucket for bucket in buckets if bucket[2:] != (0, None)] == [
        (7, 23, 2, 2.5)
    ]


def test_median_publish_gap_averages_middle_values_for_even_count(on_lines):
    lines = [line("A", f"2024-03-{day:02}") for day in (1, 1, 2, 4, 9, 19)]
    lines += [line("B", "2024-03-07"), line("C", "2024-02-30")]
    assert on_lines(scorecards.channel_publish_cadence, *lines) == [
        ("A", 5, march(1), march(19), 3.5, 10),
        ("B", 1, march(7), march(7), None, None),
    ]


def test_most_frequent_title_variant_is_canonical(on_lines):
    lines = [
        line("é b", views=1),
        line("é b", views=2),
        line("É  B", views=50),
        line("Alone"),
    ]
    assert on_lines(
        identity.channel_title_variants, *lines, line("x", views=4), line("X")
    ) == [
        ("x", 2, "X", 100, 104),
        ("é b", 2, "é b", 3, 53),
    ]


def test_date_gaps_for_unknown_market_are_flagged_separately(spark, tables):
    def make_trending_rows(file_id, *days):
        return make_numbered_rows(
            file_id, *(line(trending_date=f"24.{day:02}.03") for day in days)
        )

    tables_dir = tables(
        export_lines=make_trending_rows(1, 1, 2)
        + make_trending_rows(2, 5, 7, 32)
        + make_trending_rows(3, 1, 3),
        export_files=[(1, "a", "XA", timestamp_at(0)), (2, "b", "XA", timestamp_at(0))],
    )
    assert collect_sorted_rows(arrivals.missing_list_days(spark, tables_dir)) == [
        ("UNKNOWN", march(2), march(2), 1, False),
        ("XA", march(3), march(4), 2, True),
        ("XA", march(6), march(6), 1, True),
    ]


def test_feed_delay_rounds_up_to_whole_hours(on_feed):
    snapshots = (
        make_daily_snapshot("a", received=hours) for hours in (-1, 0.5, 1, 1.01)
    )
    expected = [("XA", 0, 1, 0.25), ("XA", 1, 2, 0.75), ("XA", 2, 1, 1.0)]
    assert on_feed(arrivals.feed_delay_profile, *snapshots) == expected


def test_video_is_attributed_to_channel_of_latest_snapshot(on_feed):
    snapshots = [
        make_daily_snapshot("a", 1, views=50, channel_title="Old"),
        make_daily_snapshot("a", 2, views=9, channel_title=" New", title=None),
        make_daily_snapshot("a", 3, views=-1),
        *(
            make_daily_snapshot(video_id, views=4, channel_title="New")
            for video_id in "cb"
        ),
        make_daily_snapshot("d", views=17, channel_title=None),
    ]
    assert on_feed(leaders.top_channels_by_latest_views, *snapshots, k=1) == [
        (1, "New", 3, 17, 67)
    ]
    assert on_feed(popularity.top_videos_per_channel, *snapshots, k=2) == [
        ("New", 1, "a", None, 9),
        ("New", 2, "b", "T", 4),
        ("UNKNOWN", 1, "d", "T", 17),
    ]


def test_tags_are_deduplicated_per_video_ignoring_case(on_feed):
    snapshots = [
        make_daily_snapshot("a", tags='"X"| x |"b|c"', views=5),
        make_daily_snapshot("b", tags="x||[none]", views=2),
    ]
    expected = [(1, "x", 2, 7), (2, "b", 1, 5)]
    assert (
        on_feed(popularity.top_tags_by_views, *snapshots, make_daily_snapshot("c"), k=2)
        == expected
    )


def test_categories_are_grouped_by_name_and_shares_include_all_channels(on_feed):
    assert on_feed(
        leaders.top_channels_per_category,
        make_daily_snapshot("a", category_id=1, views=3, channel_title="A"),
        make_daily_snapshot("b", category_id=2, views=3, channel_title="A"),
        make_daily_snapshot("c", category_id=2, views=4, channel_title="B"),
        *(
            make_daily_snapshot(f"u{category}", category_id=category, views=0)
            for category in (3, 99, None)
        ),
        k=1,
    ) == [("Music", 1, "A", 6, 0.6), ("UNKNOWN", 1, "C", 0, None)]


def test_previous_rank_uses_full_ranking_of_prior_month_only(on_feed):
    channel_views = [
        ("A", 1, 9),
        ("B", 1, 2),
        ("B", 32, 4),
        ("B", 33, None),
        ("A", 62, 1),
    ]
    snapshots = (
        make_daily_snapshot("v", day, channel_title=channel, views=views)
        for channel, day, views in channel_views
    )
    assert on_feed(leaders.channel_rank_movement, *snapshots, k=1) == [
        (march(1), 1, "A", 9, None, None),
        (date(2024, 4, 1), 1, "B", 4, 2, 2),
        (date(2024, 5, 1), 1, "A", 1, None, None),
    ]


def test_view_concentration_for_skewed_and_uniform_markets(on_feed):
    views_by_market = {"XA": [1, 2, 3, 6], "XB": [5] * 20, "XC": [0]}
    snapshots = [
        make_daily_snapshot(f"v{n}", market=market, channel_title=f"C{n}", views=views)
        for market, totals in views_by_market.items()
        for n, views in enumerate(totals)
    ]
    expected = [("XA", 4, 12, 1.0, 1, 16 / 48), ("XB", 20, 100, 0.5, 10, 0.0)]
    assert_same_rows(on_feed(leaders.channel_view_concentration, *snapshots), expected)


def test_engagement_rate_excludes_videos_with_null_or_negative_counts(on_feed):
    assert on_feed(
        scorecards.channel_engagement,
        make_daily_snapshot("a", views=0, likes=1, dislikes=4),
        make_daily_snapshot("b", views=10, likes=4),
        make_daily_snapshot("c", views=15, likes=-1),
        make_daily_snapshot("d", views=75),
    ) == [("C", 4, 100, 12.5, 0.5, None, None)]


def test_view_gains_and_streaks_handle_missing_day(on_feed):
    daily_views = [
        (1, "XA", 10),
        (1, "XB", 12),
        (2, "XA", 20),
        (4, "XA", None),
        (5, "XB", 18),
    ]
    snapshots = [
        make_daily_snapshot("a", day, market=market, views=views)
        for day, market, views in daily_views
    ]
    assert on_feed(lifecycle.daily_view_gains, *snapshots) == [
        ("a", march(1), 12, None, None),
        ("a", march(2), 20, 1, 8),
        ("a", march(5), 18, 3, -2),
    ]
    assert on_feed(lifecycle.trending_streaks, *snapshots) == [
        ("a", "XA", march(1), march(2), 2, 20),
        ("a", "XA", march(4), march(4), 1, None),
        ("a", "XB", march(1), march(1), 1, 12),
        ("a", "XB", march(5), march(5), 1, 18),
    ]


def test_days_to_trend_uses_first_snapshot_with_valid_publish_date(on_feed):
    assert on_feed(
        lifecycle.days_to_trend,
        make_daily_snapshot("a", 1, publish_time="2024-02-30"),
        make_daily_snapshot("a", 2, publish_time="2024-02-28T23:00:00-05:00"),
        make_daily_snapshot("a", 3, publish_time="2024-02-28"),
        make_daily_snapshot("b", 1, publish_time="2024-03-02"),
    ) == [("XA", -1, 1, 0.5), ("XA", 3, 1, 1.0)]


def test_neither_market_leads_when_first_trending_dates_tie(on_feed):
    listings = [
        ("a", "XA", 1),
        ("a", "XB", 2),
        ("b", "XA", 3),
        ("b", "XB", 3),
        ("b", "XA", 9),
    ]
    listings += [("c", "XB", 1), ("d", "XB", 1), ("e", "XC", 1)]
    snapshots = (
        make_daily_snapshot(video_id, day, market=market)
        for video_id, market, day in listings
    )
    assert on_feed(spread.market_overlap, *snapshots) == [("XA", "XB", 2, 0.5, 1, 0)]


def test_ongoing_listing_is_right_censored(on_feed):
    days_by_video = {
        "returns": [1, 3, 4],
        "ends": [1, 2],
        "new": [4],
        "lasts": [2, 3, 4],
    }
    snapshots = [
        make_daily_snapshot(video_id, day, category_id=1)
        for video_id, days in days_by_video.items()
        for day in days
    ]
    assert_same_rows(
        on_feed(
            lifecycle.listing_survival,
            *snapshots,
            make_daily_snapshot("ends", 2, category_id=3),
        ),
        [
            ("Music", 1, 4, 1, 1, 0.75),
            ("Music", 2, 2, 1, 0, 0.375),
            ("Music", 3, 1, 0, 1, 0.375),
        ],
    )


def test_spearman_correlation_uses_average_rank_for_ties(on_feed):
    views = [1, 10, 100, 1000]
    likes = [5, 5, 7, 6]
    dislikes = [3, 3, -1, None]
    snapshots = [
        make_daily_snapshot(
            f"v{n}", views=counts[0], likes=counts[1], dislikes=counts[2]
        )
        for n, counts in enumerate(zip(views, likes, dislikes))
    ]
    pearson = correlation(list(map(log1p, views)), list(map(log1p, likes)))
    assert_same_rows(
        [row[1:] for row in on_feed(correlations.engagement_correlations, *snapshots)],
        [
            ("dislikes", "comment_count", 0, None, None),
            ("likes", "comment_count", 0, None, None),
            ("likes", "dislikes", 2, None, None),
            ("views", "comment_count", 0, None, None),
            ("views", "dislikes", 2, None, None),
            ("views", "likes", 4, pearson, correlation([1, 2, 3, 4], [1.5, 1.5, 4, 3])),
        ],
    )
