"""Approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import model
from tests.support.tables import (
    HEADER,
    line,
    make_numbered_rows,
    make_snapshot,
    collect_sorted_rows,
)
from viewtally.plans.sketches.distinct_counts import (
    approx_distinct_videos,
    estimate_distinct_counts,
)
from viewtally.plans.sketches.heavy_hitters import approx_heavy_channels
from viewtally.plans.sketches.quantiles import PERCENTILES, approx_view_quantiles
from viewtally.sources.tables import read_table


@pytest.fixture(params=["awkward", "larger than the summaries"])
def tables_dir(request, awkward_dir, tables):
    if request.param == "awkward":
        return awkward_dir
    rng = random.Random(5)
    channel_views = [(f"small {n}", rng.randrange(2000)) for n in range(30_000)]
    channel_views += [
        (f"large {n}", 1000) for n in range(30) for _ in range(110 + 4 * n)
    ]
    rng.shuffle(channel_views)
    lines = [f",,,{channel},,2024-02-09,,{views}" for channel, views in channel_views]
    snapshots = [
        make_snapshot(
            n,
            rng.randrange(-48, 48),
            video_id=f"v{n % 25_000}",
            channel_title=f"c{n % 900}",
        )
        for n in range(40_000)
    ]
    return tables(
        export_lines=make_numbered_rows(1, HEADER, *lines), video_snapshots=snapshots
    )


def normalized_lines(spark, tables_dir):
    rows = collect_sorted_rows(read_table(spark, tables_dir, "export_lines"))
    lines = [model.normalized(text) for _, _, text in rows]
    return [text for text in lines if text != lines[0]]


def test_heavy_hitter_estimates_are_within_error_bounds(spark, tables, tables_dir):
    # Exclude channel Big: without its negative line, its total would overflow 64 bits.
    lines = [
        text for text in normalized_lines(spark, tables_dir) if ",Big," not in text
    ]
    totals = Counter()
    for channel, views, _ in map(model.report_values, map(model.normalized, lines)):
        totals[channel] += max(views, 0)
    shares = {
        channel: total / totals.total() for channel, total in totals.most_common(100)
    }
    result_df = approx_heavy_channels(
        spark, tables(export_lines=make_numbered_rows(1, "header", *lines))
    )
    estimates = dict(collect_sorted_rows(result_df))
    assert {channel for channel, share in shares.items() if share >= 0.005} <= set(
        estimates
    )
    for channel, estimate in estimates.items():
        assert shares[channel] >= 0.004
        assert abs(estimate - totals[channel]) <= 0.001 * totals.total()


def test_no_heavy_hitters_without_positive_views(spark, tables):
    rows = make_numbered_rows(1, HEADER, line(views=0), line(views=-4))
    assert (
        collect_sorted_rows(approx_heavy_channels(spark, tables(export_lines=rows)))
        == []
    )


def test_distinct_count_estimates_are_within_error_bounds(
    spark, tables_dir, output_dir
):
    pairs_by_period = defaultdict(list)
    snapshots_df = read_table(spark, tables_dir, "video_snapshots").dropna(
        subset="video_id"
    )
    snapshots_df = snapshots_df.select("captured_at", "video_id", "channel_title")
    for captured_at, video_id, title in collect_sorted_rows(snapshots_df):
        channel = "UNKNOWN" if title is None else title.strip(model.TRIM_CHARS)
        for period in (
            ("day", f"{captured_at:%F}"),
            ("month", f"{captured_at:%Y-%m}"),
            ("all", "all"),
        ):
            pairs_by_period[period].append((video_id, channel))
    result = collect_sorted_rows(approx_distinct_videos(spark, tables_dir, output_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(pairs)) for key, pairs in pairs_by_period.items()
    )
    for level, period, _, *estimates in result:
        for estimate, values in zip(estimates, zip(*pairs_by_period[level, period])):
            assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))
    assert estimate_distinct_counts(spark.read.parquet(output_dir)).count() == len(
        result
    )


def test_quantile_estimates_are_within_rank_error_bounds(spark, tables_dir):
    views_by_month = defaultdict(list)
    for text in normalized_lines(spark, tables_dir):
        date = model.report_values(text)[2]
        views = model.parse_integer(model.value(text, 7))
        if date is not None and views is not None and views >= 0:
            views_by_month[date[:7]].append(views)
    result = collect_sorted_rows(approx_view_quantiles(spark, tables_dir))
    assert [row[:2] for row in result] == [
        (m, p) for m in sorted(views_by_month) for p in PERCENTILES
    ]
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for month, percentile, count, estimate in result:
        views = sorted(views_by_month[month])
        min_rank = bisect_left(views, estimate) + 1
        max_rank = bisect_right(views, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(views) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
