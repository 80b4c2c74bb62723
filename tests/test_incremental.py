"""Tests that incremental loads are unaffected by reordered, replayed or interrupted batches."""

import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    HEADER,
    timestamp_at,
    line,
    make_numbered_rows,
    make_snapshot,
    collect_sorted_rows,
)
from viewtally.plans.incremental.channel_totals import (
    CHANNEL_TOTALS,
    merge_channel_totals,
    merge_files,
)
from viewtally.plans.incremental.date_counts import DATE_COUNTS, apply_deliveries
from viewtally.plans.incremental.title_history import (
    SIGHTINGS,
    TITLE_HISTORY,
    current_history,
    merge_readings,
)
from viewtally.plans.incremental.video_stats import (
    VIDEO_STATS,
    current_stats,
    upsert_readings,
)
from viewtally.plans.reports.history import backfill_daily_reports
from viewtally.sources import store as store_module
from viewtally.sources.store import Store
from viewtally.sources.tables import read_table
from viewtally.streaming.feed_streams import stream_daily_channel_views


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the test's store to simulate a new run."""
    return lambda: Store(spark, str(tmp_path))


@pytest.fixture
def feed(spark, tables):
    return lambda *rows: read_table(
        spark, tables(video_snapshots=rows), "video_snapshots"
    )


def stop(*_):
    raise InterruptedError


def test_files_are_merged_exactly_once_despite_overlap_and_interruption(
    spark, tables, reopen, monkeypatch
):
    rows = make_numbered_rows(1, HEADER, line("A", views=1), line("A", views=1))
    rows += make_numbered_rows(2, HEADER, line("A", views=10), line("B", views=20))
    rows += make_numbered_rows(3, line("B", views=-5))
    lines_df = read_table(spark, tables(export_lines=rows), "export_lines")

    def merge_batch(*file_ids):
        merge_files(reopen(), lines_df.filter(F.col("file_id").isin(*file_ids)), HEADER)

    merge_batch(3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_module, "create_empty_file", stop)
        merge_batch(1, 2)
    assert collect_sorted_rows(reopen().read(CHANNEL_TOTALS)) == [("B", -5, 1, 1)]
    merge_batch(1, 2, 3)
    merge_batch(2)
    assert reopen().version == 2
    assert collect_sorted_rows(reopen().read(CHANNEL_TOTALS)) == [
        ("A", 12, 3, 2),
        ("B", 15, 2, 2),
    ]


def test_redelivery_retracts_superseded_counts(spark, tables, reopen):
    first, second, third = (line(time=f"2024-01-0{day}") for day in (1, 2, 3))
    tables_dir = tables(
        export_lines=make_numbered_rows(1, first, second)
        + make_numbered_rows(2, second, second)
        + make_numbered_rows(3, third),
        export_files=[
            (n, "a.csv", "XA", timestamp_at(hour))
            for n, hour in {1: 1, 2: 5, 3: 3, 4: 5}.items()
        ],
    )

    def ingest_file(file_id):
        files_df, lines_df = (
            read_table(spark, tables_dir, name).filter(F.col("file_id") == file_id)
            for name in ("export_files", "export_lines")
        )
        apply_deliveries(reopen(), files_df, lines_df, HEADER)
        return dict(collect_sorted_rows(reopen().read(DATE_COUNTS)))

    assert ingest_file(1) == {"2024-01-01": 1, "2024-01-02": 1}
    assert ingest_file(2) == {"2024-01-02": 2}
    assert ingest_file(3) == ingest_file(2) == {"2024-01-02": 2}
    assert ingest_file(4) == {}


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_intermediate_total_can_exceed_int64_between_batches(spark, tables, batches):
    indexed_views = list(enumerate([2**63 - 1, 1, -5, -5]))
    tables_dir = tables(
        export_lines=[
            row
            for n, views in indexed_views
            for row in make_numbered_rows(n, HEADER, line(views=views))
        ],
        video_snapshots=[
            make_snapshot(n, n, views=views) for n, views in indexed_views
        ],
    )
    for job in (merge_channel_totals, stream_daily_channel_views):
        totals_df = job(spark, tables_dir, batches=batches)
        assert collect_sorted_rows(totals_df.select("total_views")) == [(2**63 - 10,)]


def test_backfilled_reports_reflect_redeliveries_and_withdrawals(spark, tables):
    contents = {
        1: [line("A", views=9), line("B", views=5)],
        2: [line("C", views=0, time="soon"), line("D", views=-1, time="soon")],
        3: [line("B", views=7)],
        4: [line("Replaced the same day", views=99)],
        9: [line("Unlisted", views=99)],
    }
    deliveries = [(1, "a", 0), (2, "b", 1), (4, "a", 48), (3, "a", 49), (5, "a", 72)]
    tables_dir = tables(
        export_lines=[
            row
            for n, texts in contents.items()
            for row in make_numbered_rows(n, HEADER, *texts)
        ],
        export_files=[
            (n, name, "XA", timestamp_at(hour)) for n, name, hour in deliveries
        ],
    )
    day_1, day_3, day_4 = (timestamp_at(hour).date() for hour in (0, 48, 72))
    assert collect_sorted_rows(backfill_daily_reports(spark, tables_dir, k=2)) == [
        (day_1, "channels", 1, "A", 9),
        (day_1, "channels", 2, "B", 5),
        (day_1, "dates", 1, "2024-02-09", 2),
        (day_3, "channels", 1, "B", 7),
        (day_3, "channels", 2, "C", 0),
        (day_3, "dates", 1, "2024-02-09", 1),
        (day_4, "channels", 1, "C", 0),
        (day_4, "channels", 2, "D", -1),
    ]


@pytest.mark.parametrize(
    ("merge", "stored"),
    [(upsert_readings, [VIDEO_STATS]), (merge_readings, [TITLE_HISTORY, SIGHTINGS])],
)
def test_batch_writes_only_changed_rows(feed, reopen, merge, stored):
    snapshots = [make_snapshot(n, captured=5, video_id=f"v{n}") for n in range(100)]
    merge(reopen(), feed(*snapshots))
    merge(reopen(), feed(make_snapshot(100, captured=1)))
    merge(reopen(), feed(*snapshots, *snapshots, make_snapshot(100, captured=1)))
    assert reopen().version == 2
    assert [reopen().read(table).count() for table in stored] == [101] * len(stored)


@pytest.mark.parametrize(
    ("merge", "table", "current"),
    [
        (upsert_readings, VIDEO_STATS, current_stats),
        (merge_readings, TITLE_HISTORY, current_history),
    ],
)
def test_compaction_shrinks_log_and_preserves_current_state(
    feed, reopen, monkeypatch, merge, table, current
):
    monkeypatch.setattr(store_module, "_ENTRIES_TO_COMPACT", (3, 1000))
    for n in range(4):
        merge(reopen(), feed(make_snapshot(n, captured=9 - n)))
    assert reopen().read(table).count() == 2
    (row,) = collect_sorted_rows(current(reopen()))
    assert timestamp_at(6) in row
    unused_paths = reopen().unused_paths([table])
    assert [int(path.split("/")[-2].split("-")[0]) for path in unused_paths[:2]] == [
        1,
        2,
    ]


def test_upsert_keeps_latest_snapshot_and_preserves_other_videos(feed, reopen):
    upsert_readings(reopen(), feed(make_snapshot(1, video_id="dormant")))
    initial_files = reopen().read(VIDEO_STATS).inputFiles()
    latest_df = feed(
        make_snapshot(5, captured=9, views=90), make_snapshot(4, captured=9, views=80)
    )
    older_df = feed(
        make_snapshot(7, captured=2, views=20), make_snapshot(8, captured=99, views=-1)
    )
    for batch_df in (latest_df, older_df, latest_df):
        upsert_readings(reopen(), batch_df)
    stats_df = current_stats(reopen())
    assert set(initial_files) < set(stats_df.inputFiles())
    assert collect_sorted_rows(
        stats_df.select("video_id", "snapshot_id", "first_captured_at", "views")
    ) == [
        ("dormant", 1, timestamp_at(0), 1),
        ("v1", 5, timestamp_at(2), 90),
    ]


def test_late_snapshots_split_and_merge_validity_intervals(feed, reopen):
    def merge_batch(*rows):
        merge_readings(reopen(), feed(*rows))
        history_df = current_history(reopen()).filter("video_id = 'v1'")
        return collect_sorted_rows(
            history_df.select("version", "title", "valid_from", "valid_to")
        )

    single_interval = [(1, "A", timestamp_at(1), None)]
    split_intervals = [
        (1, "A", timestamp_at(1), timestamp_at(2)),
        (2, "B", timestamp_at(2), timestamp_at(3)),
        (3, "A", timestamp_at(3), None),
    ]
    other_video = make_snapshot(9, video_id="other")
    assert (
        merge_batch(
            make_snapshot(1, 1, title="A"), make_snapshot(3, 3, title=" A"), other_video
        )
        == single_interval
    )
    assert merge_batch(make_snapshot(2, 2, title="B")) == split_intervals
    assert merge_batch(make_snapshot(4, 2, title="A")) == single_interval
    assert merge_batch(make_snapshot(2, 2, title="B")) == single_interval
    assert current_history(reopen()).count() == 2
