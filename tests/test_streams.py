"""Streams update their output each batch, with no data loss or duplicates on batch retries."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tests.support.tables import (
    HEADER,
    timestamp_at,
    line,
    make_numbered_rows,
    make_snapshot,
    collect_sorted_rows,
    write_rows,
    written_lines,
)
from viewtally.sources.store import Store
from viewtally.streaming import export_streams, feed_streams, runner


def remove_batch_commit(output_dir, batch_id):
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        Path(output_dir, "checkpoint/commits", file_name).unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a factory for functions that write one input file and run the stream to process it."""
    (tmp_path / "in").mkdir()

    def run_batch(start_stream, table, rows, interrupted=False):
        batch_id = len(list((tmp_path / "in").iterdir()))
        write_rows(tmp_path / "in" / f"{batch_id}.parquet", table, rows)
        start_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()
        if interrupted:
            remove_batch_commit(tmp_path / "out", batch_id)
            start_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()

    return lambda start_stream, table: partial(run_batch, start_stream, table)


def test_lines_are_normalized_and_appended_exactly_once(spark, landing, tmp_path):
    run_batch = landing(export_streams.start_normalizing, "export_lines")
    run_batch(make_numbered_rows(1, "", ""))
    run_batch(make_numbered_rows(2, ',,,,,"2024-02-09T17",7'), interrupted=True)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/lines")) == [
        (1, 1, ""),
        (1, 2, ""),
        (2, 1, ',,,,,"2024-02-0,7'),
    ]


def test_channel_enters_report_when_top_channel_total_decreases(landing, tmp_path):
    run_batch = landing(
        partial(export_streams.start_channel_report, header=HEADER), "export_lines"
    )
    run_batch(
        make_numbered_rows(1, HEADER, *(line(f"C{n}", views=n) for n in range(1, 12)))
    )
    assert written_lines(tmp_path / "out/report") == [
        f'("C{n}",{n})' for n in range(11, 1, -1)
    ]
    run_batch(
        make_numbered_rows(2, line("C11", views=-11), line("C10", views=5)),
        interrupted=True,
    )
    remaining_lines = [f'("C{n}",{n})' for n in range(9, 0, -1)]
    assert written_lines(tmp_path / "out/report") == ['("C10",15)', *remaining_lines]


def test_date_counts_and_report_update_after_each_batch(spark, landing, tmp_path):
    run_batch = landing(
        partial(export_streams.start_date_counts, header=HEADER), "export_lines"
    )
    old_line = line(time="1999-01-01T00")
    new_line = line(time="2024-01-01T00")
    run_batch(make_numbered_rows(1, HEADER, new_line, new_line, old_line))
    assert written_lines(tmp_path / "out/report") == [
        "(2024-01-01, 2)",
        "(1999-01-01, 1)",
    ]
    run_batch(make_numbered_rows(2, old_line, old_line), interrupted=True)
    assert written_lines(tmp_path / "out/report") == [
        "(1999-01-01, 3)",
        "(2024-01-01, 2)",
    ]
    counts_df = Store(spark, f"{tmp_path}/out/counts").read(export_streams.DATE_COUNTS)
    assert collect_sorted_rows(counts_df) == [("1999-01-01", 3), ("2024-01-01", 2)]


def test_snapshots_are_deduplicated_and_late_arrivals_quarantined(
    spark, landing, tmp_path
):
    start_stream = partial(feed_streams.start_daily_views, lateness=timedelta(hours=10))
    run_batch = landing(start_stream, "video_snapshots")
    on_time = make_snapshot(1, 1, 2, views=1)
    late = make_snapshot(3, 1, 11.001, views=100)
    run_batch([on_time, on_time])
    run_batch(
        [on_time, make_snapshot(2, 1, 11, views=10), late, late], interrupted=True
    )
    totals_df = Store(spark, f"{tmp_path}/out/totals").read(feed_streams.DAILY_VIEWS)
    assert collect_sorted_rows(totals_df.drop("list_month")) == [
        (timestamp_at(0).date(), "C", 2, 11)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/late").select("snapshot_id")
    ) == [(3,)]


def test_out_of_order_snapshots_are_counted_exactly_once(spark, landing, tmp_path):
    run_batch = landing(feed_streams.start_daily_views, "video_snapshots")
    far_future_hour = 1_000_000
    week_earlier_hour = 200 - 7 * 24
    for hours in (
        [200, far_future_hour],
        [201],
        [week_earlier_hour, 200],
        [week_earlier_hour],
    ):
        run_batch([make_snapshot(hour, captured=hour, views=hour) for hour in hours])
    totals_df = Store(spark, f"{tmp_path}/out/totals").read(feed_streams.DAILY_VIEWS)
    expected = [(1, week_earlier_hour), (1, far_future_hour), (2, 401)]
    assert (
        collect_sorted_rows(totals_df.select("reading_count", "total_views"))
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        export_streams.stream_normalize_publish_dates,
        export_streams.stream_top_channels,
        export_streams.stream_publish_date_counts,
        feed_streams.stream_daily_channel_views,
        feed_streams.stream_view_milestones,
    ],
)
def test_interrupted_replay_resumes_on_rerun(
    spark, tables, output_dir, monkeypatch, job
):
    tables_dir = tables(
        export_lines=[
            row
            for n in range(3)
            for row in make_numbered_rows(n, HEADER, line(views=10**n))
        ],
        video_snapshots=[make_snapshot(n, n, views=10 ** (5 + n)) for n in range(3)],
    )
    expected = collect_sorted_rows(job(spark, tables_dir, batches=1))

    def run_until_interrupted(max_starts):
        remaining_starts = iter(range(max_starts))

        def start_or_interrupt(*args):
            if next(remaining_starts, None) is None:
                raise InterruptedError
            return runner.start(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(f"{job.__module__}.start", start_or_interrupt)
            job(spark, tables_dir, output_dir)

    run_until_interrupted(1)
    run_until_interrupted(2)
    remove_batch_commit(output_dir, 1)
    assert collect_sorted_rows(job(spark, tables_dir, output_dir)) == expected
    output_files = set(Path(output_dir).rglob("part-*"))
    assert collect_sorted_rows(job(spark, tables_dir, output_dir)) == expected
    assert set(Path(output_dir).rglob("part-*")) == output_files


def test_milestone_alert_is_emitted_once_when_views_fluctuate(spark, landing, tmp_path):
    start_stream = partial(feed_streams.start_milestone_alerts, milestones=[10, 20, 30])
    run_batch = landing(start_stream, "video_snapshots")
    run_batch(
        [
            make_snapshot(2, 0, 1, views=25),
            make_snapshot(1, 0, 2, views=29),
            make_snapshot(3, 0, 3, views=4),
        ]
    )
    run_batch([make_snapshot(4, 0, 4, views=30)], interrupted=True)
    assert collect_sorted_rows(feed_streams.read_alerts(spark, f"{tmp_path}/out")) == [
        ("v1", 10, 2, timestamp_at(1), 25),
        ("v1", 20, 2, timestamp_at(1), 25),
        ("v1", 30, 4, timestamp_at(4), 30),
    ]


def test_replay_rejects_output_dir_of_live_stream(spark, tables, landing, output_dir):
    landing(export_streams.start_normalizing, "export_lines")(
        make_numbered_rows(1, "a")
    )
    with pytest.raises(FileExistsError):
        export_streams.stream_normalize_publish_dates(spark, tables(), output_dir)


def test_live_stream_resumes_from_backfill_checkpoint(
    spark, configure, tables, landing, output_dir
):
    configure({"spark.sql.shuffle.partitions": "9"})
    tables_dir = tables(video_snapshots=[make_snapshot(1, views=10**5)])
    feed_streams.stream_view_milestones(spark, tables_dir, output_dir, batches=1)
    assert len(list(Path(output_dir, "checkpoint/state/0").glob("[0-9]"))) == 9
    landing(feed_streams.start_milestone_alerts, "video_snapshots")(
        [make_snapshot(2, 1, views=10**6)]
    )
    alerts_df = feed_streams.read_alerts(spark, output_dir)
    assert collect_sorted_rows(alerts_df.select("milestone", "snapshot_id")) == [
        (10**5, 1),
        (10**6, 2),
    ]
