"""Tests for ingestion, archive, purge and warehouse jobs. All rows are synthetic."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support import model
from tests.support.awkward_tables import BOM, make_edge_case_tables
from tests.support.tables import (
    HEADER,
    timestamp_at,
    line,
    make_numbered_rows,
    make_snapshot,
    collect_sorted_rows,
    written_lines,
)
from viewtally.plans.exports import archives, purge
from viewtally.plans.exports.archives import build_market_archives, export_feed_as_csv
from viewtally.plans.exports.ingestion import ingest_files, ingest_uploaded_files
from viewtally.plans.exports.validation import validate_export_lines
from viewtally.plans.reports.top_ten import write_channel_report
from viewtally.plans.videos.warehouse import (
    DIMENSION_KEYS,
    build_listing_warehouse,
    check_referential_integrity,
)
from viewtally.sources.tables import read_table


@pytest.mark.usefixtures("either_size")
def test_ingestion_preserves_line_numbers_across_splits(
    spark, configure, tmp_path, output_dir
):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    large_file_lines = [HEADER, *(line(views=n) for n in range(900))]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a é.csv").write_text("\r\n".join(large_file_lines))
    (tmp_path / "in/empty.csv").write_text("")
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"short\n\n"))
    paths = f"{tmp_path}/*.gz,{tmp_path}/in,{tmp_path}/z.csv.gz"
    ingest_files(spark, f"{tmp_path}/in", output_dir)
    counts_df = ingest_files(spark, paths, output_dir)
    expected = make_numbered_rows(1, "short", "") + make_numbered_rows(
        2, *large_file_lines
    )
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "export_lines")) == expected
    )
    assert collect_sorted_rows(counts_df) == [
        (1, "z.csv.gz", "blank", 1, 2, 2, 0),
        (1, "z.csv.gz", "short", 1, 1, 1, 5),
        (2, "a é.csv", "header", 1, 1, 1, len(HEADER)),
        (2, "a é.csv", "ok", 900, 2, 901, sum(map(len, large_file_lines[1:]))),
        (3, "empty.csv", "empty_file", 0, None, None, 0),
    ]
    assert validate_export_lines(spark, output_dir).count() == 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ingestion_batches_small_files_into_few_tasks(
    spark, configure, tasks_run, tmp_path, output_dir, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    line_counts = [*(file_index * 7 % 11 for file_index in range(300)), 100_000]
    files = [
        [f"{file_index}:{n}" for n in range(count)]
        for file_index, count in enumerate(line_counts)
    ]
    for file_index, lines in enumerate(files):
        folder = tmp_path / ("many" if file_index < 298 else "few")
        folder.mkdir(exist_ok=True)
        (folder / f"{file_index:03d}.csv").write_text("\n".join(lines))
    ingest_files(spark, f"{tmp_path}/many,{tmp_path}/few", output_dir)
    assert tasks_run() <= 150
    expected = [
        row for n, lines in enumerate(files, 1) for row in make_numbered_rows(n, *lines)
    ]
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "export_lines")) == expected
    )


def test_ingestion_preserves_upload_ids_and_names(spark, awkward_dir, output_dir):
    uploads = sorted(make_edge_case_tables()["raw_uploads"])
    expected = [
        row
        for n, *upload in uploads
        for row in make_numbered_rows(n, *model.decode_file_lines(*upload))
    ]
    counts_df = ingest_uploaded_files(spark, awkward_dir, output_dir)
    lines_per_file = Counter(file_id for file_id, _, _ in expected)
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "export_lines")) == expected
    )
    totals_df = counts_df.groupBy("file_id", "file_name").sum("line_count")
    assert collect_sorted_rows(totals_df) == [
        (n, name, lines_per_file[n]) for n, name, _ in uploads
    ]


def test_archive_deduplicates_lines_and_records_rejection_reasons(
    spark, tables, tmp_path
):
    latest_line = line(views=3)
    invalid_lines = [HEADER, line(video_id='""'), line(views=-1)]
    tables_dir = tables(
        export_lines=make_numbered_rows(1, *invalid_lines, line(views=2), latest_line)
        + [row for file_id in (2, 3, 4) for row in make_numbered_rows(file_id, line())],
        export_files=[
            (1, "a", "XA", timestamp_at(5)),
            (2, "b", "XA", timestamp_at(1)),
            (3, "a", "XA", timestamp_at(2)),
        ],
    )
    (tmp_path / "archives/market=gone").mkdir(parents=True)
    result = build_market_archives(spark, tables_dir, str(tmp_path))
    assert collect_sorted_rows(result) == [
        ("XA", date(2024, 2, 10), "v1", 1, 5, latest_line, 3)
    ]
    assert list(map(written_lines, tmp_path.glob("archives/market=*"))) == [
        [HEADER, latest_line]
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/set_aside")) == [
        (1, 1, "bad_list_day"),
        (1, 2, "no_video"),
        (1, 3, "bad_views"),
        (1, 4, "superseded"),
        (2, 1, "superseded"),
        (3, 1, "replaced_delivery"),
        (4, 1, "unlisted_file"),
    ]


@pytest.mark.usefixtures("either_size")
def test_archive_handles_null_duplicate_and_malformed_lines(spark, tables, tmp_path):
    lines_by_reason = {
        "no_video": ["", '"', line(video_id=" \t")],
        "bad_list_day": [
            None,
            line(video_id='v"1'),
            *(
                line(trending_date=day)
                for day in ("23.29.02", "24.00.01", "24.01.13", "24.1.01")
            ),
        ],
        "bad_views": [
            "v1,24.10.02",
            *(line(views=views) for views in ("", "1x", "1 1", 2**63)),
        ],
    }
    invalid_cases = [
        (value, reason)
        for reason, values in lines_by_reason.items()
        for value in values
    ]
    leap_day_line = line(trending_date="24.29.02", views=2**63 - 1)
    unnumbered_line = line(video_id=' "v2"')
    tables_dir = tables(
        export_lines=make_numbered_rows(1, *(value for value, _ in invalid_cases))
        + make_numbered_rows(2, line(views='"+1"'), line(), leap_day_line) * 2
        + [
            (None, 1, line()),
            (1, None, unnumbered_line),
            (1, None, ""),
            (2, 1, ""),
            (2, 2, ""),
        ],
        export_files=[
            (1, "a", None, timestamp_at(1)),
            *[(2, "b", "", timestamp_at(1))] * 2,
            (3, "c", "XC", timestamp_at(1)),
        ],
    )
    assert collect_sorted_rows(
        build_market_archives(spark, tables_dir, str(tmp_path))
    ) == [
        ("", date(2024, 2, 10), "v1", 2, 2, line(), 8),
        ("", date(2024, 2, 29), "v1", 2, 3, leap_day_line, 4),
        ("UNKNOWN", date(2024, 2, 10), "v2", 1, None, unnumbered_line, 1),
    ]
    archive_contents = map(written_lines, tmp_path.glob("archives/market=*"))
    assert sorted((lines[0], len(lines)) for lines in archive_contents) == [
        (HEADER, 2),
        (HEADER, 3),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/set_aside")) == [
        *make_numbered_rows(1, *(reason for _, reason in invalid_cases)),
        (1, None, "no_video"),
        (1, None, "superseded"),
        *[(2, 1, "no_video")] * 2,
        *[(2, 1, "superseded")] * 4,
        (None, 1, "unlisted_file"),
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("names", [[], ["", "01/a%", "XA"]])
def test_archive_lists_non_empty_markets_without_rescanning(
    spark, tables, monkeypatch, names
):
    tables_dir = tables(
        export_lines=[
            (0, 1, HEADER),
            *((n, 1, line()) for n, _ in enumerate(names, 1)),
        ],
        export_files=[
            (n, str(n), market, timestamp_at(1))
            for n, market in enumerate(["XZ", *names])
        ],
    )
    captured_dfs = []
    monkeypatch.setattr(
        archives, "write_per_market", lambda _, df, *__: captured_dfs.append(df)
    )
    build_market_archives(spark, tables_dir)
    (markets_df,) = captured_dfs
    assert collect_sorted_rows(markets_df) == [(name,) for name in names]
    assert not markets_df.inputFiles()


@pytest.mark.usefixtures("either_size")
def test_feed_csv_export_is_readable_by_reports(spark, tables, tmp_path):
    rows = [
        make_snapshot(
            1,
            title='a "b"',
            channel_title="C, D",
            tags=" x\r\ny",
            views=-5,
            category_id=7,
        ),
        make_snapshot(2, 25, market=None, video_id=f"{BOM}v"),
        make_snapshot(3, market="", video_id=None, views=None),
        make_snapshot(4, market="", video_id=None, views=None),
        make_snapshot(5, market="01/a%"),
    ]
    result = export_feed_as_csv(spark, tables(video_snapshots=rows * 2), str(tmp_path))
    expected = {
        "XA": ['v1,24.01.03,"a ""b""","C, D",7,, x  y,-5,,,,,,,,'],
        "UNKNOWN": [f"{BOM}v,24.02.03,T,C,,,,1,,,,,,,,"],
        "": [",24.01.03,T,C,,,,,,,,,,,,"] * 2,
        "01/a%": ["v1,24.01.03,T,C,,,,1,,,,,,,,"],
    }
    assert collect_sorted_rows(result) == sorted(
        (market, value)
        for market, values in expected.items()
        for value in (HEADER, *values)
    )
    partition_dirs = list(tmp_path.glob("feed_exports/market=*"))
    assert [written_lines(folder)[0] for folder in partition_dirs] == [HEADER] * 4
    write_channel_report(
        spark, f"{tmp_path}/feed_exports/market=XA", f"{tmp_path}/report"
    )
    assert written_lines(tmp_path / "report") == ['("C, D",-5)']


@pytest.mark.usefixtures("either_size")
def test_purge_removes_continuation_lines_and_recovers_from_interruption(
    spark, tables, output_dir, monkeypatch
):
    purged_line = line(video_id="gone")
    removal_line = line(video_id='"gone"', video_removed="TRUE")
    retained_line = line(video_id="Gone")
    extra_field_line = line(video_id="Gone", video_removed="True") + ","
    rows = make_numbered_rows(
        1, HEADER, purged_line, "its", "secret", retained_line, "gone,a fragment"
    )
    rows += make_numbered_rows(2, removal_line) + make_numbered_rows(
        3, extra_field_line
    )
    tables_dir = tables(export_lines=rows)
    store_dir = Path(output_dir, purge.STORE_FOLDER)

    def delete_part_files_and_fail(*_):
        for file in store_dir.glob("part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(purge, "split_by_keys", delete_part_files_and_fail)
        purge.purge_removed_videos(spark, tables_dir, output_dir)
    assert collect_sorted_rows(
        purge.purge_removed_videos(spark, tables_dir, output_dir)
    ) == [
        (1, 3, len(HEADER) + len(retained_line) + 15, 3, 1, 1),
        (2, 0, 0, 1, 1, 1),
        (3, 1, len(extra_field_line), 0, 0, 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(store_dir))) == [
        rows[n] for n in (0, 4, 5, 7)
    ]
    log_df = spark.read.parquet(f"{output_dir}/{purge.LOG_FOLDER}")
    assert collect_sorted_rows(log_df) == [("gone", 1, 2, 3), ("gone", 2, 1, 1)]
    assert purge.purge_store(
        spark, str(store_dir), f"{output_dir}/second_log"
    ).isEmpty()
    assert not list(Path(f"{store_dir}.staged").iterdir())


@pytest.mark.usefixtures("either_size")
def test_purge_does_not_materialize_retained_records(spark, tables, monkeypatch):
    retained_lines = [line(video_id=f"v{n}") for n in range(500)]
    rows = make_numbered_rows(
        1, *retained_lines, line(video_id="gone", video_removed="True"), "its tail"
    )
    materialized_dfs = []
    materialize = purge.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(purge, "materialize", materialize_spy)
    to_erase_df = purge.find_lines_to_erase(
        read_table(spark, tables(export_lines=rows), "export_lines")
    )
    assert collect_sorted_rows(to_erase_df) == [
        (1, 501, 501, "gone"),
        (1, 502, 501, "gone"),
    ]
    assert max(df.count() for df in materialized_dfs) < 10
    assert not any("export_lines" in file for file in to_erase_df.inputFiles())


@pytest.mark.usefixtures("either_size")
def test_purge_handles_null_duplicate_and_malformed_lines(spark, tables):
    purged_line = line(video_id="gone")
    removal_line = line(video_id="gone", video_removed="True")

    def make_undated_removal(video_id):
        return line(video_id=video_id, trending_date="", video_removed="True")

    rows = make_numbered_rows(
        1, removal_line, None, "", line(), make_undated_removal("v1"), "gone,a fragment"
    )
    rows += make_numbered_rows(
        2,
        make_undated_removal("first"),
        "tail",
        line(video_id="", video_removed="True"),
    )
    rows += make_numbered_rows(3, purged_line, "tail") * 2
    rows += make_numbered_rows(None, purged_line, "tail", "gone,again")
    rows += [(4, None, purged_line), (5, 10, "gone"), (5, 90, "tail after a gap")]
    to_erase_df = purge.find_lines_to_erase(
        read_table(spark, tables(export_lines=rows), "export_lines")
    )
    assert collect_sorted_rows(to_erase_df) == [
        *((1, line_number, 1, "gone") for line_number in (1, 2, 3)),
        *((2, line_number, 1, "first") for line_number in (1, 2)),
        *((3, line_number, 1, "gone") for line_number in (1, 1, 2, 2, 2, 2)),
        (4, None, None, "gone"),
        *((5, line_number, 10, "gone") for line_number in (10, 90)),
        *((None, line_number, line_number, "gone") for line_number in (1, 3)),
    ]


def test_purge_retry_does_not_duplicate_log_entries(
    spark, tables, output_dir, monkeypatch
):
    rows = make_numbered_rows(
        1, line(video_id="gone", video_removed="True"), "its tail", line()
    )
    tables_dir = tables(export_lines=rows)
    write_table = purge.write_table

    def fail_before_staging(df, path, **options):
        if ".staged/" in path:
            raise InterruptedError
        return write_table(df, path, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(purge, "write_table", fail_before_staging)
        purge.purge_removed_videos(spark, tables_dir, output_dir)
    result = purge.purge_removed_videos(spark, tables_dir, output_dir)
    assert collect_sorted_rows(result) == [(1, 1, len(line()), 2, 1, 1)]


def test_purge_resumes_partial_overwrite_and_preserves_log(
    spark, tables, output_dir, monkeypatch
):
    rows = make_numbered_rows(
        1, line(video_id="gone", video_removed="True"), "its tail", line()
    )
    store_dir = Path(tables(export_lines=rows), "store")
    write_table = purge.write_table
    write_table(
        read_table(spark, str(store_dir.parent), "export_lines"), str(store_dir)
    )

    def fail_during_overwrite(df, path, **options):
        if path != str(store_dir):
            return write_table(df, path, **options)
        write_table(df.limit(0), path, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(purge, "write_table", fail_during_overwrite)
        purge.purge_store(spark, str(store_dir), output_dir)
    assert collect_sorted_rows(
        purge.purge_store(spark, str(store_dir), output_dir)
    ) == [("gone", 1, 1, 2)]
    assert collect_sorted_rows(spark.read.parquet(str(store_dir))) == rows[2:]
    assert not purge.resume_interrupted_purge(spark, str(store_dir))


def test_warehouse_deduplicates_listings_and_checks_referential_integrity(
    spark, tables, output_dir
):
    rows = [
        make_snapshot(1, 1, category_id=2),
        make_snapshot(2, 2, category_id=1, views=None),
        make_snapshot(3, 25, category_id=1, channel_title=" C"),
        make_snapshot(4, 1, category_id=9, video_id="v2"),
        make_snapshot(5, 1, video_id="v3", channel_title=None),
        make_snapshot(6, market=None),
    ]
    categories = [(1, "Music"), (2, "News")]
    tables_dir = tables(video_snapshots=rows + rows[:3], video_categories=categories)
    assert collect_sorted_rows(
        build_listing_warehouse(spark, tables_dir, output_dir)
    ) == [
        ("XA", date(2024, 3, 1), "Music", 2, 1, 1, 0.5),
        ("XA", date(2024, 3, 1), "UNKNOWN", 2, 2, 2, 0.5),
    ]
    table_names = ("listings", "set_aside", *DIMENSION_KEYS)
    warehouse = {
        name: spark.read.parquet(f"{output_dir}/{name}") for name in table_names
    }
    assert [df.count() for df in warehouse.values()] == [4, 1, 3, 2, 3]
    for invalid_df in (
        warehouse["channels"].limit(1),
        warehouse["channels"].union(warehouse["channels"]),
    ):
        with pytest.raises(ValueError, match="channels"):
            check_referential_integrity(warehouse | {"channels": invalid_df})
