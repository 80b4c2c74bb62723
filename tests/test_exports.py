"""Tests for validating, repairing and loading export files. The malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import model
from tests.support.tables import (
    HEADER,
    timestamp_at,
    line,
    make_numbered_rows,
    collect_sorted_rows,
)
from viewtally.plans.exports import monthly
from viewtally.plans.exports.cleanup import MAX_RECORD_LINES, top_channels_after_cleanup
from viewtally.plans.exports.inspection import select_export_fields
from viewtally.plans.exports.legacy import load_legacy_layouts
from viewtally.plans.exports.quoted_times import normalize_dates_quote_safe
from viewtally.plans.exports.rejoin import rejoin_broken_records, rejoin_records
from viewtally.plans.exports.repair import repair_damaged_quoting
from viewtally.plans.exports.typed import load_typed_records
from viewtally.plans.exports.validation import validate_export_lines
from viewtally.sources.tables import read_table
from viewtally.sources.text import read_lines


@pytest.mark.parametrize(
    "job", [select_export_fields, normalize_dates_quote_safe, rejoin_broken_records]
)
def test_returned_lines_match_written_output(spark, awkward_dir, tmp_path, job):
    result_df = job(spark, awkward_dir, f"{tmp_path}/out")
    written_rows = collect_sorted_rows(read_lines(spark, f"{tmp_path}/out"))
    assert written_rows == sorted(row[-1:] for row in collect_sorted_rows(result_df))


def test_validation_keeps_valid_lines_and_quarantines_invalid_lines(
    spark, tables, output_dir
):
    rows = make_numbered_rows(4, HEADER, line(), " ", line(views=-1))
    validate_export_lines(spark, tables(export_lines=rows), output_dir)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/status=ok")) == [
        (4, 2, line(), "ok")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/status=quarantined")
    ) == [
        (4, 3, " ", "blank"),
        (4, 4, line(views=-1), "bad_views"),
    ]


def test_existing_output_directory_is_not_overwritten(spark, tables):
    tables_dir = tables(export_lines=make_numbered_rows(1, line()))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        validate_export_lines(spark, tables_dir, tables_dir)
    assert read_table(spark, tables_dir, "export_lines").count() == 1


def test_typed_load_quarantines_with_reasons_and_overwrites_on_rerun(
    spark, tables, tmp_path
):
    rejected_by_reason = {
        "no_video_id": "",
        "bad_date": line(time="2024-02-30"),
        "bad_views": line(views=""),
    }
    rows = make_numbered_rows(1, *rejected_by_reason.values(), HEADER, line())
    assert (
        load_typed_records(spark, tables(export_lines=rows), str(tmp_path)).count() == 1
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/typed_records/status=quarantined")
    assert collect_sorted_rows(
        quarantine_df.select("file_id", "line_no", "reason", "value")
    ) == [
        (1, line_no, *entry)
        for line_no, entry in enumerate(rejected_by_reason.items(), 1)
    ]
    rerun_df = load_typed_records(
        spark, tables(export_lines=make_numbered_rows(2, line())), str(tmp_path)
    )
    assert collect_sorted_rows(rerun_df.select("file_id")) == [(2,)]
    assert not (tmp_path / "typed_records/status=quarantined").exists()


def test_rejected_legacy_files_are_listed_with_missing_columns(
    spark, awkward_dir, output_dir
):
    load_legacy_layouts(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_files").drop("header")
    ) == [
        (2, ["publish_time"]),
        (3, ["video_id", "views"]),
        (4, ["video_id", "channel_title", "publish_time", "views"]),
    ]


@pytest.fixture
def load_months(spark, tables, tmp_path):
    def load(*times, month=None):
        tables_dir = tables(
            export_lines=make_numbered_rows(
                1, HEADER, *(line(time=time) for time in times)
            )
        )
        counts_df = monthly.store_lines_by_publish_month(
            spark, tables_dir, str(tmp_path), month
        )
        return dict(collect_sorted_rows(counts_df.drop("total_views")))

    return load


def test_month_backfill_overwrites_only_target_partition(spark, load_months, tmp_path):
    store_dir = tmp_path / monthly.STORE_FOLDER
    load_months("2024-01-05T10", "2024-02-05T10", "soon")
    january_files = list((store_dir / "publish_month=2024-01").iterdir())
    load_months("2024-01-07", "2024-02-06", month="2024-02")
    assert list((store_dir / "publish_month=2024-01").iterdir()) == january_files
    assert collect_sorted_rows(
        spark.read.parquet(str(store_dir)).select("publish_month", "value")
    ) == [
        ("2024-01", line(time="2024-01-05")),
        ("2024-02", line(time="2024-02-06")),
        ("undated", line(time="soon")),
    ]
    with pytest.raises(ValueError, match="yyyy-mm"):
        load_months(month="2024-01/..")


@pytest.mark.parametrize("reloads", [[None], ["2024-01", "2024-02"]])
def test_line_that_changes_month_is_not_duplicated(load_months, reloads):
    assert load_months("2024-01-05", "2024-02-05") == {"2024-01": 1, "2024-02": 1}
    counts = [load_months("2024-02-04", "2024-02-05", month=month) for month in reloads]
    assert counts[-1] == {"2024-02": 2}


@pytest.mark.usefixtures("either_size")
def test_multiline_records_are_rejoined_across_slices(spark, tables):
    texts = [
        "no",
        "opener",
        "",
        "a",
        "b",
        "v,24.01.02",
        *"0123456789",
        "video_id",
        "v,24.01.02",
    ]
    rows = make_numbered_rows(1, *texts) + make_numbered_rows(2, "next file")
    lines_df = read_table(spark, tables(export_lines=rows), "export_lines")
    assert collect_sorted_rows(rejoin_records(lines_df)) == [
        (1, 1, 5, "no opener  a b"),
        (1, 6, 11, "v,24.01.02 0 1 2 3 4 5 6 7 8 9"),
        (1, 17, 1, "video_id"),
        (1, 18, 1, "v,24.01.02"),
        (2, 1, 1, "next file"),
    ]


def test_repair_recovers_channel_date_and_views_from_misaligned_fields(spark, tables):
    quoted_channel = '"Beta, Inc"'
    cases = [
        (line(title="One, two, three"), "bare_comma", "Alpha"),
        (line(title="Top 1,2,3", channel=quoted_channel), "bare_comma", "Beta, Inc"),
        (line(title="Plain", channel="Beta, Inc"), "bare_comma", "Beta, Inc"),
        (line(channel="Beta,Inc", category_id=""), "bare_comma", "Beta,Inc"),
        (line(tags="a|b, c"), "bare_comma", "Alpha"),
        (
            line(title='"A 12\\""', channel=quoted_channel),
            "backslash_quote",
            "Beta, Inc",
        ),
        (line(title='"Say \\"a, b\\" now"'), "backslash_quote", "Alpha"),
        (line(title='"No, end'), "lost_quote", "Alpha"),
        (line(title='"No end', channel=quoted_channel), "lost_quote", "Beta, Inc"),
        (line(channel='"Beta, Inc'), "lost_quote", "Beta, Inc"),
        (line(time='"2024-02-09T17'), "lost_quote", "Alpha"),
        (line(tags='"a"|"b', description='"torn'), "lost_quote", "Alpha"),
        (line(title='"x"y' * 50_000 + ", z"), "bare_comma", "Alpha"),
    ]
    tables_dir = tables(
        export_lines=make_numbered_rows(1, *(text for text, _, _ in cases))
    )
    repaired_rows = collect_sorted_rows(repair_damaged_quoting(spark, tables_dir))
    assert [row[3:] for row in repaired_rows] == [
        (*case[1:], "2024-02-09", 100) for case in cases
    ]
    assert {len(model.raw_fields(row[2])) for row in repaired_rows} == {16}


def test_repair_skips_lines_without_misaligned_fields(spark, tables):
    texts = [
        *(
            HEADER,
            "",
            'a fragment, 1, 2"',
            line(),
            line(description='"torn, '),
            line() + ",more",
        ),
        *(
            line(title='"ends in \\"'),
            line(views='"1,000"'),
            line().partition(",100,")[0],
        ),
    ]
    result_df = repair_damaged_quoting(
        spark, tables(export_lines=make_numbered_rows(1, *texts))
    )
    assert [row[2:4] for row in collect_sorted_rows(result_df)] == [
        (text, None) for text in texts
    ]


def test_repaired_sample_lines_match_valid_lines_for_same_video(spark, data_dir):
    result_df = repair_damaged_quoting(spark, str(data_dir / "sf0.01"))
    video_id = F.substring_index("value", ",", 1)
    rows = collect_sorted_rows(
        result_df.select("damage", video_id, "channel_title", "publish_date")
    )
    valid_rows = {row[1:] for row in rows if row[0] is None}
    repaired_rows = [row[1:] for row in rows if row[0] is not None]
    assert len(repaired_rows) >= 15
    assert sum(row in valid_rows for row in repaired_rows) >= 0.9 * len(repaired_rows)


def test_cleanup_corrects_ranking_for_each_data_quality_issue(
    spark, tables, output_dir
):
    resent_lines = (HEADER, line("Twice", views=30))
    withdrawn_lines = (HEADER, line("Kept", views=7))
    malformed_lines = (
        line("Quoted", time='"2024-02-09T17"', views=50),
        line("Shifted", title="a, b", views=40),
        line("Torn", views=20, description='"begins'),
        'and,goes,on,Fragment,x,y,z,9000"',
    )
    contents = [
        resent_lines,
        resent_lines,
        withdrawn_lines,
        withdrawn_lines,
        malformed_lines,
        (line("Old", views=999),),
    ]
    file_names = {
        1: "a",
        2: "copy of a",
        3: "w",
        4: "copy of w",
        6: "old",
        7: "old",
        8: "w",
    }
    tables_dir = tables(
        export_lines=[
            row
            for n, texts in enumerate(contents, 1)
            for row in make_numbered_rows(n, *texts)
        ],
        export_files=[
            (file_id, name, "XA", timestamp_at(file_id))
            for file_id, name in file_names.items()
        ],
    )
    assert collect_sorted_rows(
        top_channels_after_cleanup(spark, tables_dir, output_dir)
    ) == [
        (1, "Quoted", 50, 0),
        (2, "Shifted", 40, None),
        (3, "Twice", 30, 60),
        (4, "Torn", 20, 20),
        (5, "Kept", 7, 14),
    ]
    assert spark.read.parquet(output_dir).count() == 5


def test_record_exceeding_max_lines_is_quarantined_line_by_line(
    spark, tables, output_dir
):
    invalid_rows = make_numbered_rows(
        2, *(f"x,y,z,Junk,x,y,z,{n}" for n in range(MAX_RECORD_LINES + 1))
    )
    tables_dir = tables(
        export_lines=make_numbered_rows(1, HEADER, line()) + invalid_rows
    )
    ranking_df = top_channels_after_cleanup(spark, tables_dir, output_dir)
    assert collect_sorted_rows(ranking_df) == [(1, "Alpha", 100, 100)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(output_dir).filter("quarantined").drop("quarantined")
        )
        == invalid_rows
    )
