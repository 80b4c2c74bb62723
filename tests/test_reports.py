"""Tests for the text jobs and their output files, using a synthetic export with malformed lines."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import model
from tests.support.tables import (
    HEADER,
    timestamp_at,
    line,
    make_numbered_rows,
    part_files,
    collect_sorted_rows,
    written_lines,
)
from viewtally.plans.reports import chain
from viewtally.plans.reports.markets import run_reports_per_market
from viewtally.plans.reports.normalize import merge_export, normalize_export
from viewtally.plans.reports.rankings import channel_ranking_full, rank_field
from viewtally.plans.reports.top_ten import write_channel_report, write_date_report
from viewtally.sources.tables import read_table

# (raw line, normalized line) pairs. None means normalization leaves the line unchanged.
EXPORT = [
    ("video_id,c1,c2,channel_title,c4,publish_time,c6,views", None),
    (
        "v1,x,x,Alpha,x,2017-11-13T17:13:01.000Z,x,100",
        "v1,x,x,Alpha,x,2017-11-13,x,100",
    ),
    (
        "v1,x,x,Alpha,x,2017-11-13T17:13:01.000Z,x,150",
        "v1,x,x,Alpha,x,2017-11-13,x,150",
    ),
    (
        'v2,x,"a, b","Beta, Inc",x,2017-11-14T00:00:00.000Z,"a"|"b",300',
        'v2,x,"a, b","Beta, Inc",x,2017-11-14,"a"|"b",300',
    ),
    ('v3,x,x,"The ""Q"" Show",x,2017-11-14,x,"40"', None),
    (
        "v4,x,x,  Alpha  ,x,2017-11-13T01:00:00.000Z,x, +5",
        "v4,x,x,  Alpha  ,x,2017-11-13,x, +5",
    ),
    ("v5,x,x,alpha,x,2017-1-3,x,1.5", None),
    ("v6,x,x,Gamma,x,9999-99-99T00:00,x,-7", "v6,x,x,Gamma,x,9999-99-99,x,-7"),
    (
        'v7,x,x,Delta,x,"2017-11-13T17:13:01.000Z",x,999',
        'v7,x,x,Delta,x,"2017-11-1,x,999',
    ),
    ("v8,x,x,,x, 2017-11-13T17:13:01.000Z,x,20", "v8,x,x,,x, 2017-11-1,x,20"),
    ("v9,x,x,Eps,x,2017-11-15T00:00:00.000Z", "v9,x,x,Eps,x,2017-11-15"),
    ('tail of a description"', None),
    ("", None),
    ("video_id,c1,c2,channel_title,c4,publish_time,c6,views", None),
    ("video_id,d1,d2,channel_title,d4,publish_time,d6,views", None),
    (
        f"v10,x,x,Zeta,x,not a date at all,x,{2**63}",
        f"v10,x,x,Zeta,x,not a date,x,{2**63}",
    ),
    ('v11,x,x,Eta,x,"2017-11-13",x,8', 'v11,x,x,Eta,x,"2017-11-1,x,8'),
]
RAW = [raw for raw, _ in EXPORT]
NORMALIZED = [normalized or raw for raw, normalized in EXPORT]
CHANNEL_REPORT = [
    '("Beta, Inc",300)',
    '("Alpha",255)',
    '("The Q Show",40)',
    '("",20)',
] + [f'("{title}",0)' for title in ("Delta", "Eps", "Eta", "UNKNOWN", "Zeta", "alpha")]
DATE_REPORT = [
    "(2017-11-13, 3)",
    "(2017-11-14, 2)",
    "(2017-11-15, 1)",
    "(9999-99-99, 1)",
]


def write_text_file(folder, lines):
    path = folder / "export.csv"
    path.write_text("".join(f"{text}\n" for text in lines))
    return str(path)


def read_chain_outputs(folder):
    names = (chain.NORMALIZED_FOLDER, *chain.REPORT_FOLDERS.values())
    return [written_lines(folder / name) for name in names]


@pytest.mark.parametrize(
    ("job", "lines", "expected"),
    [
        (normalize_export, RAW, NORMALIZED),
        (write_channel_report, NORMALIZED, CHANNEL_REPORT),
        (write_date_report, NORMALIZED, DATE_REPORT),
        (write_channel_report, [], []),
        (write_date_report, RAW[:1], []),
        (write_channel_report, NORMALIZED[1:3] * 2, ['("Alpha",300)']),
    ],
)
def test_standalone_job_writes_one_file_and_refuses_to_overwrite(
    spark, tmp_path, job, lines, expected
):
    job(spark, write_text_file(tmp_path, lines), f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(spark, write_text_file(tmp_path, [HEADER, line()]), f"{tmp_path}/out")
    assert len(part_files(tmp_path / "out")) == 1
    assert written_lines(tmp_path / "out") == expected


def test_pipeline_overwrites_stale_and_partial_outputs(spark, tmp_path):
    output_path = tmp_path / "out"
    chain.run_chain(spark, write_text_file(tmp_path, [HEADER]), str(output_path))
    assert read_chain_outputs(output_path) == [[HEADER], [], []]
    (output_path / chain.NORMALIZED_FOLDER / "part-0-left-by-a-stop.txt").write_text(
        "a,b\n"
    )
    (output_path / "task2_top_channels" / "_temporary").mkdir()
    chain.run_chain(spark, write_text_file(tmp_path, RAW), str(output_path))
    assert read_chain_outputs(output_path) == [NORMALIZED, CHANNEL_REPORT, DATE_REPORT]


def test_pipeline_stops_at_first_failure(spark, tmp_path):
    export_path = write_text_file(
        tmp_path, [HEADER, line(views=2**63 - 1), line(views=1)]
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        chain.run_chain(spark, export_path, f"{tmp_path}/out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        chain.NORMALIZED_FOLDER
    ]


def test_pipeline_refuses_to_overwrite_its_input(spark, tmp_path):
    (tmp_path / chain.NORMALIZED_FOLDER).mkdir()
    export_path = write_text_file(tmp_path / chain.NORMALIZED_FOLDER, RAW)
    with pytest.raises(ValueError, match="would replace"):
        chain.run_chain(spark, export_path, str(tmp_path))


def test_merge_export_overwrites_previous_output(spark, tmp_path):
    merge_export(
        spark, write_text_file(tmp_path, RAW[::-1]), f"{tmp_path}/out", files=4
    )
    merge_export(spark, write_text_file(tmp_path, RAW), f"{tmp_path}/out")
    assert len(part_files(tmp_path / "out/merged.csv")) == 1
    assert written_lines(tmp_path / "out/merged.csv") == NORMALIZED


@pytest.mark.parametrize("sample", [False, True])
def test_pipeline_on_uploads_matches_reference_model(
    spark, awkward_dir, data_dir, tmp_path, sample
):
    tables_dir = str(data_dir / "sf0.01") if sample else awkward_dir
    uploads = collect_sorted_rows(read_table(spark, tables_dir, "raw_uploads"))
    lines = [
        text
        for _, name, content in uploads
        for text in model.decode_file_lines(name, content)
    ]
    result = chain.run_all_jobs_on_uploads(spark, tables_dir, str(tmp_path))
    expected_reports = model.expected_reports(lines)
    assert read_chain_outputs(tmp_path) == [
        list(map(model.normalized, lines)),
        *expected_reports,
    ]
    assert collect_sorted_rows(result) == [
        (name, position, text)
        for name, report in zip(chain.REPORT_FOLDERS.values(), expected_reports)
        for position, text in enumerate(report, 1)
    ]


def test_each_market_uses_its_own_header_and_writes_two_reports(
    spark, tables, tmp_path
):
    lines_by_market = {
        "XA": [HEADER, *(line(f"C{n}", views=n) for n in range(12))],
        "XB": [line("First"), HEADER, line("Second", time="soon")],
    }
    tables_dir = tables(
        export_lines=make_numbered_rows(1, *lines_by_market["XA"])
        + make_numbered_rows(2, *lines_by_market["XB"]),
        export_files=[(1, "a", "XA", timestamp_at(0)), (2, "b", "XB", timestamp_at(0))],
    )
    reports_dir = tmp_path / "market_reports"
    (reports_dir / "market=gone").mkdir(parents=True)
    (tmp_path / "unrelated").mkdir()
    run_reports_per_market(spark, tables_dir, str(tmp_path))
    assert (tmp_path / "unrelated").exists() and not (
        reports_dir / "market=gone"
    ).exists()
    for market, lines in lines_by_market.items():
        partition_dirs = [
            reports_dir / f"market={market}/report={name}"
            for name in ("channels", "dates")
        ]
        assert [len(part_files(folder)) for folder in partition_dirs] == [1, 1]
        assert tuple(map(written_lines, partition_dirs)) == model.expected_reports(
            lines
        )


@pytest.mark.usefixtures("as_if_large")
def test_full_ranking_preserves_order_across_part_files(spark, tables, tmp_path):
    lines = [line(f"C{n:02}", views=n // 2 - 5) for n in range(40)]
    channel_ranking_full(
        spark,
        tables(export_lines=make_numbered_rows(1, HEADER, *lines)),
        f"{tmp_path}/out",
    )
    expected_order = sorted(range(40), key=lambda n: (-(n // 2), n))
    assert len(part_files(tmp_path / "out")) > 1
    assert written_lines(tmp_path / "out") == [
        f'("C{n:02}",{n // 2 - 5})' for n in expected_order
    ]


def test_rank_field_accepts_custom_field_positions_and_limit(spark):
    lines_df = spark.createDataFrame([(text,) for text in NORMALIZED], "value STRING")
    assert collect_sorted_rows(rank_field(lines_df, RAW[0], k=2)) == [
        (1, "Beta, Inc", 300),
        (2, "Alpha", 255),
    ]
    assert collect_sorted_rows(rank_field(lines_df, RAW[0], 5, 7, 1)) == [
        (1, "2017-11-14", 340)
    ]
