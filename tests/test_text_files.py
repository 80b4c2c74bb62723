"""Tests for text I/O on files and uploaded bytes. Corrupted inputs are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tests.support import model
from tests.support.awkward_tables import BOM, make_edge_case_tables
from tests.support.tables import part_files, collect_sorted_rows, written_lines
from viewtally.plans.exports.inspection import read_text_files
from viewtally.sources import text
from viewtally.sources.tables import read_table
from viewtally.sources.uploads import extract_upload_lines, write_upload_files


def expected_upload_lines(uploads):
    return [
        (upload_id, line_number, value)
        for upload_id, name, content in sorted(uploads)
        for line_number, value in enumerate(model.decode_file_lines(name, content), 1)
    ]


def test_read_lines_handles_line_endings_bom_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(BOM.encode() + b'h\r\n"a\rb"\n\n\xe2\x82\xffc')
    lines = [row.value for row in text.read_lines(spark, str(tmp_path)).collect()]
    assert lines == ["h", '"a', 'b"', "", "\ufffd\ufffdc"]


def test_read_first_line_uses_first_non_empty_file(spark, tmp_path):
    input_dir = tmp_path / "100% ü"
    input_dir.mkdir()
    assert text.read_first_line(spark, str(input_dir)) is None
    (input_dir / "a.csv").write_bytes(b"")
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(BOM.encode()))
    (input_dir / "c (1) é.csv").write_text("first\nsecond\n")
    (input_dir / "d.csv").write_text("largest\n" * 1000)
    assert text.read_first_line(spark, str(input_dir)) == "first"


def test_read_first_line_skips_many_empty_files_in_few_jobs(spark, tmp_path):
    for file_index in range(90):
        content = (
            ""
            if file_index < 70
            else f"first of {file_index}\n" + "a later line\n" * file_index
        )
        (tmp_path / f"{file_index:02d}.csv.gz").write_bytes(
            gzip.compress(content.encode())
        )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "first line")
    first_line = text.read_first_line(spark, str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert first_line == "first of 70"
    assert len(sc.statusTracker().getJobIdsForGroup("first line")) <= 10


@pytest.mark.parametrize("sizes", [[9000], [10, 6000, 0, 3000]])
def test_input_order_is_preserved_across_splits(spark, configure, tmp_path, sizes):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    files = [
        [f"{file_index}:{n}" for n in range(size)]
        for file_index, size in enumerate(sizes)
    ]
    (tmp_path / "in").mkdir()
    for file_index, lines in enumerate(files):
        (tmp_path / "in" / f"{file_index}.csv").write_text("\n".join(lines))
    text.rewrite_in_order(spark, f"{tmp_path}/in", F.col("value"), f"{tmp_path}/out")
    assert written_lines(tmp_path / "out") == sum(files, [])
    assert text.read_first_line(spark, f"{tmp_path}/in") == "0:0"


def test_many_small_files_are_rewritten_by_few_tasks(spark, tasks_run, tmp_path):
    files = [
        [f"{BOM}{file_index}:{n}" for n in range(file_index * 7 % 11)]
        for file_index in range(300)
    ]
    (tmp_path / "in").mkdir()
    for file_index, lines in enumerate(files):
        content = (BOM + "\r\n".join(lines)).encode()
        name = f"{file_index:03d} [é] {{a,b}} *?\\ +%41.csv"
        if file_index % 5 == 0:
            name = f"{name}.gz"
            content = gzip.compress(content)
        (tmp_path / "in" / name).write_bytes(content)
    text.rewrite_in_order(spark, f"{tmp_path}/in", F.col("value"), f"{tmp_path}/out")
    assert tasks_run() <= 40
    assert len(part_files(tmp_path / "out")) == 4
    ordered_df = text.read_lines_with_positions(spark, f"{tmp_path}/out").orderBy(
        *text.TEXT_ORDER
    )
    assert [row.value for row in ordered_df.collect()] == sum(files, [])


@pytest.mark.parametrize("name", ["12:30", "[XA] 12:30"])
def test_rewrite_supports_colons_in_names_of_small_files(spark, tmp_path, name):
    lines = [f"{n:02d}" for n in range(20)]
    (tmp_path / "in").mkdir()
    for line in lines:
        (tmp_path / "in" / f"{line} {name}.csv").write_text(line)
    text.rewrite_in_order(spark, f"{tmp_path}/in", F.col("value"), f"{tmp_path}/out")
    assert written_lines(tmp_path / "out") == lines


def test_order_of_small_and_split_files_is_preserved_across_jobs(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "5k"})
    monkeypatch.setattr(text, "_SCANS_PER_JOB", 2)
    sizes = [*range(12), 3000, 1, 2, 2000, *range(30, 70)]
    files = [
        [f"{file_index}:{n}" for n in range(size)]
        for file_index, size in enumerate(sizes)
    ]
    for dir_name in ("in", "none", "out"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "out/part-older.txt").write_text("older\n")
    for file_index, lines in enumerate(files):
        (tmp_path / "in" / f"{file_index:02d}.csv").write_text("\n".join(lines))
    paths = f"{tmp_path}/in/4*,{tmp_path}/none,{tmp_path}/in"
    text.rewrite_in_order(spark, paths, F.col("value"), f"{tmp_path}/out", "overwrite")
    assert written_lines(tmp_path / "out") == sum(files[40:50] + files, [])
    assert len(part_files(tmp_path / "out")) < 25


def test_comma_separated_paths_are_read_in_listed_order(spark, tmp_path):
    for name in ("a.csv", "b.csv", "c.csv", "d,e.csv"):
        (tmp_path / name).write_text(f"{name}\n")
    paths = f"{tmp_path.as_uri()}/c.csv,{tmp_path.as_uri()}/{{b,a}}.csv"
    text.rewrite_in_order(spark, paths, F.col("value"), f"{tmp_path}/out")
    assert written_lines(tmp_path / "out") == ["c.csv", "a.csv", "b.csv"]
    assert text.read_first_line(spark, paths) == "c.csv"
    assert text.read_lines(spark, f"{tmp_path}/a.csv,{tmp_path}/b.csv").count() == 2
    assert collect_sorted_rows(text.read_lines(spark, f"{tmp_path}/d,e.csv")) == [
        ("d,e.csv",)
    ]


def test_lines_with_leading_bom_round_trip(spark, tmp_path):
    lines_df = spark.range(6, numPartitions=3).select(
        F.concat(F.lit(BOM), "id").alias("value")
    )
    text.write_lines(lines_df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        text.read_lines(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(lines_df)


@pytest.mark.parametrize("files", [1, 5])
def test_ordered_export_is_independent_of_file_count(spark, configure, tmp_path, files):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    lines = [f"{BOM}line {n}" for n in range(3000)] + ["", ""]
    unordered_df = spark.createDataFrame(
        random.Random(1).sample(list(enumerate(lines)), len(lines))
    )
    text.export_ordered(unordered_df, F.col("_2"), ["_1"], f"{tmp_path}/out", files)
    assert len(part_files(tmp_path / "out")) == files
    assert written_lines(tmp_path / "out") == lines
    assert collect_sorted_rows(text.read_ordered(spark, f"{tmp_path}/out")) == list(
        enumerate(lines, 1)
    )


def test_small_files_that_share_tasks_are_read_back_in_order(
    spark, tasks_run, tmp_path
):
    files = [
        [
            f"{BOM * (file_index % 2)}{file_index}:{n}"
            for n in range(file_index * 7 % 11)
        ]
        for file_index in range(100)
    ]
    for file_index, lines in enumerate(files):
        (tmp_path / f"part-{file_index:03d}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    assert collect_sorted_rows(text.read_ordered(spark, str(tmp_path))) == list(
        enumerate(sum(files, []), 1)
    )
    assert tasks_run() <= 40


def test_sample_upload_lines_match_reference_model(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    uploads = collect_sorted_rows(read_table(spark, tables_dir, "raw_uploads"))
    assert collect_sorted_rows(
        read_text_files(spark, tables_dir)
    ) == expected_upload_lines(uploads)


@pytest.mark.parametrize("block_chars", [1, 500, 1 << 20])
def test_upload_lines_are_independent_of_block_size(spark, tables, block_chars):
    small_payloads = [
        b"\n",
        b"\r\r\n\n",
        b"a",
        b"\xef\xbb",
        (BOM * 2).encode(),
        "a\u2028b\x85\x0cc".encode(),
    ]
    uploads = make_edge_case_tables()["raw_uploads"] + [
        (n, "x", b) for n, b in enumerate(small_payloads, 100)
    ]
    uploads_df = read_table(spark, tables(raw_uploads=uploads), "raw_uploads")
    assert collect_sorted_rows(
        extract_upload_lines(uploads_df, block_chars)
    ) == expected_upload_lines(uploads)


def test_write_upload_files_preserves_lines_and_order(spark, awkward_dir, tmp_path):
    uploads_dir = f"{tmp_path}/up loads"
    write_upload_files(read_table(spark, awkward_dir, "raw_uploads"), uploads_dir)
    text.rewrite_in_order(spark, uploads_dir, F.col("value"), f"{tmp_path}/100% out")
    ordered_df = text.read_lines_with_positions(spark, f"{tmp_path}/100% out").orderBy(
        *text.TEXT_ORDER
    )
    lines = [row.value for row in ordered_df.collect()]
    assert lines == [
        row[2] for row in expected_upload_lines(make_edge_case_tables()["raw_uploads"])
    ]
