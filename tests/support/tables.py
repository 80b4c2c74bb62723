"""Helpers for building input tables and comparing results."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from viewtally.functions.layout import FIELD_NAMES
from viewtally.sources.tables import SCHEMAS

HEADER = ",".join(FIELD_NAMES)
START = datetime(2024, 3, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def line(channel="Alpha", time="2024-02-09T17:13:01.000Z", views=100, **overrides):
    """Build an export line from valid defaults, inserting the given fields as raw text."""
    fields = dict.fromkeys(FIELD_NAMES, "1") | {
        "video_id": "v1",
        "trending_date": "24.10.02",
        "title": '"A title"',
        "channel_title": channel,
        "publish_time": time,
        "tags": '"a"|"b, c"',
        "views": views,
        "thumbnail_link": "v1.jpg",
        "comments_disabled": "False",
        "ratings_disabled": "True",
        "video_removed": "False",
        "description": '"Some, text"',
    }
    return ",".join(map(str, (fields | overrides).values()))


def make_numbered_rows(file_id, *values):
    """Return ``(file_id, line_no, value)`` rows for one file, numbered from 1."""
    return [(file_id, line_no, value) for line_no, value in enumerate(values, 1)]


def timestamp_at(hours):
    """Return the timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def make_snapshot(snapshot_id, captured=0, received=None, **columns):
    """Build a snapshot row; ``captured`` and ``received`` are hours after ``START``."""
    defaults = {
        "market": "XA",
        "video_id": "v1",
        "title": "T",
        "channel_title": "C",
        "views": 1,
    }
    timestamps = {
        "captured_at": timestamp_at(captured),
        "received_at": timestamp_at(received or captured),
    }
    return {"snapshot_id": snapshot_id} | timestamps | defaults | columns


def write_rows(path, table_name, rows):
    """Write tuples or dicts as one Parquet file with the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=200)


def write_tables(folder, **rows_by_table):
    for name in SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, rows_by_table.get(name, ()))
    return str(folder)


def run_sql(tables_dir, query):
    """Run a DuckDB query over a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or an Arrow table as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(_ARROW_TYPES["TIMESTAMP"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-12) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_output_text(folder):
    """Return the text of an output directory's part files, concatenated in filename order."""
    return b"".join(file.read_bytes() for file in part_files(folder)).decode()


def written_lines(folder):
    return read_output_text(folder).split("\n")[:-1]
