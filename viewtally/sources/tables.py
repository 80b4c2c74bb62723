"""Input schemas and helpers for reading and writing Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "export_lines": "file_id BIGINT, line_no BIGINT, value STRING",
    "export_files": "file_id BIGINT, file_name STRING, market STRING, delivered_at TIMESTAMP",
    "raw_uploads": "upload_id BIGINT, file_name STRING, content BINARY",
    "legacy_lines": "legacy_file_id BIGINT, line_no BIGINT, value STRING",
    "video_snapshots": (
        "snapshot_id BIGINT, captured_at TIMESTAMP, received_at TIMESTAMP, market STRING, "
        "video_id STRING, title STRING, channel_title STRING, category_id BIGINT, "
        "publish_time STRING, tags STRING, views BIGINT, likes BIGINT, dislikes BIGINT, "
        "comment_count BIGINT"
    ),
    "video_categories": "category_id BIGINT, category_name STRING",
}

# Sort key that restores the input order of export_lines. Physical row order is not meaningful.
LINE_ORDER = ("file_id", "line_no")

# Files are split at row group boundaries, so small row groups keep read parallelism high even
# when only a few tasks wrote the table.
_ROW_GROUP_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write the rows as Parquet and read the table back. Overwrite mode replaces all partitions."""
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
