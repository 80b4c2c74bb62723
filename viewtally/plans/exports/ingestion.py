"""Ingest delivered text files into the line and file tables used by downstream jobs."""

import posixpath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.plans.exports.validation import quarantine, count_verdicts
from viewtally.sources.filesystem import check_inputs_outside_output
from viewtally.sources.scratch import new_output_path, scratch_scope
from viewtally.sources.tables import read_table, write_table
from viewtally.sources.text import list_input_files, read_numbered_lines
from viewtally.sources.uploads import upload_file_name, write_upload_files

_OUTPUTS = ("export_lines.parquet", "export_files.parquet", "checked_lines")
_LANDING_FOLDERS = 3


def list_delivered_files(spark: SparkSession, input_paths: str) -> DataFrame:
    """List distinct input files with ``path_no``, ``source_file``, ``name`` and ``position``."""
    path_no_by_file = {}
    for path_no, file in list_input_files(spark, input_paths):
        path_no_by_file.setdefault(file, path_no)
    columns = {
        "path_no": pa.array(path_no_by_file.values(), pa.int32()),
        "source_file": pa.array(path_no_by_file, pa.string()),
        "name": pa.array(
            (unquote(posixpath.basename(file)) for file in path_no_by_file), pa.string()
        ),
        "position": pa.array(range(1, len(path_no_by_file) + 1), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def load_files(files: DataFrame, input_paths: str, output_dir: str) -> DataFrame:
    """Load and validate delivered files, and return the ``count_verdicts`` summary.

    ``files`` is the output of ``list_delivered_files`` with ``file_id`` and ``file_name``
    assigned. Every output is overwritten, so reruns do not create duplicates.
    """
    spark = files.sparkSession
    lines_path, files_path, checked_path = (f"{output_dir}/{name}" for name in _OUTPUTS)
    for path in (lines_path, files_path, checked_path):
        check_inputs_outside_output(spark, input_paths, path)
    lines = read_numbered_lines(spark, input_paths, files)
    lines = write_table(lines, lines_path, mode="overwrite")
    delivery_columns = {
        "market": F.lit(None).cast("string"),
        "delivered_at": F.current_timestamp(),
    }
    export_files = files.select("file_id", "file_name").withColumns(delivery_columns)
    export_files = write_table(export_files, files_path, mode="overwrite")
    return count_verdicts(quarantine(lines, checked_path, "overwrite"), export_files)


def ingest_files(spark: SparkSession, input_paths: str, output_dir: str) -> DataFrame:
    """Ingest text files into a directory of tables for the jobs that process deliveries.

    The input is a comma-separated list of files, directories or globs, plain or gzip. File IDs
    follow input order and ``delivered_at`` is the current time. Validation results are written
    to ``checked_lines``.
    """
    files = list_delivered_files(spark, input_paths)
    files = files.withColumnsRenamed({"position": "file_id", "name": "file_name"})
    return load_files(files, input_paths, output_dir)


def ingest_uploaded_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads into the line and file tables, and count each file's lines by verdict.

    Uploads are written to several landing directories, then loaded with their original IDs and
    file names.
    """
    output_dir = output_dir or new_output_path(spark)
    uploads = read_table(spark, tables_dir, "raw_uploads")
    with scratch_scope(spark) as landing_root:
        landing_dirs = [
            f"{landing_root}/{bucket}" for bucket in range(_LANDING_FOLDERS)
        ]
        for bucket, landing_dir in enumerate(landing_dirs):
            in_bucket = F.pmod("upload_id", F.lit(len(landing_dirs))) == bucket
            write_upload_files(uploads.filter(in_bucket), landing_dir)
        paths = ",".join(landing_dirs)
        metadata = uploads.select(
            upload_file_name(), F.col("upload_id").alias("file_id"), "file_name"
        )
        return load_files(
            list_delivered_files(spark, paths).join(metadata, "name"), paths, output_dir
        )
