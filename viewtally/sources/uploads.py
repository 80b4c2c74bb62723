"""Helpers for binary uploads, stored as rows of ``upload_id``, ``file_name`` and ``content``.

Spark has no built-in function to decompress gzip bytes or write a value as a file, so both use
``mapInArrow``. The UDFs are nested functions, which Spark serialises by value for the executors.
"""

import gzip
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.sources.filesystem import resolve_hadoop_path
from viewtally.sources.text import BYTE_ORDER_MARK

GZIP_SUFFIX = ".gz"


def extract_upload_lines(uploads: DataFrame, block_chars: int = 1 << 20) -> DataFrame:
    """Split uploads into physical lines: ``upload_id``, ``line_no`` (1-based) and ``value``.

    Parsing follows ``read_lines``. Each upload is decompressed as a stream and emitted in blocks
    of whole lines, about ``block_chars`` long, so the decompressed data need not fit in memory.
    """

    def read_blocks(content: bytes, is_gzipped: bool) -> Iterator[str]:
        stream = (
            gzip.GzipFile(fileobj=io.BytesIO(content))
            if is_gzipped
            else io.BytesIO(content)
        )
        reader = io.TextIOWrapper(
            stream, encoding="utf-8", errors="replace", newline=None
        )
        prefix = reader.read(1).removeprefix(BYTE_ORDER_MARK)
        while block := prefix + reader.read(block_chars) + reader.readline():
            prefix = ""
            yield block.removesuffix("\n")

    def decode_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for upload in (upload for batch in batches for upload in batch.to_pylist()):
            line_no = 1
            for block in read_blocks(upload["content"], upload["packed"]):
                rows.append(
                    {
                        "upload_id": upload["upload_id"],
                        "line_no": line_no,
                        "block": block,
                    }
                )
                line_no += block.count("\n") + 1
                buffered_chars += len(block) + 1
                if buffered_chars >= block_chars:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    is_gzipped = F.col("file_name").endswith(GZIP_SUFFIX)
    return (
        uploads.select("upload_id", is_gzipped.alias("packed"), "content")
        .mapInArrow(decode_uploads, "upload_id BIGINT, line_no BIGINT, block STRING")
        .select("upload_id", "line_no", F.posexplode(F.split("block", r"\n")))
        .select(
            "upload_id",
            (F.col("line_no") + F.col("pos")).alias("line_no"),
            F.col("col").alias("value"),
        )
    )


def upload_file_name() -> Column:
    """Return an expression for the file name that ``write_upload_files`` gives an upload."""
    # Shift IDs to be non-negative and zero-pad them, so names sort in numeric ID order.
    shifted_id = F.col("upload_id").cast("decimal(20,0)") - F.lit(-(2**63))
    suffix = F.when(F.col("file_name").endswith(GZIP_SUFFIX), GZIP_SUFFIX).otherwise("")
    return F.concat(
        F.lpad(shifted_id.cast("string"), 20, "0"), F.lit(".csv"), suffix
    ).alias("name")


def write_upload_files(uploads: DataFrame, folder: str) -> None:
    """Write each upload's raw bytes to a file, with names that sort in ``upload_id`` order.

    Base names come from the ID rather than the uploaded name, which prevents path traversal.
    Files are renamed into place once complete, so task retries never expose a partial file.
    """
    filesystem, path = resolve_hadoop_path(uploads.sparkSession, folder)
    filesystem.mkdirs(path)
    uri = quote(path.toString().replace("s3a://", "s3://", 1), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            for upload in batch.to_pylist():
                temp_path = f"{root}/.{upload['name']}.{attempt_id}"
                with arrow_fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(upload["content"])
                arrow_fs.move(temp_path, f"{root}/{upload['name']}")
            yield batch.select(["name"])

    written_files = uploads.select(upload_file_name(), "content").mapInArrow(
        write_partition, "name STRING"
    )
    written_files.write.format("noop").mode("append").save()
