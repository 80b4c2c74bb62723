"""Write pages to WARC archives and read archives as a chunked record table.

Both directions represent payloads as one row per record and chunk number. A reader therefore never
has to buffer a whole record, and can read payloads above Spark's 2 GB limit for a single value.
Each chunk carries a running digest, so the last chunk has the digest of the full payload.

Tasks open archives directly, so the directory must be on a file system that PyArrow supports.
"""

import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewtally.llm.support.expressions import indexes, or_empty
from viewtally.llm.warc.records import RECORD_END, read_chunks, build_record_headers
from viewtally.operators.skew import lookup_join
from viewtally.operators.sparse import bloom_filter_join
from viewtally.sources.filesystem import create_empty_file, resolve_hadoop_path
from viewtally.sources.scratch import materialize

DEFAULT_CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 512
_GZIP_FORMAT = 31
_GZIP_LEVEL = 3

_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record,
    and the others become revisit records that refer to it. Rows that tie for the largest id are
    all responses, and null ids sort lowest. Rows with the same id and payload share a record id.
    A missing URL is written as ``about:blank``. Other columns are ignored.

    Each task writes one file, with one gzip member per record. The file is written to a temporary
    path and renamed on completion, so task retries leave no partial or duplicate archives.

    Payloads of any length are written ``chunk_bytes`` at a time. Empty input produces a directory
    with no archives.
    """
    spark = pages.sparkSession
    filesystem, path = resolve_hadoop_path(spark, output_dir)
    if filesystem.exists(path):
        raise FileExistsError(output_dir)
    filesystem.mkdirs(path)
    output_dir = path.toString()
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first := next(chunks, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.warc.gz"
        fs, root = _resolve_arrow_path(output_dir)
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for compressed in _compress_records(chain([first], chunks), date):
                file.write(compressed)
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": [name]})

    chunks = _chunk_pages(_with_original_id(pages, min_revisit_bytes), chunk_bytes)
    chunks.mapInArrow(write_partition, "name STRING").write.format("noop").mode(
        "append"
    ).save()
    create_empty_file(spark, f"{output_dir}/_SUCCESS")


def read_chunk_table(
    spark: SparkSession, path: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files from a directory or glob, one row per payload chunk.

    The columns are ``record_id``, ``file`` and the fields of ``records.Chunk``. Each file is
    streamed by one task. A corrupt file fails the job, and an empty directory returns no rows.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CHUNK_SCHEMA))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            fs, file_path = _resolve_arrow_path(file)
            with io.BufferedReader(
                fs.open_input_stream(file_path), _BATCH_BYTES
            ) as stream:
                for chunk in read_chunks(stream, chunk_bytes):
                    rows.append((file, *chunk))
                    buffered_bytes += len(chunk.data)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        yield to_record_batch(rows)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    chunks = files.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.select(F.col("fields")["warc-record-id"].alias("record_id"), "*")


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record and revisits resolved, without shuffling payloads.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. A revisit takes its length and digest from the referenced
    record, and ``refers_to`` is that record's page id. All three are null if it is missing.
    """
    fields = F.col("fields")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            fields["page-id"].try_cast("bigint").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            fields["warc-refers-to"].alias("original"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    revisits = records.where(is_revisit).drop(*payload_cols)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.withColumn("original", F.col("record_id"))
        .join(revisits.select("original").distinct(), "original", "left_semi")
        .groupBy("original")
        .agg(
            F.max(F.struct(*payload_cols, F.col("page_id").alias("refers_to"))).alias(
                "found"
            )
        )
        .select("original", "found.*")
    )
    resolved = lookup_join(revisits, originals, ["original"], "record_id", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("original")


def _with_original_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id``, which is null unless the page is a revisit."""
    payload = or_empty("html").cast("binary")
    # Archives record SHA-1, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    pages = bloom_filter_join(pages, duplicates, "content", "left", spread="page_id")
    return pages.withColumn("original_id", F.nullif("original_id", "page_id"))


def _chunk_pages(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each page into consecutive chunk rows; only the first has the ``page`` metadata."""
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    length = F.length("payload").alias("length")
    sha1 = F.unhex(F.sha1("payload")).alias("sha1")
    pages = pages.select(
        F.struct("page_id", "url", "content", "original_id", length, sha1).alias(
            "page"
        ),
        F.when(F.col("original_id").isNull(), F.col("payload"))
        .otherwise(b"")
        .alias("stored"),
    )
    n_chunks = F.greatest(F.ceil(F.length("stored") / chunk_bytes), F.lit(1))
    parts = F.transform(
        indexes(n_chunks),
        lambda n: F.substring("stored", (n - 1) * chunk_bytes + 1, chunk_bytes),
    )
    pages = pages.select("page", n_chunks.alias("chunks"), parts.alias("parts"))
    return pages.select(
        "page", "chunks", F.posexplode_outer("parts").alias("no", "data")
    ).select(
        F.when(F.col("no") == 0, F.col("page")).alias("page"),
        (F.col("no") == F.col("chunks") - 1).alias("is_last"),
        "data",
    )


def _compress_records(chunks: Iterator[dict], date: str) -> Iterator[bytes]:
    for chunk in chunks:
        if chunk["page"] is not None:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            yield compressor.compress(build_record_headers(chunk["page"], date))
        yield compressor.compress(chunk["data"])
        if chunk["is_last"]:
            yield compressor.compress(RECORD_END) + compressor.flush()


def _resolve_arrow_path(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://", 1), safe=":/@")
    )
