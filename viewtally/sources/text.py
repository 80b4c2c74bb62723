"""Readers and writers for text files with one record per physical line.

An input is a file, a folder, a glob, or a comma-separated list of these. Input order is
determined by position in that list, then by file name.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from viewtally.operators.skew import lookup_join
from viewtally.session import get_shuffle_partitions, get_max_partition_bytes
from viewtally.sources.filesystem import (
    create_empty_file,
    to_exact_paths,
    glob_paths,
    supports_exact_path,
    split_paths,
    resolve_hadoop_path,
)
from viewtally.sources.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"

# Columns of ``read_lines_with_positions`` that identify a split and sort rows into input order.
_SPLIT = ("path_no", "source_file", "split_start")
TEXT_ORDER = (*_SPLIT, "place")

# Spark pads part file numbers to five digits; beyond that, names no longer sort numerically.
MAX_ORDERED_FILES = 100_000

# Estimated cost of opening a file. Spark's 4 MB default packs too few small files into a task.
_OPEN_COST_BYTES = 64 << 10

# Size limits for a run: consecutive small files read by one task. Shorter runs are not worth a
# separate scan, and longer runs would create straggler tasks.
_MIN_RUN_FILES = 8
_MAX_RUN_FILES = 2000

# Limit the scans per job, because all of them are serialised and sent to every task.
_SCANS_PER_JOB = 128

# Scan planning mostly waits on file listing, so several scans are planned concurrently.
_MAX_CONCURRENT_PLANS = 4

# Renames are I/O-bound, so many run concurrently.
_MAX_CONCURRENT_RENAMES = 32

# Approximate growth factor for the number of files covered by each probe for the first line.
_PROBE_GROWTH = 4

# Maximum length of arrays with one element per line, since a compressed split can be any size.
_KEY_BATCH_SIZE = 1 << 16

# monotonically_increasing_id stores the row index within the partition in these low bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, paths: str) -> DataFrame:
    """Read plain or compressed text files into a ``value`` column, one row per line.

    LF, CR and CRLF end a line, even inside quotes. A file's leading byte order mark (BOM) is
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    scan = spark.read.text(split_paths(spark, paths))
    return scan.select(F.make_valid_utf8("value").alias("value"))


def read_lines_with_positions(spark: SparkSession, paths: str) -> DataFrame:
    """Read lines as ``read_lines`` does, adding the ``TEXT_ORDER`` and ``file_size`` columns.

    ``place`` increments by one per line within a split. It may not start at 0, because small
    files share a task. Scan settings are pinned to keep it deterministic across evaluations.
    """
    parallelism = spark.sparkContext.defaultParallelism
    scan_session = _create_scan_session(
        spark, openCostInBytes=_OPEN_COST_BYTES, minPartitionNum=parallelism
    )
    scans = [
        _with_position_columns(scan_session.read.text(path), path_no)
        for path_no, path in enumerate(split_paths(spark, paths))
    ]
    return _union_scans(spark, scans)


def list_input_files(spark: SparkSession, paths: str) -> list[tuple[int, str]]:
    """Return ``(path_no, source_file)`` for each file in input order, including empty files."""

    def list_uris(path: str) -> list[str]:
        # Join the URIs in the JVM, because Py4J makes one call per item to fetch an array.
        java_array = spark.read.text(path)._jdf.inputFiles()
        return (
            spark._jvm.scala.Predef.genericWrapArray(java_array)
            .mkString("\0")
            .split("\0")
        )

    # Match the metadata column, which uses one slash instead of three for an empty authority.
    return [
        (path_no, file.replace(":///", ":/", 1))
        for path_no, path in enumerate(split_paths(spark, paths))
        for file in sorted(filter(None, list_uris(path)))
    ]


def read_first_line(spark: SparkSession, paths: str) -> str | None:
    """Return the first line of the first non-empty file, or None if the input is empty.

    Spark scans the largest files first, so the first row of a full scan may be the wrong line.
    If the first file is empty, the rest are probed in exponentially larger batches, one job each.
    """
    files = list(dict.fromkeys(file for _, file in list_input_files(spark, paths)))
    scan = spark.read.text(split_paths(spark, paths))
    source_file = F.col("_metadata.file_path")
    line = F.make_valid_utf8("value")
    num_probed = 0
    while batch := files[num_probed : _PROBE_GROWTH * num_probed + 1]:
        lines = scan.filter(source_file.isin(batch))
        if len(batch) == 1:
            first_lines = lines.select(source_file, line).limit(1)
        else:
            position = F.struct("_metadata.file_block_start", _row_index_in_partition())
            lines = lines.select(source_file, line, position).toDF(
                "file", "line", "place"
            )
            first_lines = lines.groupBy("file").agg(F.min_by("line", "place"))
        if first_line_by_file := dict(first_lines.collect()):
            return next(
                first_line_by_file[file] for file in batch if file in first_line_by_file
            )
        num_probed += len(batch)
    return None


def write_lines(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``value`` as one text file per task, so that it round-trips through ``read_lines``.

    If a file's first line starts with U+FEFF, a BOM is prepended so that readers strip the BOM
    and preserve the original character.
    """
    _write_text(
        lines.select(_escape_leading_bom(_row_index_in_partition() == 0)), path, mode
    )


def rewrite_in_order(
    spark: SparkSession, input_paths: str, line: Column, path: str, mode: str = "error"
) -> None:
    """Write the ``line`` expression for each input ``value`` to files named in input order.

    No shuffle is needed. Each run of consecutive small files produces one output file, as does
    each split of the remaining files. Output files are then renamed by input position, and
    ``_SUCCESS`` is written after all renames finish. The file format matches ``write_lines``.
    """
    paths = split_paths(spark, input_paths)
    runs = [_group_files_into_runs(spark, input_path) for input_path in paths]
    split_id = F.concat_ws("-", "path_no", F.sha2("first_file", 256), "split_start")
    for lines in _read_runs(spark, paths, runs):
        (
            lines.select(
                split_id.alias("split"), "source_file", "place", line.alias("value")
            )
            .sortWithinPartitions("split", "source_file", "place")
            .select("split", _escape_leading_bom(_row_index_in_partition() == 0))
            .write.mode(mode)
            .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .partitionBy("split")
            .text(path, compression="none")
        )
        mode = "append"
    file_by_digest = {
        sha256(run[0].encode()).hexdigest(): run[0]
        for path_runs in runs
        for run in path_runs
    }

    def get_input_position(part_file: str) -> tuple[int, str, int]:
        path_no, digest, split_start = (
            part_file.split("/")[-2].removeprefix("split=").split("-")
        )
        return int(path_no), file_by_digest[digest], int(split_start)

    filesystem, folder = resolve_hadoop_path(spark, path)

    def rename_part_file(index: int, part_file: str) -> None:
        partition_folder, file_name = part_file.split("/")[-2:]
        target = folder.suffix(f"/part-{index:09d}.txt")
        if not filesystem.rename(
            folder.suffix(f"/{partition_folder}/{file_name}"), target
        ):
            raise OSError(f"{part_file} could not be renamed")
        filesystem.delete(folder.suffix(f"/{partition_folder}"), False)

    part_files = sorted(
        glob_paths(spark, path, "split=*/part-*"), key=get_input_position
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, range(len(part_files)), part_files))
    create_empty_file(spark, f"{path}/_SUCCESS")


def write_per_market(
    lines: DataFrame, markets: DataFrame, header: str, path: str
) -> None:
    """Overwrite ``path`` with a ``market=<market>`` text partition for each of ``markets``.

    In each partition, the first file by name starts with the header. Lines that start with U+FEFF
    go right after it, because readers would strip that character as a BOM at the start of a file.
    """
    lines = lines.select("market", "value", F.lit(1).alias("rank"))
    starts_with_bom = F.col("value").startswith(BYTE_ORDER_MARK)
    first_file_lines = lines.filter(starts_with_bom).union(
        markets.select("market", F.lit(header), F.lit(0))
    )
    (
        first_file_lines.repartition("market")
        .union(lines.filter(~starts_with_bom))
        .sortWithinPartitions("market", "rank")
        .drop("rank")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .partitionBy("market")
        .text(path, compression="none")
    )


def read_per_market(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_per_market`` as ``market`` and ``value`` columns."""
    schema = "market STRING, value STRING"
    if not glob_paths(spark, path, "market=*"):
        return spark.createDataFrame([], schema).limit(0)
    lines = spark.read.schema(schema).text(path)
    # Spark writes empty strings to the default partition, which is read back as null.
    return lines.select(F.coalesce("market", F.lit("")).alias("market"), "value")


def write_report(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write the ``value`` column of a top-k ranking to one file, in ``rank`` order, with no header."""
    _write_text(
        lines.coalesce(1).sortWithinPartitions("rank").select("value"), path, mode
    )


def sort_for_write(
    lines: DataFrame, order_by: Sequence[Column | str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that output files, in name order, follow ``order_by``.

    ``files`` is the maximum number of output files. If None, Spark chooses based on data size.
    """
    if files is None and get_shuffle_partitions(lines.sparkSession) > MAX_ORDERED_FILES:
        files = MAX_ORDERED_FILES
    if files is None:
        return lines.orderBy(*order_by)
    if not 1 <= files <= MAX_ORDERED_FILES:
        raise ValueError(
            f"files must be between 1 and {MAX_ORDERED_FILES}, not {files}"
        )
    return lines.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)


def export_ordered(
    df: DataFrame,
    line: Column,
    order_by: Sequence[Column | str],
    path: str,
    files: int | None = 1,
    mode: str = "error",
) -> None:
    """Write each row's ``line`` verbatim, sorted by ``order_by`` across files in name order.

    ``line`` is evaluated after the shuffle so that range sampling does not also compute it.
    """
    _write_text(sort_for_write(df, order_by, files).select(line), path, mode)


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_ordered`` as ``position`` (1-based) and ``value`` columns.

    A line's position is its index within its split plus the line counts of all preceding splits,
    which avoids sorting or copying the lines themselves.
    """
    lines = read_lines_with_positions(spark, path)
    bytes_read = F.sum("byte_count").over(Window.partitionBy("source_file"))
    # A leading U+FEFF is the only content that the reader skips in these files.
    bom_skipped = (F.col("split_start") == 0) & (bytes_read < F.col("file_size"))
    bom_position = F.when(bom_skipped, F.col("first_place")).alias("marked_place")
    offsets = _compute_split_sizes(lines).select(
        _split_key(), "line_count", _split_offset(Window.orderBy(*_SPLIT)), bom_position
    )
    bom_prefix = F.when(
        F.col("place") == F.col("marked_place"), BYTE_ORDER_MARK
    ).otherwise("")
    return _with_offsets(lines, offsets).select(
        (F.col("offset") + F.col("place") + 1).alias("position"),
        F.concat(bom_prefix, "value").alias("value"),
    )


def read_numbered_lines(
    spark: SparkSession, paths: str, file_ids: DataFrame
) -> DataFrame:
    """Read lines as ``file_id``, ``line_no`` (1-based) and ``value``; a file may span many tasks.

    ``file_ids`` maps ``(path_no, source_file)`` to ``file_id``. Files missing from that mapping
    are skipped.
    """
    lines = read_lines_with_positions(spark, paths)
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    splits = _compute_split_sizes(lines).join(file_ids, ["path_no", "source_file"])
    offsets = splits.select(
        _split_key(), "line_count", "file_id", _split_offset(file_window)
    )
    line_no = (F.col("offset") + F.col("place") + 1).alias("line_no")
    return _with_offsets(lines, offsets).select("file_id", line_no, "value")


def _create_scan_session(spark: SparkSession, **file_settings: int) -> SparkSession:
    """Clone the session with ``spark.sql.files`` overrides that stay in effect for its scans."""
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for name, value in file_settings.items():
        scan_session.conf.set(f"spark.sql.files.{name}", value)
    # Cap listing parallelism, or Spark would launch one task per explicitly listed file.
    parallelism = spark.sparkContext.defaultParallelism
    scan_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    return scan_session


def _with_position_columns(scan: DataFrame, path_no: int) -> DataFrame:
    return scan.select(
        F.lit(path_no).alias("path_no"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        _row_index_in_partition().alias("place"),
        F.col("_metadata.file_size").alias("file_size"),
        F.make_valid_utf8("value").alias("value"),
    )


def _union_scans(spark: SparkSession, scans: Sequence[DataFrame]) -> DataFrame:
    caller_session_df = spark.createDataFrame([], scans[0].schema).limit(0)
    return reduce(DataFrame.union, scans, caller_session_df)


def _group_files_into_runs(spark: SparkSession, path: str) -> list[list[str]]:
    """Group non-empty files into ordered runs: small files that fit one task, or a single file."""
    reader = _create_scan_session(spark, openCostInBytes=_OPEN_COST_BYTES).read.format(
        "binaryFile"
    )
    file_sizes = (
        reader.load(path).select("_metadata.file_path", "_metadata.file_size").collect()
    )
    if not all(supports_exact_path(file) for file, _ in file_sizes):
        return [[file] for file, _ in sorted(file_sizes)]
    files_per_core = -(-len(file_sizes) // spark.sparkContext.defaultParallelism)
    max_files = min(max(files_per_core, _MIN_RUN_FILES), _MAX_RUN_FILES)
    max_bytes = get_max_partition_bytes(spark)
    groups, remaining_bytes = [], 0
    for file, size in sorted(file_sizes):
        if not groups or size > remaining_bytes or len(groups[-1]) == max_files:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(file)
        remaining_bytes -= size
    runs = []
    for group in groups:
        runs += [group] if len(group) >= _MIN_RUN_FILES else [[file] for file in group]
    return runs


def _read_runs(
    spark: SparkSession, paths: Sequence[str], runs: Sequence[list[list[str]]]
) -> Iterator[DataFrame]:
    """Yield one DataFrame of lines per job, with position columns and each run's ``first_file``.

    Spark packs files into tasks by size rather than name, so each multi-file run gets its own
    single-task scan. A path's single-file runs share one scan with a task per split.
    """
    per_split_session = _create_scan_session(
        spark, openCostInBytes=get_max_partition_bytes(spark)
    )
    single_task_session = _create_scan_session(
        spark, minPartitionNum=1, maxPartitionBytes=1 << 62
    )
    scan_specs = []
    for path_no, path in enumerate(paths):
        multi_file_runs = [run for run in runs[path_no] if len(run) > 1]
        single_files = [run[0] for run in runs[path_no] if len(run) == 1]
        single_file_paths = (
            to_exact_paths(spark, single_files) if multi_file_runs else [path]
        )
        scan_specs.append(
            (per_split_session, path_no, single_file_paths, F.col("source_file"))
        )
        scan_specs += [
            (single_task_session, path_no, to_exact_paths(spark, run), F.lit(run[0]))
            for run in multi_file_runs
        ]

    def plan_scan(
        session: SparkSession, path_no: int, files: Sequence[str], first_file: Column
    ) -> DataFrame:
        return _with_position_columns(session.read.text(files), path_no).withColumn(
            "first_file", first_file
        )

    for start in range(0, len(scan_specs), _SCANS_PER_JOB):
        with ThreadPoolExecutor(_MAX_CONCURRENT_PLANS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(plan_scan), *scan_spec)
                for scan_spec in scan_specs[start : start + _SCANS_PER_JOB]
            ]
        yield _union_scans(spark, [future.result() for future in futures])


def _compute_split_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_SPLIT, "file_size").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("value") + 1).alias("byte_count"),
        F.min("place").alias("first_place"),
    )


def _split_key() -> Column:
    return F.xxhash64(*_SPLIT).alias("split")


def _split_offset(window: WindowSpec) -> Column:
    """Return the per-split offset to add to ``place`` to get a 0-based line index."""
    lines_before = F.sum("line_count").over(window) - F.col("line_count")
    return (lines_before - F.col("first_place")).alias("offset")


def _with_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    offsets = materialize(offsets)
    # Generate one join key per line from the counts, so a large lookup need not rescan the files.
    batch_size = F.lit(_KEY_BATCH_SIZE)
    lines_left = F.explode(F.sequence("line_count", F.lit(1), -batch_size)).alias(
        "lines_left"
    )
    join_keys = offsets.select("split", lines_left)
    join_keys = join_keys.select(
        "split", F.explode(F.sequence(F.lit(1), F.least("lines_left", batch_size)))
    )
    lines = lines.select("*", _split_key())
    return lookup_join(
        lines, offsets.drop("line_count"), ["split"], "place", key_source=join_keys
    )


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _escape_leading_bom(is_first_line: Column) -> Column:
    line = F.col("value")
    line_with_bom = F.concat(F.lit(BYTE_ORDER_MARK), line)
    return F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), line_with_bom
    ).otherwise(line)


def _write_text(lines: DataFrame, path: str, mode: str) -> None:
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path, compression="none")
