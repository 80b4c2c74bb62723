"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so it resolves identically on every node."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path, without expanding globs."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def split_paths(spark: SparkSession, paths: str) -> list[str]:
    """Split a comma-separated list of files, folders or globs.

    Commas inside glob braces are not delimiters. A string that is itself an existing path is
    not split.
    """
    entries = re.findall(r"(?:\{[^}]*\}|[^,])+", paths)
    if len(entries) < 2 or (":/" not in "".join(entries[1:]) and exists(spark, paths)):
        return [paths]
    return entries


def check_inputs_outside_output(
    spark: SparkSession, input_paths: str, output_path: str
) -> None:
    """Raise if the output path contains any input, which an overwrite would delete unread."""
    for path in split_paths(spark, input_paths):
        if f"{qualify_path(spark, path)}/".startswith(
            f"{qualify_path(spark, output_path)}/"
        ):
            raise ValueError(
                f"the input lies in {output_path}, which this run would replace"
            )


def supports_exact_path(uri: str) -> bool:
    """Return whether a file can be read by exact path. Hadoop cannot match a glob with a colon."""
    path = unquote(urlsplit(uri).path)
    return ":" not in path or _escape_glob(path) == path


def to_exact_paths(spark: SparkSession, uris: Iterable[str]) -> Sequence[str]:
    """Convert URIs to glob-escaped paths that match exactly these files."""
    # Build the list in the JVM, because Py4J makes one call per item to convert a Python list.
    joined_paths = "\0".join(_escape_glob(unquote(uri)) for uri in uris)
    java_util = spark._jvm.java.util
    return java_util.Collections.list(java_util.StringTokenizer(joined_paths, "\0"))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths under a folder that match a glob pattern."""
    filesystem, glob = resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or ()
    )


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the folder name that ``partitionBy`` uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on every file system, including object stores."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
