"""Versioned Parquet tables with atomic multi-table commits for incremental jobs.

Overwriting a table in place loses data if the job fails mid-write. Instead, each version is
written to a new folder and becomes visible only once its commit marker exists::

    <folder>/<version>-<attempt>/<table>/[part=<value>/]*.parquet
    <folder>/<version>-<attempt>/_COMMITTED

Concurrent writers are not supported.
"""

import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.filesystem import (
    create_empty_file,
    glob_paths,
    resolve_hadoop_path,
    qualify_path,
    get_folder_size,
)

_COMMIT_MARKER = "_COMMITTED"
_COMPACTED = "_COMPACTED"

# (min, max) entry counts. A log is compacted once it reaches the minimum and has doubled in size,
# or once it reaches the maximum. This amortises the rewrite cost over the appended rows.
_ENTRIES_TO_COMPACT = (8, 1000)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table and its write mode.

    By default, a commit overwrites the table. If ``split_by`` names a partition column, a commit
    overwrites only the partitions it has rows for. If ``log`` is set, a commit appends to the
    table, whether or not it is partitioned.
    """

    name: str
    schema: str
    split_by: str | None = None
    log: bool = False

    def parts_of(self, df: DataFrame) -> list[object]:
        """Collect the distinct partition values. Each is a folder, so cardinality is low."""
        return df.agg(F.collect_set(self.split_by)).first()[0]


class Store:
    """A folder of versioned tables, read as of the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = qualify_path(spark, folder)
        self._committed = set(
            map(
                self._version_of, glob_paths(spark, self._folder, f"*/{_COMMIT_MARKER}")
            )
        )
        if len(set(map(_number, self._committed))) < len(self._committed):
            raise RuntimeError(f"two writers committed the same version in {folder}")
        self._live: dict[Table, list[str]] = {}
        self._own_paths: set[str] = set()
        self._replaced_paths: set[str] = set()

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 for a new store."""
        return max(map(_number, self._committed), default=0)

    def read(
        self, table: Table, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning a partitioned table to the given ``partitions``."""
        paths = self._live_paths(table)
        if partitions is not None:
            partition_folders = {f"part={partition}" for partition in partitions}
            paths = [
                path for path in paths if posixpath.basename(path) in partition_folders
            ]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def commit(
        self, changes: Mapping[Table, DataFrame], version: int | None = None
    ) -> None:
        """Commit all changes atomically. ``version`` defaults to the next version number."""
        self._commit(
            changes, self.version + 1 if version is None else version, compacted=False
        )

    def compact_if_due(
        self, log: Table, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a log that meets the thresholds. ``compact_fn`` must return an equivalent log."""
        paths, (min_entries, max_entries) = self._live_paths(log), _ENTRIES_TO_COMPACT
        if len(paths) < min_entries:
            return
        base_size, *delta_sizes = (get_folder_size(self.spark, path) for path in paths)
        if sum(delta_sizes) >= base_size or len(paths) >= max_entries:
            self._commit(
                {log: compact_fn(self.read(log))}, self.version + 1, compacted=True
            )

    def unused_paths(self, tables: Collection[Table]) -> list[str]:
        """List the superseded or uncommitted folders of these tables, which are safe to delete.

        Automatic cleanup only covers data that the store wrote during the same run.
        """
        all_paths = {path for table in tables for path in self._written("*", table)}
        return sorted(
            all_paths - {path for table in tables for path in self._live_paths(table)}
        )

    def _commit(
        self, changes: Mapping[Table, DataFrame], version: int, compacted: bool
    ) -> None:
        if version <= self.version:
            raise ValueError(
                f"version {version} does not follow version {self.version}"
            )
        paths_before = {path for table in changes for path in self._live_paths(table)}
        version_name = f"{version:012d}-{uuid.uuid4().hex}"
        for table, df in changes.items():
            writer = df.write
            if table.split_by:
                writer = df.withColumn("part", F.col(table.split_by)).write.partitionBy(
                    "part"
                )
            writer.parquet(f"{self._folder}/{version_name}/{table.name}")
            if compacted:
                create_empty_file(
                    self.spark,
                    f"{self._folder}/{version_name}/{table.name}/{_COMPACTED}",
                )
        create_empty_file(self.spark, f"{self._folder}/{version_name}/{_COMMIT_MARKER}")
        self._committed.add(version_name)
        for table in changes:
            existing_paths = [] if compacted else self._live[table]
            self._live[table] = _select_active_paths(
                table, existing_paths + self._written(version_name, table)
            )
        paths_after = {path for table in changes for path in self._live[table]}
        # Defer deleting superseded data by one commit so that in-flight reads can finish.
        self._remove_own(self._replaced_paths)
        self._own_paths |= paths_after - paths_before
        self._replaced_paths = paths_before - paths_after

    def _live_paths(self, table: Table) -> list[str]:
        """Return a table's active folders, cached to avoid listing old versions on every commit."""
        if table not in self._live:
            compaction_markers = glob_paths(
                self.spark, self._folder, f"*/{table.name}/{_COMPACTED}"
            )
            base_version = max(
                self._committed.intersection(map(self._version_of, compaction_markers)),
                default="",
            )
            active_versions = {name for name in self._committed if name >= base_version}
            all_paths = self._written("*", table)
            paths = [
                path for path in all_paths if self._version_of(path) in active_versions
            ]
            self._live[table] = _select_active_paths(table, paths)
        return self._live[table]

    def _written(self, version_glob: str, table: Table) -> list[str]:
        partition_glob = "/part=*" if table.split_by else ""
        return glob_paths(
            self.spark, self._folder, f"{version_glob}/{table.name}{partition_glob}"
        )

    def _remove_own(self, paths: set[str]) -> None:
        """Delete the given paths if this instance wrote them, plus any versions left empty."""
        for path in paths & self._own_paths:
            self._own_paths.remove(path)
            version_name = self._version_of(path)
            if version_name not in map(self._version_of, self._own_paths):
                self._committed.remove(version_name)
                path = f"{self._folder}/{version_name}"
            filesystem, folder = resolve_hadoop_path(self.spark, path)
            filesystem.delete(folder, True)

    def _version_of(self, path: str) -> str:
        return path.removeprefix(f"{self._folder}/").partition("/")[0]


def _select_active_paths(table: Table, paths_oldest_first: list[str]) -> list[str]:
    latest_paths = {posixpath.basename(path): path for path in paths_oldest_first}
    return paths_oldest_first if table.log else list(latest_paths.values())


def _number(version_name: str) -> int:
    return int(version_name.partition("-")[0])
