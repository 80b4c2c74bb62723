"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so losing an executor loses none of them.
Only folders that this module created under a fresh name are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.filesystem import resolve_hadoop_path
from viewtally.sources.tables import write_table

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder and return its path.

    The folder is deleted when the enclosing ``scratch_scope`` exits. Outside a scope, it is kept
    until the application exits, because a lazily evaluated DataFrame may still read from it.
    """
    scope = _active_scope.get()
    filesystem, folder = resolve_hadoop_path(
        spark, f"{scope or _get_shared_root(spark)}/viewtally-{uuid.uuid4()}"
    )
    filesystem.mkdirs(folder)
    if scope is None:
        filesystem.deleteOnExit(folder)
    return folder.toString()


def new_output_path(spark: SparkSession) -> str:
    """Return a scratch path that does not exist yet, for use as a job's default output."""
    return f"{create_scratch_folder(spark)}/output"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder. On exit, delete it and all scratch data created in the block."""
    folder = create_scratch_folder(spark)
    token = _active_scope.set(folder)
    try:
        yield folder
    finally:
        _active_scope.reset(token)
        filesystem, path = resolve_hadoop_path(spark, folder)
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read it back, so they are computed only once."""
    return write_table(rows, new_output_path(rows.sparkSession))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
