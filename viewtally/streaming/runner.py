"""Shared streaming helpers for reading sources, starting queries and replaying tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewtally.sources.filesystem import create_empty_file, exists, glob_paths
from viewtally.sources.tables import SCHEMAS, write_table

_BATCHES_READY_MARKER = "_CUT"


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Recursively read Parquet files under ``landing_dir`` as a stream with the table's schema.

    Partition columns are not inferred from directory names. This also lets a stream resume from
    a different landing directory, as it does after a backfill.
    """
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        landing_dir, recursiveFileLookup=True
    )


def start(
    writer: DataStreamWriter, output_dir: str, keep_running: bool
) -> StreamingQuery:
    """Start a query that stops after processing available data, unless ``keep_running`` is set."""
    if not keep_running:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def append_batch_idempotently(
    batch_df: DataFrame, output_dir: str, batch_id: int
) -> None:
    """Write a batch to the ``batch=<id>`` partition, so a retry overwrites its earlier output."""
    batch_df.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")


def replay(
    df: DataFrame,
    batch_filters: Sequence[Column],
    start_stream: Callable[[SparkSession, str, str], StreamingQuery],
    output_dir: str,
) -> None:
    """Replay ``df`` in batches, resuming the query and running it to completion for each one.

    The batches are written once to ``replayed``, next to the checkpoint, and retained. The
    checkpoint tracks which files have been processed, so a replay interrupted at any point can
    be resumed by calling this function again. Rerunning a completed replay is a no-op.
    """
    spark = df.sparkSession
    replay_dir = f"{output_dir}/replayed"
    if not exists(spark, f"{replay_dir}/{_BATCHES_READY_MARKER}"):
        if exists(spark, f"{output_dir}/checkpoint"):
            raise FileExistsError(
                f"{output_dir} holds a live stream that may have read these rows"
            )
        batch_number = F.coalesce(
            *(F.when(in_batch, f"{i:09d}") for i, in_batch in enumerate(batch_filters))
        )
        write_table(
            df.withColumn("batch", batch_number), replay_dir, "batch", "overwrite"
        )
        if not glob_paths(spark, replay_dir, "batch=*"):
            # Write one batch even for an empty table, so the stream creates its empty outputs.
            write_table(df, f"{replay_dir}/batch=0")
        create_empty_file(spark, f"{replay_dir}/{_BATCHES_READY_MARKER}")
    for landing_dir in glob_paths(spark, replay_dir, "batch=*"):
        start_stream(spark, landing_dir, output_dir).awaitTermination()
