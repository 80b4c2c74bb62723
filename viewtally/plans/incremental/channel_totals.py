"""Update channel totals incrementally without reprocessing earlier deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.totals import SUBTOTAL_TYPE, exact_sum, to_bigint, subtotal
from viewtally.operators.deliveries import exclude_files
from viewtally.operators.headers import get_normalized_header
from viewtally.operators.records import parse_report_values
from viewtally.sources.replay import DEFAULT_BATCHES, file_batch_filters
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table

CHANNEL_TOTALS = Table(
    "channel_totals",
    f"channel_title STRING, total_views {SUBTOTAL_TYPE}, line_count BIGINT, file_count BIGINT",
)
APPLIED_FILES = Table("applied_files", "file_id BIGINT", log=True)


def merge_files(store: Store, lines: DataFrame, header: str | None) -> None:
    """Merge a batch of complete files into the totals, skipping files already applied.

    The totals and the applied-files log are committed atomically, so an interrupted merge can be
    retried with the same batch. ``header`` is the normalized header shared by all batches.
    """
    with scratch_scope(store.spark):
        applied_files = store.read(APPLIED_FILES).withColumn("applied", F.lit(True))
        batch_files = materialize(
            lines.select("file_id").distinct().join(applied_files, "file_id", "left")
        )
        new_files = batch_files.filter(F.col("applied").isNull()).select("file_id")
        if new_files.isEmpty():
            return
        new_lines = exclude_files(lines, batch_files.filter("applied"))
        report_values = parse_report_values(
            new_lines, header, "file_id", "channel_title", "views"
        )
        batch_totals = report_values.groupBy("channel_title").agg(
            subtotal("views").alias("total_views"),
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
        combined_totals = store.read(CHANNEL_TOTALS).unionByName(batch_totals)
        updated_totals = combined_totals.groupBy("channel_title").agg(
            subtotal("total_views").alias("total_views"),
            *(exact_sum(name).alias(name) for name in ("line_count", "file_count")),
        )
        store.commit({CHANNEL_TOTALS: updated_totals, APPLIED_FILES: new_files})


def merge_channel_totals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge unprocessed files into the stored channel totals and return the updated totals."""
    store = Store(spark, output_dir or new_output_path(spark))
    lines = read_table(spark, tables_dir, "export_lines")
    header = get_normalized_header(lines)
    for batch_filter in file_batch_filters(lines, batches):
        merge_files(store, lines.filter(batch_filter), header)
    return store.read(CHANNEL_TOTALS).withColumn(
        "total_views", to_bigint(F.col("total_views"))
    )
