"""Incrementally maintain publish-date counts over the latest delivery of each file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.deliveries import get_latest_deliveries
from viewtally.operators.headers import get_normalized_header
from viewtally.operators.ranking import count_by_key, sum_by_key
from viewtally.operators.records import filter_with_publish_date, parse_report_values
from viewtally.sources.replay import DEFAULT_BATCHES, file_batch_filters
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table

DATE_COUNTS = Table("date_counts", "publish_date STRING, video_count BIGINT")
# Logs of every delivery ever applied and its contribution to each date's count.
DELIVERIES = Table(
    "deliveries", "file_name STRING, delivered_at TIMESTAMP, file_id BIGINT", log=True
)
CONTRIBUTIONS = Table(
    "contributions", "file_id BIGINT, publish_date STRING, video_count BIGINT", log=True
)


def apply_deliveries(
    store: Store, files: DataFrame, lines: DataFrame, header: str | None
) -> None:
    """Apply a batch of deliveries, given their ``export_files`` rows and their lines.

    A delivery is applied if it is the latest so far for its file name, and the superseded
    delivery's contribution is retracted. Older or duplicate deliveries are ignored. Lines are
    pre-aggregated by file and date before any join, reducing a large file to one row per date.
    """
    with scratch_scope(store.spark):
        incoming = get_latest_deliveries(files, "offered")
        current = get_latest_deliveries(store.read(DELIVERIES), "current")
        is_newer = F.col("current").isNull() | (F.col("offered") > F.col("current"))
        changes = materialize(
            incoming.join(current, "file_name", "left").filter(is_newer)
        )
        if changes.isEmpty():
            return
        dated_lines = filter_with_publish_date(
            parse_report_values(lines, header, "file_id", "publish_date")
        )
        batch_counts = count_by_key(
            dated_lines, ["file_id", "publish_date"], "video_count"
        )
        additions = materialize(
            batch_counts.join(changes.select("offered.file_id"), "file_id")
        )
        retractions = (
            store.read(CONTRIBUTIONS)
            .join(changes.select("current.file_id"), "file_id")
            .withColumn("video_count", -F.col("video_count"))
        )
        combined_counts = store.read(DATE_COUNTS).union(
            additions.union(retractions).drop("file_id")
        )
        updated_counts = sum_by_key(
            combined_counts, ["publish_date"], "video_count", "video_count"
        )
        store.commit(
            {
                DATE_COUNTS: updated_counts.filter(F.col("video_count") != 0),
                DELIVERIES: changes.select("file_name", "offered.*"),
                CONTRIBUTIONS: additions,
            }
        )


def replace_redelivered_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the stored publish-date counts as files are corrected, resent or withdrawn."""
    store = Store(spark, output_dir or new_output_path(spark))
    lines = read_table(spark, tables_dir, "export_lines")
    files = read_table(spark, tables_dir, "export_files")
    header = get_normalized_header(lines)
    for batch_filter in file_batch_filters(files, batches):
        apply_deliveries(
            store, files.filter(batch_filter), lines.filter(batch_filter), header
        )
    return store.read(DATE_COUNTS)
