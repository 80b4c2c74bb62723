"""Streaming jobs that update the normalised export and both reports as export lines arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.operators.headers import get_normalized_header
from viewtally.operators.ranking import top_k
from viewtally.operators.records import normalize_lines, parse_report_values
from viewtally.plans.reports.formats import CHANNELS, DATES
from viewtally.plans.reports.top_ten import sum_views_by_channel, count_lines_by_date
from viewtally.sources.replay import DEFAULT_BATCHES, file_batch_filters
from viewtally.sources.scratch import new_output_path
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import SCHEMAS, read_table
from viewtally.streaming.runner import read_landing_stream, replay, start

DATE_COUNTS = Table("date_counts", "publish_date STRING, video_count BIGINT")


def start_normalizing(
    spark: SparkSession, landing_dir: str, output_dir: str, keep_running: bool = False
) -> StreamingQuery:
    """Start a stream that normalises incoming lines and appends them to ``lines`` exactly once."""
    lines = normalize_lines(read_landing_stream(spark, landing_dir, "export_lines"))
    writer = lines.writeStream.format("parquet").option("path", f"{output_dir}/lines")
    return start(writer, output_dir, keep_running)


def start_channel_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    header: str | None,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a stream that overwrites ``report`` with the top ten channels after each micro-batch.

    All channel totals are kept in state and re-ranked, because negative view counts can demote a
    top channel and promote one that is absent from the batch. A stream has no first line, so the
    caller must supply the normalised ``header`` to filter out.
    """

    def write_batch(totals: DataFrame, _batch_id: int) -> None:
        ranking = top_k(totals, CHANNELS.total, CHANNELS.key)
        CHANNELS.write(ranking, f"{output_dir}/report", "overwrite")

    lines = read_landing_stream(spark, landing_dir, "export_lines")
    totals = sum_views_by_channel(
        parse_report_values(lines, header, "channel_title", "views")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, output_dir, keep_running)


def start_date_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    header: str | None,
    keep_running: bool = False,
) -> StreamingQuery:
    """Start a stream that upserts date counts into the ``counts`` store and overwrites ``report``.

    There is no watermark, because publish dates are counted regardless of age. A stream has no
    first line, so the caller must supply the normalised ``header`` to filter out.
    """
    store = Store(spark, f"{output_dir}/counts")

    def upsert_batch(updated_counts: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so taking the max keeps the latest and makes retries idempotent.
        combined_counts = store.read(DATE_COUNTS).unionByName(updated_counts)
        counts = combined_counts.groupBy(DATES.key).agg(
            F.max(DATES.total).alias(DATES.total)
        )
        store.commit({DATE_COUNTS: counts})
        ranking = top_k(store.read(DATE_COUNTS), DATES.total, DATES.key)
        DATES.write(ranking, f"{output_dir}/report", "overwrite")

    lines = read_landing_stream(spark, landing_dir, "export_lines")
    counts = count_lines_by_date(parse_report_values(lines, header, "publish_date"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, output_dir, keep_running)


def stream_normalize_publish_dates(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay export lines through the streaming form of daily normalisation; return the output."""
    output_dir = output_dir or new_output_path(spark)
    lines = read_table(spark, tables_dir, "export_lines")
    replay(lines, file_batch_filters(lines, batches), start_normalizing, output_dir)
    return spark.read.schema(SCHEMAS["export_lines"]).parquet(f"{output_dir}/lines")


def stream_top_channels(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay export lines through the channel report stream and return the final report."""
    output_dir = output_dir or new_output_path(spark)
    lines = read_table(spark, tables_dir, "export_lines")
    start_stream = partial(start_channel_report, header=get_normalized_header(lines))
    replay(lines, file_batch_filters(lines, batches), start_stream, output_dir)
    return CHANNELS.read(spark, f"{output_dir}/report").drop("report_line")


def stream_publish_date_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay export lines to update the date counts and their report, and return the counts."""
    output_dir = output_dir or new_output_path(spark)
    lines = read_table(spark, tables_dir, "export_lines")
    start_stream = partial(start_date_counts, header=get_normalized_header(lines))
    replay(lines, file_batch_filters(lines, batches), start_stream, output_dir)
    return Store(spark, f"{output_dir}/counts").read(DATE_COUNTS)
