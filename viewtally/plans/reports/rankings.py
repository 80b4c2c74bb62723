"""Extensions of the top-ten reports: arbitrary-field, full and two-level rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import field_value
from viewtally.functions.totals import to_bigint, subtotal
from viewtally.functions.values import non_empty, or_unknown
from viewtally.operators.headers import drop_header, get_header
from viewtally.operators.ranking import (
    REPORT_SIZE,
    rank_all,
    rank_order,
    sum_by_key,
    top_k,
    top_k_per_group,
)
from viewtally.operators.records import (
    as_measure,
    filter_with_publish_date,
    read_report_values,
)
from viewtally.plans.reports.formats import CHANNELS, DATES
from viewtally.plans.reports.top_ten import sum_views_by_channel, count_lines_by_date
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import read_table
from viewtally.sources.text import export_ordered, read_ordered


def rank_field(
    lines: DataFrame,
    header: str | None,
    key_position: int = layout.CHANNEL_TITLE,
    measure_position: int = layout.VIEWS,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` values of one field by the sum of another, without normalising lines."""
    line = F.col("value")
    values = drop_header(lines, header).select(
        or_unknown(field_value(line, key_position)).alias("group_key"),
        as_measure(field_value(line, measure_position)).alias("measure"),
    )
    return top_k(
        sum_by_key(values, ["group_key"], "measure", "total"), "total", "group_key", k
    )


def top_keys_by_measure(
    spark: SparkSession,
    tables_dir: str,
    key_position: int = layout.VIDEO_ID,
    measure_position: int = layout.LIKES,
    k: int = 100,
) -> DataFrame:
    """Rank any field by the sum of another. Defaults to the top 100 videos by likes."""
    lines = read_table(spark, tables_dir, "export_lines")
    return rank_field(lines, get_header(lines), key_position, measure_position, k)


def channel_ranking_full(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the channel report without a row limit, so that every channel has a rank.

    The part files are in rank order when sorted by name, and ranks are read back from them.
    """
    output_dir = output_dir or new_output_path(spark)
    totals = sum_views_by_channel(
        read_report_values(spark, tables_dir, "channel_title", "views")
    )
    sort_order = rank_order(CHANNELS.total, CHANNELS.key)
    export_ordered(totals, CHANNELS.line(), sort_order, output_dir, files=None)
    report_lines = read_ordered(spark, output_dir)
    return report_lines.select(
        *CHANNELS.parse(F.col("value")), F.col("position").alias("rank")
    )


def publish_date_ranking_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the line count and rank of every publish date, without the top-ten limit."""
    counts = count_lines_by_date(read_report_values(spark, tables_dir, "publish_date"))
    return rank_all(counts, [], DATES.total, DATES.key)


def top_channels_on_top_dates(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` channels by views for each of the top ``k`` publish dates by lines."""
    values = filter_with_publish_date(
        read_report_values(spark, tables_dir, "publish_date", "channel_title", "views")
    )
    totals = materialize(
        values.groupBy("publish_date", "channel_title").agg(
            F.count("*").alias("line_count"), subtotal("views").alias("total_views")
        )
    )
    counts = sum_by_key(totals, ["publish_date"], "line_count", "line_count")
    top_dates = top_k(counts, "line_count", "publish_date", k).select(
        "publish_date", F.col("rank").alias("date_rank")
    )
    top_date_totals = totals.join(F.broadcast(top_dates), "publish_date")
    return top_k_per_group(
        top_date_totals, ["date_rank"], "total_views", "channel_title", k
    ).select(
        "date_rank",
        "publish_date",
        F.col("rank").alias("channel_rank"),
        "channel_title",
        to_bigint(F.col("total_views")).alias("total_views"),
    )


def top_dates_by_distinct_videos(
    spark: SparkSession, tables_dir: str, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank publish dates by distinct videos, so that repeat listings cannot inflate a count."""
    values = filter_with_publish_date(
        read_report_values(spark, tables_dir, "publish_date", "video_id")
    )
    counts = values.groupBy("publish_date").agg(
        F.count_distinct(non_empty(F.col("video_id"))).alias("video_count"),
        F.count("*").alias("line_count"),
    )
    return top_k(counts, "video_count", "publish_date", k)
