"""Build one text export per market as input for the normalising and report commands."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import layout
from viewtally.functions.fields import field_value, join_fields, skip_fields_pattern
from viewtally.functions.values import integer, list_date, or_unknown
from viewtally.operators.deliveries import get_latest_deliveries
from viewtally.operators.readings import list_day
from viewtally.operators.records import select_with_pushdown_barrier
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table, write_table
from viewtally.sources.text import read_per_market, write_per_market

# Fast path for valid lines: an unquoted ID, a day valid in every month (1-28), and digit-only views.
_PLAIN_LINE = (
    r'\A[^,"\x00-\x20][^,"]*,'
    r"[0-9]{2}\.(?:0[1-9]|1[0-9]|2[0-8])\.(?:0[1-9]|1[0-2]),"
    rf"{skip_fields_pattern(layout.VIEWS - layout.TRENDING_DATE - 1)}[0-9]{{1,18}}(?:,|\z)"
)


def line_error_reason(line: Column) -> Column:
    """Return a line's validation error, or null if valid. Most lines need only one regex match."""
    return (
        F.when(line.rlike(_PLAIN_LINE), None)
        .when(field_value(line, layout.VIDEO_ID) == "", "no_video")
        .when(
            list_date(field_value(line, layout.TRENDING_DATE)).isNull(), "bad_list_day"
        )
        .when(
            ~(integer(field_value(line, layout.VIEWS)) >= 0).eqNullSafe(True),
            "bad_views",
        )
    )


def with_archive_keys(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add delivery metadata, the list day, the video ID and any rejection ``reason`` to each line.

    ``fault`` is computed before the join, so selecting the reasons does not shuffle the line text.
    """
    latest_files = get_latest_deliveries(files, "latest").select("latest.file_id")
    latest_files = latest_files.withColumn("counts", F.lit(True))
    deliveries = files.drop("file_name").join(latest_files, "file_id", "left")
    line = F.col("value")
    validated = select_with_pushdown_barrier(
        lines, "*", line_error_reason(line).alias("fault")
    )
    validated = lookup_join(
        validated, deliveries, ["file_id"], "line_no", "left", key_source=lines
    )
    reason = (
        F.when(F.col("delivered_at").isNull(), "unlisted_file")
        .when(F.col("counts").isNull(), "replaced_delivery")
        .otherwise(F.col("fault"))
    )
    return validated.withColumns(
        {
            "market": or_unknown(F.col("market")),
            "list_day": list_date(field_value(line, layout.TRENDING_DATE)),
            "video_id": field_value(line, layout.VIDEO_ID),
            "reason": reason,
        }
    )


def build_market_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping deliveries into one export per market, deduplicated by video and list day.

    Only the latest delivery of each file name is used. Among duplicates, the last line of the
    latest delivery is kept. Overwrites ``archives`` with the retained lines and ``set_aside`` with
    the position and rejection reason of every other line. Returns the retained lines.
    """
    output_dir = output_dir or new_output_path(spark)
    lines = with_archive_keys(
        read_table(spark, tables_dir, "export_lines"),
        read_table(spark, tables_dir, "export_files"),
    )
    keys = ("market", "list_day", "video_id")
    latest_line_agg = F.max_by(
        F.struct(*LINE_ORDER, "value"), F.struct("delivered_at", *LINE_ORDER)
    )
    # Collect the market names (one per archive) during materialisation to avoid an extra pass.
    observation = Observation()
    # The ``fault`` check is redundant with ``reason``, but lets Spark filter before the join.
    latest_lines = materialize(
        lines.filter(F.col("fault").isNull() & F.col("reason").isNull())
        .groupBy(*keys)
        .agg(latest_line_agg.alias("winner"), F.count("*").alias("line_count"))
        .select(*keys, "winner.*", "line_count")
        .observe(observation, F.collect_set("market").alias("markets"))
    )
    market_names = F.lit(observation.get["markets"]).cast("array<string>")
    markets = spark.range(1, numPartitions=1).select(
        F.explode(market_names).alias("market")
    )
    write_per_market(latest_lines, markets, layout.HEADER, f"{output_dir}/archives")
    rejected = lines.select(*LINE_ORDER, "reason").join(
        latest_lines, list(LINE_ORDER), "left_anti"
    )
    rejected = rejected.fillna({"reason": "superseded"})
    write_table(rejected, f"{output_dir}/set_aside", mode="overwrite")
    return latest_lines


def format_export_line(readings: DataFrame) -> Column:
    """Format a reading as a CSV export line. Fields missing from the feed are left empty."""

    def format_field(name: str) -> Column:
        if name == "trending_date":
            return F.date_format(list_day(), "yy.dd.MM")
        if name not in readings.columns:
            return F.lit("")
        text = F.translate(F.col(name).cast("string"), "\r\n", "  ")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(F.when(text.rlike('[,"]'), quoted), text, F.lit(""))

    return join_fields(F.array(*map(format_field, layout.FIELD_NAMES)))


def export_feed_as_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the live feed in the export format, so that the report jobs can run on it.

    Overwrites ``feed_exports`` with one directory per market, then reads back and returns its lines.
    """
    path = f"{output_dir or new_output_path(spark)}/feed_exports"
    readings = read_table(spark, tables_dir, "video_snapshots")
    readings = readings.withColumn("market", or_unknown(F.col("market")))
    lines = readings.select(
        "snapshot_id", "market", format_export_line(readings).alias("value")
    )
    lines = select_with_pushdown_barrier(lines.distinct(), "market", "value")
    write_per_market(lines, readings.select("market").distinct(), layout.HEADER, path)
    return read_per_market(spark, path)
