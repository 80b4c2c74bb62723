"""Point-in-time snapshots of the channel and date reports for every delivery day.

The lines are scanned once. Each delivery emits a positive delta on the day it arrives and a
negative delta on the day it is replaced, so a key's total is a running sum that is constant
between changes. Days are indexed from 0; the number of calendar days bounds them, and therefore
the size of every window and broadcast here.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.totals import to_bigint, subtotal
from viewtally.functions.values import utc_date
from viewtally.operators.ranking import REPORT_SIZE, top_k_per_group
from viewtally.operators.records import read_report_values
from viewtally.operators.skew import lookup_join
from viewtally.plans.reports.top_ten import build_report_entries
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.tables import read_table, write_table

_KEY = ("report", "report_key")


def build_report_history(
    values: DataFrame, files: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` keys of each report for every day on which a file was delivered."""
    files = files.withColumn("report_day", utc_date(F.col("delivered_at")))
    day_index = F.row_number().over(Window.orderBy("report_day")) - 1
    days = materialize(
        files.select("report_day").distinct().withColumn("day", day_index)
    )
    validity_periods = _get_delivery_validity_periods(
        files.join(F.broadcast(days), "report_day")
    )
    intervals = _build_total_intervals(values, validity_periods, days.count())
    # Prune before exploding: a key outside its interval's top k cannot be in the top k on those days.
    candidates = top_k_per_group(
        intervals, ["report", "day", "until"], "total", "report_key", k
    )
    daily = candidates.withColumn(
        "day", F.explode(F.sequence("day", F.col("until") - 1))
    )
    ranked = top_k_per_group(
        daily.drop("rank"), ["day", "report"], "total", "report_key", k
    )
    return ranked.join(F.broadcast(days), "day").select(
        "report_day",
        "report",
        "rank",
        "report_key",
        to_bigint(F.col("total")).alias("total"),
    )


def backfill_daily_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Backfill both reports for every delivery day, with redeliveries superseding earlier files.

    Overwrites the ``report_history`` table and returns it as read back.
    """
    path = f"{output_dir or new_output_path(spark)}/report_history"
    columns = ("file_id", "channel_title", "views", "publish_date")
    values = read_report_values(spark, tables_dir, *columns)
    with scratch_scope(spark):
        history = build_report_history(
            values, read_table(spark, tables_dir, "export_files"), k
        )
        return write_table(history, path, mode="overwrite")


def _get_delivery_validity_periods(files: DataFrame) -> DataFrame:
    """Return each delivery's effective ``day`` and the day it is ``replaced``, if any.

    Only the latest delivery per file name and day is kept.
    """
    latest_file_id = F.max_by("file_id", F.struct("delivered_at", "file_id")).alias(
        "file_id"
    )
    replaced_day = F.lead("day").over(Window.partitionBy("file_name").orderBy("day"))
    deliveries = files.groupBy("file_name", "day").agg(latest_file_id)
    return deliveries.select("file_id", "day", replaced_day.alias("replaced"))


def _build_total_intervals(
    values: DataFrame, validity_periods: DataFrame, day_count: int
) -> DataFrame:
    """Return each key's running ``total`` per ``[day, until)`` interval in which it has lines."""
    per_file = build_report_entries(values, ["file_id"]).groupBy("file_id", *_KEY)
    per_file = per_file.agg(
        subtotal("amount").alias("total"), F.count("*").alias("lines")
    )
    addition = F.struct("day", "total", "lines")
    retraction = F.struct(
        F.col("replaced").alias("day"),
        *((-F.col(name)).alias(name) for name in ("total", "lines")),
    )
    deltas = (
        lookup_join(materialize(per_file), validity_periods, ["file_id"], "report_key")
        .select(*_KEY, F.inline(F.array(addition, retraction)))
        .dropna(subset="day")
        .groupBy(*_KEY, "day")
        .agg(subtotal("total").alias("total"), F.sum("lines").alias("lines"))
    )
    key_window = Window.partitionBy(*_KEY).orderBy("day")
    running_sums = {name: F.sum(name).over(key_window) for name in ("total", "lines")}
    interval_end = F.lead("day", default=day_count).over(key_window)
    return deltas.withColumns(running_sums | {"until": interval_end}).filter(
        F.col("lines") > 0
    )
