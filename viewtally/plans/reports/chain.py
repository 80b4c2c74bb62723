"""End-to-end pipeline in one application, from raw export to normalised CSV and both reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.normalizing import normalized_line
from viewtally.plans.reports.formats import CHANNELS, DATES
from viewtally.plans.reports.top_ten import rank_channels_and_dates, read_export_values
from viewtally.sources.filesystem import check_inputs_outside_output
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.tables import LINE_ORDER, read_table
from viewtally.sources.text import sort_for_write, rewrite_in_order, write_lines
from viewtally.sources.uploads import write_upload_files

# Downstream consumers depend on these three output folder names.
NORMALIZED_FOLDER = "task1_preprocessed.csv"
REPORT_FOLDERS = {CHANNELS: "task2_top_channels", DATES: "task3_videos_by_date"}


def run_chain(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Write the normalised export in input order, then build both reports from it.

    Existing or partial outputs are overwritten, so an interrupted run can safely be rerun. The
    run stops at the first failure. Input lines are not shuffled, and the reports share one scan.
    """
    for folder in (NORMALIZED_FOLDER, *REPORT_FOLDERS.values()):
        check_inputs_outside_output(spark, input_path, f"{output_dir}/{folder}")

    normalized_path = f"{output_dir}/{NORMALIZED_FOLDER}"
    rewrite_in_order(
        spark, input_path, normalized_line(F.col("value")), normalized_path, "overwrite"
    )
    values = read_export_values(
        spark, normalized_path, "channel_title", "views", "publish_date"
    )
    with scratch_scope(spark):
        rankings = materialize(rank_channels_and_dates(values))
        for report, folder in REPORT_FOLDERS.items():
            ranking = rankings.filter(F.col("report") == report.name)
            ranking = ranking.withColumnsRenamed(
                {"report_key": report.key, "total": report.total}
            )
            report.write(ranking, f"{output_dir}/{folder}", "overwrite")


def read_chain_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines of both reports as ``report``, ``position`` and ``report_line``."""
    channels, dates = (
        report.read(spark, f"{output_dir}/{folder}").select(
            F.lit(folder).alias("report"),
            F.col("rank").alias("position"),
            "report_line",
        )
        for report, folder in REPORT_FOLDERS.items()
    )
    return channels.union(dates)


def run_all_jobs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the normalised CSV and both reports from the delivered lines in a single run.

    Runs ``run_chain`` on the text of ``export_lines`` and returns the report lines it wrote.
    """
    output_dir = output_dir or new_output_path(spark)
    with scratch_scope(spark) as scratch_dir:
        lines = read_table(spark, tables_dir, "export_lines")
        write_lines(sort_for_write(lines, LINE_ORDER), f"{scratch_dir}/export")
        run_chain(spark, f"{scratch_dir}/export", output_dir)
    return read_chain_reports(spark, output_dir)


def run_all_jobs_on_uploads(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the normalised CSV and both reports directly from raw uploaded files.

    Runs ``run_chain`` on the files in ``raw_uploads`` and returns the report lines it wrote.
    Files may be plain or gzipped, use any line endings and contain encoding errors.
    """
    output_dir = output_dir or new_output_path(spark)
    with scratch_scope(spark) as scratch_dir:
        write_upload_files(
            read_table(spark, tables_dir, "raw_uploads"), f"{scratch_dir}/uploads"
        )
        run_chain(spark, f"{scratch_dir}/uploads", output_dir)
    return read_chain_reports(spark, output_dir)
