"""Channel and date reports per market, equivalent to processing each market's files separately."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.normalizing import STABLE_WIDTH, normalized_line
from viewtally.functions.values import or_unknown
from viewtally.operators.records import normalized_values
from viewtally.operators.skew import lookup_join
from viewtally.plans.reports.formats import CHANNELS, DATES
from viewtally.plans.reports.top_ten import rank_channels_and_dates
from viewtally.sources.filesystem import (
    create_empty_file,
    glob_paths,
    partition_folder_name,
)
from viewtally.sources.scratch import materialize, new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table


def get_market_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the normalised first line of each ``market`` as ``header``."""
    file_starts = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    header_positions = materialize(
        file_starts.join(files, "file_id", "left")
        .groupBy(or_unknown(F.col("market")).alias("market"))
        .agg(F.min(F.struct(*LINE_ORDER)).alias("start"))
        .select("market", "start.*")
    )
    # Headers are in the files with the lowest IDs, so this bound lets the scan skip most of the text.
    max_file_id = header_positions.agg(F.max("file_id")).first()[0]
    candidate_lines = lines.filter(F.col("file_id") <= F.lit(max_file_id))
    header_lines = lookup_join(candidate_lines, header_positions, LINE_ORDER, "line_no")
    return header_lines.select(
        "market", normalized_line(F.col("value")).alias("header")
    )


def rank_per_market(
    lines: DataFrame, files: DataFrame, headers: DataFrame
) -> DataFrame:
    """Apply ``rank_channels_and_dates`` per market.

    Files that have no market or are missing from ``files`` are assigned to ``UNKNOWN``.

    Lines are parsed before the market is joined in, so if that join shuffles, it moves only
    three values per line. The full text is kept only for lines that match a header prefix.
    """
    files = files.select("file_id", "market")
    header_prefixes = headers.select(
        F.substring("header", 1, STABLE_WIDTH).alias("start"),
        F.lit(True).alias("like_header"),
    ).distinct()
    flagged_lines = lines.withColumn("start", F.substring("value", 1, STABLE_WIDTH))
    flagged_lines = lookup_join(
        flagged_lines, header_prefixes, ["start"], "line_no", "left"
    )
    candidate_header = F.when(F.col("like_header"), normalized_line(F.col("value")))
    columns = (*LINE_ORDER, "header", "channel_title", "views", "publish_date")
    values = normalized_values(
        flagged_lines.withColumn("header", candidate_header), *columns
    )
    values = lookup_join(
        values, files, ["file_id"], "line_no", "left", key_source=lines
    )
    values = values.withColumn("market", or_unknown(F.col("market")))
    records = lookup_join(values, headers, ["market", "header"], "line_no", "left_anti")
    return rank_channels_and_dates(records, ["market"])


def write_market_reports(
    rankings: DataFrame, markets: Iterable[str], output_dir: str
) -> None:
    """Write one text file per ``market=<market>/report=<report>``, overwriting existing output.

    Each of ``markets`` gets both files, even if a report is empty.
    """
    spark = rankings.sparkSession
    channel_line, date_line = (
        report.line("report_key", "total") for report in (CHANNELS, DATES)
    )
    line = F.when(F.col("report") == CHANNELS.name, channel_line).otherwise(date_line)
    (
        rankings.repartition("market", "report")
        .sortWithinPartitions("market", "report", "rank")
        .select("market", "report", line.alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("market", "report")
        .text(output_dir)
    )
    for market, report in product(markets, (CHANNELS, DATES)):
        partition_dir = f"{output_dir}/{partition_folder_name(spark, 'market', market)}/report={report.name}"
        if not glob_paths(spark, partition_dir, "part-*"):
            create_empty_file(spark, f"{partition_dir}/part-00000.txt")


def run_reports_per_market(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return both top-ten reports for every market, in one pass over the export."""
    lines = read_table(spark, tables_dir, "export_lines")
    files = read_table(spark, tables_dir, "export_files")
    headers = materialize(get_market_headers(lines, files))
    rankings = materialize(rank_per_market(lines, files, headers))
    markets = [row.market for row in headers.select("market").collect()]
    write_market_reports(
        rankings, markets, f"{output_dir or new_output_path(spark)}/market_reports"
    )
    return rankings
