"""Ranking columns and line formats for the two reports."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.sources.text import TEXT_ORDER, read_lines_with_positions, write_report


@dataclass(frozen=True)
class Report:
    """A ranking of ``key`` by ``total``, written one line per key in ``line_format``."""

    name: str
    key: str
    total: str
    line_format: str

    def line(self, key: str | None = None, total: str | None = None) -> Column:
        """Format a report line from the given columns, defaulting to this report's columns."""
        return F.format_string(self.line_format, key or self.key, total or self.total)

    def parse(self, line: Column) -> list[Column]:
        """Parse a report line into its key and total columns."""
        pattern = (
            re.escape(self.line_format)
            .replace("%s", "(.*)")
            .replace("%d", "(-?[0-9]+)")
        )
        key, total = (
            F.regexp_extract(line, rf"(?s)\A{pattern}\z", group) for group in (1, 2)
        )
        return [key.alias(self.key), total.cast("bigint").alias(self.total)]

    def write(self, ranking: DataFrame, path: str, mode: str = "error") -> None:
        """Write a top-k ranking as one text file."""
        write_report(ranking.select("rank", self.line().alias("value")), path, mode)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a report as ``rank`` (line number in the file), key, total and ``report_line``."""
        rank = F.row_number().over(
            Window.partitionBy("source_file").orderBy(*TEXT_ORDER)
        )
        line = F.col("value")
        return read_lines_with_positions(spark, path).select(
            rank.alias("rank"), *self.parse(line), line.alias("report_line")
        )


# Downstream consumers expect these line formats: ("Some Channel",123) and (2024-02-09, 31).
CHANNELS = Report("channels", "channel_title", "total_views", '("%s",%d)')
DATES = Report("dates", "publish_date", "video_count", "(%s, %d)")
