"""Export normalisation: truncate each line's publish time to a date, leaving the rest unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.normalizing import normalized_line
from viewtally.operators.records import normalize_lines
from viewtally.sources.filesystem import check_inputs_outside_output
from viewtally.sources.scratch import new_output_path, scratch_scope
from viewtally.sources.tables import LINE_ORDER, read_table
from viewtally.sources.text import (
    TEXT_ORDER,
    export_ordered,
    read_lines,
    read_ordered,
    read_lines_with_positions,
    write_lines,
)

MERGED_FOLDER = "merged.csv"


def normalize_export(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Normalise text files into a new directory of text files, without a shuffle.

    Fails without modifying anything if the output already exists.
    """
    write_lines(normalize_lines(read_lines(spark, input_path)), output_path)


def write_merged_csv(
    lines: DataFrame,
    sort_columns: Sequence[str],
    output_dir: str,
    files: int | None = 1,
) -> None:
    """Write normalised lines to ``merged.csv`` in order, overwriting existing output.

    The CSV is the concatenation of that directory's part files in name order. A single file is
    written by a single task; for large data, increase ``files`` or pass None to derive the file
    count from the data size.
    """
    path = f"{output_dir}/{MERGED_FOLDER}"
    export_ordered(
        lines, normalized_line(F.col("value")), sort_columns, path, files, "overwrite"
    )


def merge_export(
    spark: SparkSession, input_path: str, output_dir: str, files: int = 1
) -> None:
    """Normalise text files into one CSV in input order, overwriting existing output.

    See ``write_merged_csv`` for the output location and file count.
    """
    check_inputs_outside_output(spark, input_path, f"{output_dir}/{MERGED_FOLDER}")
    write_merged_csv(
        read_lines_with_positions(spark, input_path), TEXT_ORDER, output_dir, files
    )


def normalize_publish_dates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate each line's publish time to a date, so that lines can be counted per day.

    Runs ``normalize_export`` on the text of ``export_lines`` and returns the lines it wrote.
    """
    output_dir = output_dir or new_output_path(spark)
    with scratch_scope(spark) as scratch_dir:
        write_lines(
            read_table(spark, tables_dir, "export_lines"), f"{scratch_dir}/export"
        )
        normalize_export(spark, f"{scratch_dir}/export", output_dir)
    return read_lines(spark, output_dir)


def export_merged_csv(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the normalised export for tools that expect a single CSV in the original line order.

    Returns the output as read back, with each line's ``value`` and ``position``.
    """
    output_dir = output_dir or new_output_path(spark)
    write_merged_csv(
        read_table(spark, tables_dir, "export_lines"), LINE_ORDER, output_dir, files
    )
    return read_ordered(spark, f"{output_dir}/{MERGED_FOLDER}")
