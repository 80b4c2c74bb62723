"""Report header handling: the first input line and its duplicates always count as headers."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewtally.functions.normalizing import STABLE_WIDTH, normalized_line
from viewtally.sources.tables import LINE_ORDER


def find_first_line(lines: DataFrame) -> Row | None:
    """Return the row with the lowest ``file_id`` and ``line_no``, or None for empty input.

    The key is found from those two columns alone and then pushed down as a filter, which avoids
    a full scan of the text column.
    """
    line_key = lines.select(*LINE_ORDER).orderBy(*LINE_ORDER).first()
    return (
        None if line_key is None else lines.filter(matches_line_key(line_key)).first()
    )


def matches_line_key(line_key: Row) -> Column:
    """Return a predicate matching the ``file_id`` and ``line_no`` of ``line_key``."""
    return (F.col("file_id") == line_key.file_id) & (
        F.col("line_no") == line_key.line_no
    )


def get_header(lines: DataFrame) -> str | None:
    """Return the text of the first line, or None for empty input."""
    first_row = find_first_line(lines)
    return None if first_row is None else first_row.value


def get_normalized_header(lines: DataFrame) -> str | None:
    """Return the normalised text of the first line, or None for empty input."""
    return get_header(lines.withColumn("value", normalized_line(F.col("value"))))


def drop_header(lines: DataFrame, header: str | None) -> DataFrame:
    """Return the lines that differ from the header."""
    return lines if header is None else lines.filter(F.col("value") != header)


def drop_normalized_header(lines: DataFrame, header: str | None) -> DataFrame:
    """Return the original lines whose normalised form differs from the normalised header.

    Only lines that share the header's prefix are normalised for the comparison.
    """
    if header is None:
        return lines
    line = F.col("value")
    return lines.filter(
        ~line.startswith(header[:STABLE_WIDTH]) | (normalized_line(line) != header)
    )
