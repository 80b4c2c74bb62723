"""Select and filter file deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.skew import lookup_join


def get_latest_deliveries(files: DataFrame, output_col: str) -> DataFrame:
    """Return the latest ``(delivered_at, file_id)`` struct per ``file_name`` as ``output_col``."""
    return files.groupBy("file_name").agg(
        F.max(F.struct("delivered_at", "file_id")).alias(output_col)
    )


def exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``file_id`` is not in ``files``."""
    return lookup_join(
        lines, files.select("file_id"), ["file_id"], "line_no", "left_anti"
    )
