"""Per-key aggregation and ranking. Totals rank in descending order, with ties broken by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.totals import exact_sum
from viewtally.operators.scans import running_count, scan_groups

REPORT_SIZE = 10


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Compute the exact sum of a measure per key, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(exact_sum(measure).alias(output_col))


def count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key, including duplicates."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def rank_order(measure: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: measure descending, then key ascending."""
    return [F.desc(measure), F.asc(key)]


def top_k(totals: DataFrame, measure: str, key: str, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank`` column. Ties add no extra rows.

    Only each partition's local top ``k`` rows are merged, which avoids a global sort.
    """
    order = rank_order(measure, key)
    rank = F.row_number().over(Window.orderBy(*order))
    return totals.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    totals: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    key: str,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the window group limit before the shuffle, so even a heavily skewed group
    shuffles at most ``k`` rows per task. This optimisation only applies up to a configured
    threshold; for a larger ``k``, groups are ranked in full by ``rank_all``.
    """
    spark = totals.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        ranked = rank_all(totals, group_cols, measure, key)
    else:
        window = Window.partitionBy(*group_cols).orderBy(*rank_order(measure, key))
        ranked = totals.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def rank_all(
    totals: DataFrame, group_cols: Sequence[str], measure: str, key: str
) -> DataFrame:
    """Add a 64-bit ``rank`` within each group, or globally if ``group_cols`` is empty."""
    return scan_groups(
        totals, group_cols, rank_order(measure, key), rank=running_count()
    )
