"""Bounded samples of labelled rows, for fitting classifiers."""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.support.expressions import constant_map

MAX_LABELS = 256


def balanced_sample(
    df: DataFrame, label_col: str, row_hash: Column, limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows with a non-null label, roughly balanced across labels.

    A label with too few rows is kept in full, and its unused quota goes to the other labels.
    ``row_hash`` is a 64-bit hash of the row, so the sample does not depend on partitioning. The
    added ``stands_for`` column is the sample weight: roughly how many rows of its label each
    sampled row represents. Raises ``ValueError`` for more than ``MAX_LABELS`` distinct labels.
    """
    df = df.filter(F.col(label_col).isNotNull())
    label_counts = dict(df.groupBy(label_col).count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    if sum(label_counts.values()) <= limit:
        return df.withColumn("stands_for", F.lit(1.0))

    def get_sample_size(quota: int) -> int:
        return sum(min(count, quota) for count in label_counts.values())

    quota = bisect_left(range(limit), limit, key=get_sample_size)
    count = constant_map(label_counts)[F.col(label_col)]
    expected_rank = (row_hash / 2.0**64 + 0.5) * count
    return (
        df.filter(expected_rank <= quota)
        .orderBy(expected_rank)
        .limit(limit)
        .withColumn("stands_for", F.greatest(count / quota, F.lit(1.0)))
    )
