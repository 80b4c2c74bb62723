"""Batch filters for replaying a full table to backfill an incremental job or a stream."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3
_RANGES_PER_BATCH = 8


def file_batch_filters(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Return one ``file_id`` filter per batch, each matching a similar number of whole files.

    ID ranges are assigned to batches round-robin. For a table stored in ID order, this keeps
    all tasks busy in every batch while still allowing data skipping.
    """
    file_id = F.col("file_id")
    boundaries = _compute_quantiles(
        df.select(file_id).distinct(), file_id, num_batches * _RANGES_PER_BATCH
    )
    ranges = _range_filters(file_id, [F.lit(boundary) for boundary in boundaries])
    return [
        reduce(or_, ranges[start::num_batches])
        for start in range(min(num_batches, len(ranges)))
    ]


def arrival_batch_filters(
    readings: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Return ``received_at`` filters that split readings into batches of roughly equal size."""
    boundaries = _compute_quantiles(readings, F.unix_micros("received_at"), num_batches)
    return _range_filters(
        F.col("received_at"),
        [F.timestamp_micros(F.lit(boundary)) for boundary in boundaries],
    )


def _compute_quantiles(df: DataFrame, column: Column, num_buckets: int) -> list[int]:
    if num_buckets < 1:
        raise ValueError("a replay needs at least one batch")
    if num_buckets == 1:
        return []
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = df.agg(
        F.percentile_approx(column, probabilities, accuracy=20 * num_buckets)
    ).first()[0]
    return sorted(set(quantiles or ()))


def _range_filters(column: Column, boundaries: list[Column]) -> list[Column]:
    """Build ascending, disjoint range filters that cover all values and support pushdown."""
    lower_bounds = [F.lit(True), *(column > boundary for boundary in boundaries)]
    upper_bounds = [*(column <= boundary for boundary in boundaries), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
