"""Distributed prefix sums in hash order, for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def with_offsets(
    df: DataFrame, output_col: str, group: Column, sort_hash: Column, amount: Column
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group``.

    Rows are ordered by ``sort_hash``, a uniformly distributed 64-bit hash. Its leading bits split
    every group into buckets that spread evenly across tasks. A row's offset is its offset within
    its bucket plus the totals of the preceding buckets. The input is scanned twice and shuffled
    once. Null is a regular group, and ties in ``sort_hash`` are ordered arbitrarily.
    """
    temp_cols = unique_column_names(
        df, "group", "order", "amount", "bucket", "bucket_offset"
    )
    group_col, order_col, amount_col, bucket_col, bucket_offset_col = temp_cols
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    df = df.withColumns(
        {
            group_col: F.struct(group.alias("value")),
            order_col: sort_hash,
            amount_col: amount,
        }
    )
    df = df.withColumn(bucket_col, F.shiftright(order_col, 64 - bucket_bits))

    def sum_preceding(keys: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount_col).over(window) - F.col(amount_col)

    buckets = df.groupBy(group_col, bucket_col).agg(F.sum(amount_col).alias(amount_col))
    buckets = buckets.withColumn(
        bucket_offset_col, sum_preceding([group_col], bucket_col)
    ).drop(amount_col)
    return (
        df.join(buckets, [group_col, bucket_col], "left")
        .withColumn(
            output_col,
            F.col(bucket_offset_col)
            + sum_preceding([group_col, bucket_col], order_col),
        )
        .drop(*temp_cols)
    )
