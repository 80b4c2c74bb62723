"""Heavy hitter detection using weighted Misra-Gries summaries.

See Agarwal et al., "Mergeable Summaries" (2012). A summary with ``c`` counters underestimates
any key by at most ``1 / (c + 1)`` of the total weight processed, and the bound still holds after
merging summaries. The guarantee is deterministic, not probabilistic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.totals import to_bigint
from viewtally.operators.records import read_report_values
from viewtally.sources.scratch import materialize


def find_heavy_hitters(
    df: DataFrame, key_col: str, weight_col: str, share: float, error: float
) -> DataFrame:
    """Return the non-null string keys with at least ``share`` of the total positive weight.

    Each key's ``estimate`` undercounts by at most ``error`` of the total weight. Keys whose true
    share is below ``share - error`` are never reported.
    """
    weighted_df = df.filter(
        F.col(key_col).isNotNull() & (F.col(weight_col) > 0)
    ).select(
        F.col(key_col).alias("key"), F.col(weight_col).cast("double").alias("weight")
    )
    summaries = _summarize_tasks(weighted_df, counters=math.ceil(1 / error))
    merged = materialize(summaries.groupBy("key").agg(F.sum("weight").alias("weight")))
    total_weight = merged.select(F.sum("weight")).scalar()
    is_heavy = F.col("key").isNotNull() & (
        F.col("weight") >= (share - error) * total_weight
    )
    return merged.filter(is_heavy).select(
        F.col("key").alias(key_col), to_bigint(F.col("weight")).alias("estimate")
    )


def approx_heavy_channels(
    spark: SparkSession, tables_dir: str, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find channels with a large share of all views, using memory independent of cardinality."""
    values = read_report_values(spark, tables_dir, "channel_title", "views")
    heavy_hitters = find_heavy_hitters(values, "channel_title", "views", share, error)
    return heavy_hitters.withColumnRenamed("estimate", "estimated_views")


def _summarize_tasks(weighted_df: DataFrame, counters: int) -> DataFrame:
    """Reduce each partition to at most ``counters`` keys, plus a null key for discarded weight."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"key": pa.string(), "weight": pa.float64()})
        summary = schema.empty_table()
        discarded_weight = 0.0
        for batch in batches:
            combined = pa.concat_tables([summary, pa.table(batch).cast(schema)])
            sums = combined.group_by("key", use_threads=False).aggregate(
                [("weight", "sum")]
            )
            weights = sums["weight_sum"].to_numpy()
            decrement = (
                np.sort(weights)[-counters - 1] if len(weights) > counters else 0.0
            )
            discarded_weight += np.minimum(weights, decrement).sum()
            summary = pa.table(
                [sums["key"], weights - decrement], schema=schema
            ).filter(weights > decrement)
        yield from summary.to_batches()
        yield pa.record_batch([[None], [discarded_weight]], schema=schema)

    return weighted_df.mapInArrow(summarize_partition, "key STRING, weight DOUBLE")
