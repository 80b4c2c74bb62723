"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from viewtally.functions.names import unique_column_names
from viewtally.functions.values import or_zero
from viewtally.session import broadcast_limit, get_shuffle_partitions
from viewtally.sources.scratch import materialize

# Session config key for the row count below which a group is not worth splitting.
HOT_KEY_ROWS_CONF = "spark.viewtally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_TASK_GROUPS = 512

# Every value takes one slot in memory; strings and nested values also need space for their content.
_SLOT_BYTES = 8


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all sources from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Check if the stored sources fit the broadcast threshold, making them cheap to reread."""
    return estimate_source_bytes(df) <= broadcast_limit(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if both the stored and estimated in-memory sizes fit the broadcast threshold."""
    if not is_small(df):
        return False
    memory_bytes = F.sum(_estimate_memory_bytes(F.struct("*"), df.schema))
    return df.agg(or_zero(memory_bytes)).first()[0] <= broadcast_limit(df.sparkSession)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check if any key exceeds both the hot key threshold and half an average shuffle partition."""
    key_counts = df.groupBy(*keys).count()
    max_count, total_count = key_counts.agg(F.max("count"), F.sum("count")).first()
    if total_count is None:
        return False
    return max_count > max(
        _get_hot_key_threshold(df),
        total_count / get_shuffle_partitions(df.sparkSession) / 2,
    )


def task_group() -> Column:
    """Return a first-stage grouping key for aggregates with large partial results, like sketches.

    Without it, one task would merge a key's partial results from every scan task. It is derived
    from the partition ID rather than the row, so it adds no partial results.
    """
    return (F.spark_partition_id() % _TASK_GROUPS).alias("task_group")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, handling any input size or skew.

    A lookup with large sources is materialised first. If its in-memory size fits the session's
    broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise the largest keys
    are salted using ``salt_by``, a column that varies within a key. Finding them takes an extra
    pass over the join keys of ``df``, or of ``key_source`` if given as a cheaper source of them.
    ``how`` is inner, left or left_anti.
    """
    if not is_small(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how, key_source)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join on salted keys to a lookup known to be too large to broadcast; see ``lookup_join``."""
    count_col, salt_col = unique_column_names(df, "salts", "salt")
    salt_counts = _compute_salt_counts(df if key_source is None else key_source, keys)
    salt_counts = F.broadcast(salt_counts.toDF(*keys, count_col))
    num_salts = F.coalesce(count_col, F.lit(1))

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            side.join(salt_counts, list(keys), "left")
            .withColumn(salt_col, salt_expr)
            .drop(count_col)
        )

    salted = with_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + or_zero(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        item_bytes = F.transform(
            value, lambda item: _estimate_memory_bytes(item, data_type.elementType)
        )
        return F.coalesce(
            F.aggregate(item_bytes, slot_bytes, lambda acc, x: acc + x), slot_bytes
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_memory_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_memory_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    return slot_bytes


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of salt buckets for the N largest keys, given N shuffle partitions.

    No other key can hold more than 1/N of the rows.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_keys = df.groupBy(*keys).count().orderBy(F.desc("count")).limit(num_partitions)
    num_salts = F.least(
        F.ceil(F.col("count") / _get_hot_key_threshold(df)), F.lit(4 * num_partitions)
    )
    return materialize(top_keys.select(*keys, num_salts.alias("salts")))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
