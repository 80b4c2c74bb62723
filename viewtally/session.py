"""Spark session setup for the CLI, and accessors for the settings used to size jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults apply unless overridden by the cluster configuration or ``spark-submit``.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parsing costs far more than opening a file, and deliveries are often many small files.
    "spark.sql.files.openCostInBytes": "256k",
    # A task writes to a few status or month partitions; concurrent writers avoid sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state grows with the number of channels and videos seen, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BYTE_SIZE = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNIT_PREFIXES = ("", "k", "m", "g", "t", "p")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the caller."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means disabled."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of on-disk bytes per partition when reading files."""
    return _parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _parse_byte_size(setting: str) -> int:
    amount, prefix = _BYTE_SIZE.fullmatch(setting.strip().lower()).groups()
    return int(amount) * 1024 ** _UNIT_PREFIXES.index(prefix)
