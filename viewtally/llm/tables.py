"""Input tables for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.skew import estimate_source_bytes

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_FOLDS = 4
_HELD_OUT_FOLD = 2
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame only if its source is too small for the scan to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_source_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% fold excluded from training; false for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)
