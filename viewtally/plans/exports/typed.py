"""Parse the export into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.fields import field_values
from viewtally.functions.layout import FIELD_NAMES
from viewtally.functions.values import (
    boolean,
    integer,
    leading_real_date,
    list_date,
    non_empty,
)
from viewtally.operators.records import select_with_pushdown_barrier
from viewtally.sources.scratch import new_output_path
from viewtally.sources.tables import LINE_ORDER, read_table, write_table

RECORD_COLUMNS = tuple(
    "publish_date" if name == "publish_time" else name for name in FIELD_NAMES
)

# Parser for each typed column. Unlisted columns remain strings.
_FIELD_PARSERS = {
    "trending_date": list_date,
    "category_id": integer,
    "publish_date": leading_real_date,
    "views": integer,
    "likes": integer,
    "dislikes": integer,
    "comment_count": integer,
    "comments_disabled": boolean,
    "ratings_disabled": boolean,
    "video_removed": boolean,
}


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into sixteen typed columns, keeping its keys.

    Missing, empty and unparseable values are null. A line without a video ID, a valid publish
    date or a valid view count also gets a rejection ``reason`` and keeps its text in ``value``.
    """
    typed_columns = (
        _FIELD_PARSERS.get(name, non_empty)(F.get("values", position)).alias(name)
        for position, name in enumerate(RECORD_COLUMNS)
    )
    split_lines = lines.withColumn("values", field_values(F.col("value")))
    records = select_with_pushdown_barrier(
        split_lines, *LINE_ORDER, *typed_columns, "value"
    )
    rejection_reason = (
        F.when(F.col("video_id").isNull(), "no_video_id")
        .when(F.col("publish_date").isNull(), "bad_date")
        .when(F.col("views").isNull() | (F.col("views") < 0), "bad_views")
    )
    records = records.filter(~F.col("video_id").eqNullSafe("video_id"))
    return records.withColumns(
        {
            "reason": rejection_reason,
            "value": F.when(rejection_reason.isNotNull(), F.col("value")),
        }
    )


def load_typed_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export into typed columns that analysts can query without parsing text.

    Writes the ``status=accepted`` and ``status=quarantined`` partitions of ``typed_records`` in a
    single pass; a rerun overwrites both. Returns the accepted records, read back from storage.
    """
    records = parse_typed_records(read_table(spark, tables_dir, "export_lines"))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    path = f"{output_dir or new_output_path(spark)}/typed_records"
    stored_records = write_table(
        records.withColumn("status", status), path, "status", "overwrite"
    )
    return stored_records.filter(F.col("status") == "accepted").select(
        *LINE_ORDER, *RECORD_COLUMNS
    )
