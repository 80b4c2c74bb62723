"""Load legacy exports, where each file's header defines its column layout."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.fields import field_values, raw_fields, value_at
from viewtally.functions.values import leading_date_text, or_unknown
from viewtally.operators.records import as_measure
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize, new_output_path, scratch_scope
from viewtally.sources.tables import read_table, write_table

REQUIRED_COLUMNS = ("video_id", "channel_title", "publish_time", "views")


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, required column ``positions`` and ``missing_names``.

    Column names are matched ignoring ASCII case. Duplicate names resolve to the first occurrence.
    """

    def to_ascii_lower(name: Column) -> Column:
        return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)

    headers = lines.groupBy("legacy_file_id").agg(
        F.min_by("value", "line_no").alias("header")
    )
    headers = headers.withColumn(
        "names", F.transform(field_values(F.col("header")), to_ascii_lower)
    )
    positions = (
        (F.array_position("names", name) - 1).alias(name) for name in REQUIRED_COLUMNS
    )
    return headers.select(
        "legacy_file_id",
        "header",
        F.struct(*positions).alias("positions"),
        F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names").alias("missing_names"),
    )


def unify_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse non-header lines into a common schema, skipping files that lack required columns."""

    def get_field(name: str) -> Column:
        return value_at(F.col("fields"), F.col("positions")[name].cast("int"))

    def hash_column(column: str) -> Column:
        return F.unhex(F.sha2(column, 256))

    valid_layouts = layouts.filter(F.size("missing_names") == 0).select(
        "legacy_file_id", "positions", hash_column("header").alias("header_digest")
    )
    records = lookup_join(lines, valid_layouts, ["legacy_file_id"], "line_no")
    records = records.filter(hash_column("value") != F.col("header_digest"))
    return records.withColumn("fields", raw_fields(F.col("value"))).select(
        "legacy_file_id",
        "line_no",
        get_field("video_id").alias("video_id"),
        or_unknown(get_field("channel_title")).alias("channel_title"),
        leading_date_text(get_field("publish_time")).alias("publish_date"),
        as_measure(get_field("views")).alias("views"),
    )


def load_legacy_layouts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load legacy exports with differing column orders into one table and read it back.

    Writes ``records``, plus ``rejected_files`` with the columns missing from each rejected header.
    """
    output_dir = output_dir or new_output_path(spark)
    lines = read_table(spark, tables_dir, "legacy_lines")
    with scratch_scope(spark):
        layouts = materialize(detect_file_layouts(lines))
        rejected_files = layouts.filter(F.size("missing_names") > 0).drop("positions")
        write_table(rejected_files, f"{output_dir}/rejected_files")
        return write_table(unify_records(lines, layouts), f"{output_dir}/records")
