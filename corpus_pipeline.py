"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. All stages preserve the input schema, except
that the last adds ``shard`` and ``slot``. Empty input produces empty output.
Every stage handles texts of any length without truncation, nulls in any column and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.mixing import mix_documents, word_count
from viewtally.llm.near_duplicates import drop_near_duplicates
from viewtally.llm.queries import plan_standard_mix, train_toxicity_model
from viewtally.llm.sharding import assign_shards
from viewtally.llm.tables import repartition_if_small, read_corpus_table
from viewtally.llm.toxicity.classifier import drop_toxic
from viewtally.sources.scratch import new_output_path, scratch_scope
from viewtally.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% similarity on five-word shingles).

    Null and blank texts never match other texts and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words.

    A document appears at most three times. Documents with no words are dropped.
    """
    return mix_documents(docs, plan_standard_mix(docs, word_count()))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a slot in one of 24 shards balanced by byte size."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so a
    lost executor costs only part of one stage. Temporary tables are deleted when their stage ends.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        output_path = new_output_path(spark)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
