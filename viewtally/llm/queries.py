"""Jobs that run the corpus operators on a directory of tables and return compact per-row output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.decontamination import find_benchmark_items
from viewtally.llm.fingerprints import add_fingerprints
from viewtally.llm.language.identification import fit_language_model, identify_languages
from viewtally.llm.mixing import (
    MixPlan,
    cyclic_weights,
    document_hash,
    plan_mix,
    select_blocks,
    source_sizes,
    word_count,
)
from viewtally.llm.near_duplicates import group_near_duplicates
from viewtally.llm.personal_data.detection import find_personal_data
from viewtally.llm.personal_data.kinds import BASE_KINDS
from viewtally.llm.sharding import assign_shards, stored_size, text_group_key
from viewtally.llm.support.expressions import or_empty
from viewtally.llm.tables import is_held_out, repartition_if_small, read_corpus_table
from viewtally.llm.token_counts import (
    fit_to_budget,
    resolve_tokenizer_path,
    prefix_table,
)
from viewtally.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from viewtally.llm.warc.archives import (
    read_chunk_table,
    build_record_index,
    write_archives,
)
from viewtally.sources.scratch import materialize, new_output_path

SOURCE_WEIGHTS = (1, 2, 3)


def plan_standard_mix(docs: DataFrame, token_count: Column) -> MixPlan:
    """Plan a corpus-sized mix, weighting the sources 1, 2, 3, 1, ... in code point order."""
    return plan_mix(source_sizes(docs, token_count), cyclic_weights(SOURCE_WEIGHTS))


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the held-out fold."""
    train_labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(_read_documents(spark, tables_dir), train_labels)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the base kinds."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(
        repartition_if_small(_read_documents(spark, tables_dir))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words selected from each document for a weighted source mix."""
    docs = _read_documents(spark, tables_dir)
    summary_cols = (word_count().alias("size"), document_hash().alias("identity"))
    docs = materialize(docs.select("doc_id", "source", *summary_cols))
    size = F.col("size")
    selected = select_blocks(
        docs, size, plan_standard_mix(docs, size), F.col("identity")
    )
    return selected.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's tokens and find the longest prefix that fits a context window."""
    prefixes = prefix_table("text", model_path or resolve_tokenizer_path())
    doc_stats = repartition_if_small(_read_documents(spark, tables_dir)).select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        fit_to_budget(prefixes, limit).alias("fit"),
    )
    over_limit = (F.col("fit.n_tokens") > limit).alias("over_limit")
    return doc_stats.select(
        "doc_id",
        "n_bytes",
        "fit.n_tokens",
        over_limit,
        "fit.fitting_chars",
        "fit.fitting_tokens",
    )


def balanced_shards(
    spark: SparkSession, tables_dir: str, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates together."""
    docs = materialize(
        _read_documents(spark, tables_dir).select(
            "doc_id",
            stored_size().alias("size"),
            F.crc32(or_empty("text")).alias("text_crc32"),
            text_group_key().alias("group"),
        )
    )
    return assign_shards(docs, shards, F.col("group"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document so that pairwise overlap can be estimated without the text."""
    docs = add_fingerprints(repartition_if_small(_read_documents(spark, tables_dir)))
    return docs.select("doc_id", "fingerprint")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    docs = _read_documents(spark, tables_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(repartition_if_small(docs), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on all but the held-out fold."""
    model = train_toxicity_model(spark, tables_dir)
    return score_toxicity(
        repartition_if_small(_read_documents(spark, tables_dir)), model
    ).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives with deduplicated payloads, then read back their index."""
    output_dir = output_dir or new_output_path(spark)
    write_archives(read_corpus_table(spark, tables_dir, "pages"), output_dir)
    return build_record_index(read_chunk_table(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and maximum containment."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    items = F.col("benchmark_items")
    return find_benchmark_items(
        repartition_if_small(_read_documents(spark, tables_dir)), benchmark
    ).select(
        "doc_id",
        (F.size(items) > 0).alias("contaminated"),
        F.size(items).cast("bigint").alias("n_items"),
        F.coalesce(F.array_max(items["containment"]), F.lit(0.0)).alias("containment"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with at least 80% word bigram overlap and mark one representative each."""
    return group_near_duplicates(
        repartition_if_small(_read_documents(spark, tables_dir)), shingle_words=2
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")
