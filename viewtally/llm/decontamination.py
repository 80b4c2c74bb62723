"""Detection of short benchmark items in long documents using MinHash containment search.

The Jaccard similarity of a sentence and a book is near zero even if the book quotes the sentence,
so the search uses containment: how many of an item's MinHash values also occur in the document.

Items are partitioned by shingle set size. Each partition has its own bottom-k signature length:
the number of shingles of its largest item that may be missing from a match, plus two. A
document that contains an item therefore always matches its signature, so there are no false
negatives. A document's signature consists of its hashes up to the maximum hash of the partitions
whose items it is long enough to contain, so it grows with the document. Candidates are verified
against the actual shingles.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.llm.support.expressions import bind, indexes, plain_words, shingles
from viewtally.operators.records import select_with_pushdown_barrier
from viewtally.operators.skew import lookup_join
from viewtally.operators.sparse import bloom_filter_join
from viewtally.sources.scratch import materialize

# Maximum ratio between the largest and smallest shingle counts in a size partition.
_PARTITION_RATIO = 1.5
_EXTRA_HASHES = 2
_MATCHES_TYPE = "array<struct<item_id:bigint,containment:double>>"


class SizePartition(NamedTuple):
    """Shingle width and match thresholds for a group of similarly sized benchmark items."""

    width: int
    least_shingles: int
    highest_hash: int


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``benchmark_items``: the ``item_id`` and ``containment`` of each item in the document.

    An item matches if the document contains at least the fraction ``containment`` of its distinct
    shingles of ``shingle_words`` words. Case, punctuation and spacing are ignored. An item with
    fewer words must occur in full, and one with no words never matches. Null and empty documents
    get an empty list, and duplicate documents get identical lists. Duplicate items are listed
    once. IDs may be null. Lists are sorted by ID.

    Long documents are searched in full. An existing ``benchmark_items`` column is overwritten, and
    all others pass through. An empty benchmark yields empty lists; an empty corpus yields no rows.
    """
    if shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "need shingles of at least one word, and a containment in (0, 1]"
        )
    threshold = Fraction(containment).limit_denominator()
    items = materialize(_build_item_signatures(benchmark, threshold, shingle_words))
    partitions = _collect_size_partitions(items)
    if not partitions:
        return docs.withColumn("benchmark_items", F.array().cast(_MATCHES_TYPE))

    # Hash collisions are safe: colliding rows share candidates but are verified on their own text.
    key_col, candidates_col = unique_column_names(docs, "row", "suspects")
    docs = docs.withColumn(key_col, F.xxhash64("doc_id", "text"))
    candidates = _find_candidates(
        docs.select(F.col(key_col).alias("row"), "text"), items, partitions
    )
    docs = bloom_filter_join(
        docs, candidates.toDF(key_col, candidates_col), key_col, "left"
    )
    widths = sorted({partition.width for partition in partitions})
    verified = F.when(
        F.col(candidates_col).isNotNull(),
        _verify_candidates(F.col(candidates_col), widths),
    )
    matches = F.coalesce(verified.cast(_MATCHES_TYPE), F.array().cast(_MATCHES_TYPE))
    return docs.withColumn("benchmark_items", matches).drop(key_col, candidates_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop documents with any ``find_benchmark_items`` match, preserving all input columns."""
    (backup_col,) = unique_column_names(docs, "saved")
    docs = docs.withColumnRenamed("benchmark_items", backup_col)
    annotated_docs = find_benchmark_items(docs, benchmark, containment, shingle_words)
    clean_docs = annotated_docs.filter(F.size("benchmark_items") == 0).drop(
        "benchmark_items"
    )
    return clean_docs.withColumnRenamed(backup_col, "benchmark_items")


def _build_item_signatures(
    benchmark: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each item's size partition, signature and minimum hit count for a candidate."""

    def min_overlap(size: Column) -> Column:
        dividend = size.cast("decimal(10,0)") * threshold.numerator + (
            threshold.denominator - 1
        )
        return F.call_function("div", dividend, F.lit(threshold.denominator))

    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn("words", plain_words("text")).filter(F.size("words") > 0)
    item_shingles = F.array_distinct(shingles(F.col("words"), width, lambda s: s))
    items = items.withColumn(
        "hashes", F.sort_array(F.transform(item_shingles, lambda s: F.xxhash64(s)))
    )
    size = F.size("hashes")
    exponent = F.ceil(F.log(_PARTITION_RATIO, size))
    max_size = F.greatest(F.floor(F.pow(_PARTITION_RATIO, exponent)), size)
    signature = F.slice(
        "hashes", 1, (max_size - min_overlap(max_size) + _EXTRA_HASHES).cast("int")
    )
    return items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "text",
        F.least(F.size("words"), F.lit(width)).alias("width"),
        max_size.alias("partition"),
        min_overlap(size).alias("shingles_needed"),
        signature.alias("signature"),
        (F.size(signature) - (size - min_overlap(size))).alias("hits_needed"),
    )


def _collect_size_partitions(items: DataFrame) -> list[SizePartition]:
    """Collect the size partitions. Sizes grow geometrically, so there are a few dozen at most."""
    summary = items.groupBy("width", "partition").agg(
        F.min("shingles_needed"), F.max(F.array_max("signature"))
    )
    return sorted(SizePartition(*row) for row in summary.drop("partition").collect())


def _find_candidates(
    docs: DataFrame, items: DataFrame, partitions: list[SizePartition]
) -> DataFrame:
    """Return the items with enough signature hits per ``row`` key, omitting keys with none."""
    word_count = F.size("words")

    def build_search_params(width: int) -> Column:
        eligible_max_hashes = (
            F.when(
                word_count >= partition.least_shingles, F.lit(partition.highest_hash)
            )
            for partition in partitions
            if partition.width == width
        )
        max_hash = F.array_max(F.array(*eligible_max_hashes)).cast("bigint")
        return F.struct(F.lit(width).alias("width"), max_hash.alias("highest"))

    # Explode shingles into rows, because hashing them inside an array would not use codegen.
    search_params = F.array(
        *map(build_search_params, sorted({partition.width for partition in partitions}))
    )
    shingle_hash = F.xxhash64(F.slice("words", F.col("start"), F.col("width"))).alias(
        "hash"
    )
    probes = (
        docs.select("row", plain_words("text").alias("words"))
        .select("*", F.inline(search_params))
        .withColumn("start", F.explode(indexes(word_count - F.col("width") + 1)))
        .select("row", "highest", shingle_hash)
    )
    probes = (
        select_with_pushdown_barrier(probes, "*")
        .filter(F.col("hash") <= F.col("highest"))
        .drop("highest")
    )
    inverted_index = items.select(
        F.explode("signature").alias("hash"), "item", "hits_needed"
    )
    hits = bloom_filter_join(probes, inverted_index, "hash", spread="row")
    pairs = hits.distinct().groupBy("row", "item", "hits_needed").count()
    pairs = materialize(
        pairs.filter(F.col("count") >= F.col("hits_needed")).select("row", "item")
    )
    details = items.select(
        "item", F.struct("item_id", "text", "shingles_needed").alias("details")
    )
    enriched_pairs = lookup_join(pairs, details, ["item"], "row")
    return enriched_pairs.groupBy("row").agg(F.collect_list("details"))


def _verify_candidates(candidates: Column, widths: list[int]) -> Column:
    """Return the candidates whose exact containment in the ``text`` column meets the threshold."""

    def build_shingles(words: Column, width: int) -> Column:
        return shingles(words, width, lambda s: F.array_join(s, " "))

    def with_shingles(item: Column) -> Column:
        item_shingles = build_shingles(plain_words(item["text"]), max(widths))
        return item.withField("shingles", F.array_distinct(item_shingles))

    def filter_by_containment(items: Column, shared_shingles: Column) -> Column:
        def with_overlap(item: Column) -> Column:
            return item.withField(
                "found", F.size(F.array_intersect(item["shingles"], shared_shingles))
            )

        items_with_overlap = F.transform(items, with_overlap)
        return F.transform(
            F.filter(
                items_with_overlap,
                lambda item: item["found"] >= item["shingles_needed"],
            ),
            lambda item: F.struct(
                item["item_id"], item["found"] / F.size(item["shingles"])
            ),
        )

    def build_doc_shingles(words: Column) -> Column:
        return F.concat(*(build_shingles(words, width) for width in widths))

    def find_matches(items: Column) -> Column:
        doc_shingles = bind(plain_words("text"), build_doc_shingles)
        shared_shingles = F.array_intersect(doc_shingles, F.flatten(items["shingles"]))
        return bind(
            shared_shingles, lambda shared: filter_by_containment(items, shared)
        )

    return F.sort_array(bind(F.transform(candidates, with_shingles), find_matches))
