"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

A mix consists of blocks with equal token counts. Each block is allocated to the source with the
highest quotient ``target / (2 * allocated blocks + 1)``, and shards are filled sequentially. This
gives every shard an integer quota per source and keeps every prefix of the shards as close to the
targets as whole blocks allow. The plan is itself a DataFrame, so it scales to one source per web
domain.

The seed determines which blocks are sampled. Each source's documents are shuffled into a ring and
split into blocks, and the source fills its quotas from a seeded starting block. Sampling contiguous
blocks truncates at most two documents per source and repeats none until all have been used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.functions.values import or_zero
from viewtally.llm.support.apportionment import (
    EXACT_FRACTION_TYPE,
    capped_share,
    sainte_lague,
)
from viewtally.llm.support.expressions import (
    constant_map,
    count_up_to,
    indexes,
    or_empty,
)
from viewtally.llm.support.offsets import with_offsets
from viewtally.operators.scans import running_count, scan_groups
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
_MAX_BLOCK_TOKENS = 2048
_BLOCKS_IN_SMALLEST_TARGET = 256


@dataclass(frozen=True)
class MixPlan:
    """The allocation of a mix's blocks to sources and shards."""

    sources: DataFrame
    """One row per ``source``: ``size`` and ``target`` in tokens, per-shard ``quotas`` in blocks,
    cumulative ``shard_ends`` in tokens, and the number of ``tokens`` sampled from ``first_token``.
    """

    shards: int
    block_tokens: int
    max_epochs: int
    seed: int


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(_WORD_PATTERN)).cast("bigint")


def document_hash() -> Column:
    """Hash the id and text to distinguish documents with null or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def source_sizes(docs: DataFrame, token_count: Column) -> DataFrame:
    """Materialize each ``source`` with its ``size`` in tokens and its 1-based rank, ``place``.

    Sources are ranked in code point order. Null counts as a source and sorts last.
    """
    sizes = docs.groupBy("source").agg(or_zero(F.sum(token_count)).alias("size"))
    return materialize(
        scan_groups(sizes, [], [F.asc_nulls_last("source")], place=running_count())
    )


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign weights to the rows of ``source_sizes`` in rank order, cycling through ``pattern``."""
    return F.lit(list(pattern))[((F.col("place") - 1) % len(pattern)).cast("int")]


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up weights for ``source_sizes`` by source name. For large mappings, use a join."""
    weight_map = constant_map(
        {name: weight for name, weight in weights.items() if name is not None}
    )
    source_weight = weight_map.cast("map<string,double>")[F.col("source")]
    return F.when(F.col("source").isNull(), weights.get(None)).otherwise(source_weight)


def plan_mix(
    sizes: DataFrame,
    weight: Column,
    total_tokens: int | None = None,
    max_epochs: int = 3,
    shards: int = 24,
    block_tokens: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_tokens`` (by default, the corpus size) across the rows of ``source_sizes``.

    Each source is read at most ``max_epochs`` times, and sources without a weight are excluded.
    Blocks default to 2048 tokens, or fewer if the smallest target would get under 256 blocks.
    """
    if shards < 1 or max_epochs < 1:
        raise ValueError("shards and max_epochs must be at least 1")
    size = F.col("size")
    target = F.col("target")
    seats = F.col("seats")
    max_tokens = max_epochs * size
    if total_tokens is None:
        total_tokens = sizes.agg(or_zero(F.sum(size))).first()[0]
    sources = sizes.withColumn(
        "target", capped_share(sizes, weight, max_tokens, total_tokens)
    )
    target_aggs = (
        or_zero(F.min(target)),
        or_zero(F.sum(target.cast(EXACT_FRACTION_TYPE))),
    )
    min_target, total_target = sources.filter(target > 0).agg(*target_aggs).first()
    if block_tokens is None:
        block_tokens = max(
            1, min(int(min_target) // _BLOCKS_IN_SMALLEST_TARGET, _MAX_BLOCK_TOKENS)
        )

    def count_full_blocks(token_count: Column) -> Column:
        return F.call_function("div", token_count, F.lit(block_tokens))

    total_blocks = round(total_target / block_tokens)
    cumulative_blocks = [
        total_blocks * shard // shards for shard in range(1, shards + 1)
    ]
    targets = sources.select(
        "place", target, count_full_blocks(max_tokens + (block_tokens - 1))
    )
    allocations = sainte_lague(targets.toDF("place", "votes", "cap"), cumulative_blocks)
    tokens = F.least(seats[shards - 1] * block_tokens, max_tokens)
    # A later start would wrap around the ring again and use a document more than max_epochs times.
    max_start = count_full_blocks(
        F.least(max_tokens - tokens, F.greatest(size - 1, F.lit(0)))
    )
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source"), max_start + 1)
    sources = sources.join(allocations, "place").select(
        "source",
        size,
        target,
        F.transform(
            seats, lambda blocks, i: blocks - or_zero(F.get(seats, i - 1))
        ).alias("quotas"),
        F.transform(seats, lambda blocks: blocks * block_tokens).alias("shard_ends"),
        tokens.alias("tokens"),
        (first_block * block_tokens).alias("first_token"),
    )
    return MixPlan(materialize(sources), shards, block_tokens, max_epochs, seed)


def select_blocks(
    docs: DataFrame, token_count: Column, plan: MixPlan, doc_key: Column | None = None
) -> DataFrame:
    """Add ``source_size``, ``target``, ``pieces`` and ``taken`` columns according to ``plan``.

    Each piece is a sampled slice of a document: its 0-based ``first`` token, its length in
    ``tokens``, whether it covers the ``whole`` document, and the ``shard`` it starts in. ``taken``
    is the total token count of the pieces. Documents with no tokens, or whose source is not in the
    plan, have no pieces. Duplicate rows and rows with a null id are treated as ordinary documents.
    Sampling order is derived from ``doc_key`` (``document_hash`` by default), so results are
    deterministic regardless of partitioning.

    A null ``token_count`` is treated as 0, and a long document may span many blocks. Existing
    columns with the four output names are overwritten, and all others are preserved. Empty input
    returns no rows.
    """
    size_col, offset_col, key_col, plan_col = unique_column_names(
        docs, "size", "offset", "source", "plan"
    )
    docs = docs.withColumns(
        {size_col: or_zero(token_count).cast("bigint"), key_col: _source_key()}
    )
    ring = with_offsets(
        docs, offset_col, F.col("source"), _ring_hash(plan, doc_key), F.col(size_col)
    )
    plans = _source_plans(plan).toDF(key_col, plan_col)
    docs = lookup_join(ring, plans, [key_col], offset_col, "left", key_source=docs)
    source_plan = F.col(plan_col)
    slices = _document_slices(F.col(offset_col), F.col(size_col), source_plan, plan)
    sampled_tokens = F.aggregate(
        "pieces", F.lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"]
    )
    columns = {
        "source_size": source_plan["size"],
        "target": source_plan["target"],
        "pieces": slices,
    }
    return (
        docs.withColumns(columns)
        .withColumn("taken", sampled_tokens)
        .drop(size_col, offset_col, key_col, plan_col)
    )


def mix_documents(
    docs: DataFrame, plan: MixPlan, shard_column: str | None = None
) -> DataFrame:
    """Return one row per sampled document occurrence, given a plan built from ``word_count``.

    Documents at either boundary of a source's block range are truncated to the sampled words, and
    ``n_chars`` is updated if present. Setting ``shard_column`` adds each row's shard under that
    name, which requires a shuffle. Otherwise the documents are not shuffled, provided that one
    row per source can be broadcast.
    """
    doc_key = document_hash().alias("identity")
    packed = docs.select("source", doc_key, F.struct("*").alias("row"))
    if not shard_column:
        return _replicate_rows(packed, plan)
    sampled = select_blocks(packed, word_count("row.text"), plan, F.col("identity"))
    return _explode_slices(sampled, shard_column)


def _replicate_rows(packed: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each ``row`` once for every time its source's block range covers it.

    The count depends only on how the row's hash compares with the two range boundaries, so only
    boundary documents need their exact offset in the ring.
    """
    order, size = F.col("order"), F.col("size")
    docs = packed.filter(F.col("row.text").rlike(_WORD_PATTERN)).select(
        _source_key().alias("source"),
        _ring_hash(plan, F.col("identity")).alias("order"),
        word_count("row.text").alias("size"),
        "row",
    )
    docs = lookup_join(docs, _compute_run_boundaries(docs, plan), ["source"], "order")
    run_start = F.col("opening")
    run_end = F.col("closing")
    is_boundary = (order == run_start["order"]) | (order == run_end["order"])

    def is_before(boundary: Column) -> Column:
        return (order < boundary["order"]).cast("int")

    repeats = F.col("laps").cast("int") + is_before(run_end) - is_before(run_start)
    full_docs = (
        docs.filter(~is_boundary)
        .select("row", F.explode(indexes(repeats)))
        .select("row.*")
    )

    # Duplicate rows share a sort key, so hash a unique id to distribute them across tasks.
    boundary_docs = materialize(
        docs.filter(is_boundary).withColumn("copy", F.monotonically_increasing_id())
    )
    boundary_docs = with_offsets(
        boundary_docs, "within", F.struct("source", order), F.xxhash64("copy"), size
    )
    offset = F.when(order == run_start["order"], run_start).otherwise(run_end)["offset"]
    slices = _document_slices(offset + F.col("within"), size, F.col("plan"), plan)
    return full_docs.union(_explode_slices(boundary_docs.withColumn("pieces", slices)))


def _compute_run_boundaries(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialize the ``plan`` and block range boundaries of each ``source`` in the mix.

    ``opening`` and ``closing`` hold the ``order`` and ``offset`` of the two boundary documents.
    ``laps`` is the number of times the range wraps around the ring.
    """
    offset = F.col("offset")
    size = F.col("size")
    source_size = F.col("plan.size")
    sizes = materialize(docs.groupBy("source", "order").agg(F.sum(size).alias("size")))
    ring = with_offsets(sizes, "offset", F.col("source"), F.col("order"), size)
    plans = _source_plans(plan).filter(F.col("plan.tokens") > 0)
    ring = lookup_join(ring, plans, ["source"], "order", key_source=sizes)

    def find_document_at(token_offset: Column) -> Column:
        has_token = (token_offset % source_size).between(offset, offset + size - 1)
        return F.struct(
            *(
                F.max(F.when(has_token, F.col(name))).alias(name)
                for name in ("order", "offset")
            )
        )

    start_token = F.col("plan.first_token")
    end_token = start_token + F.col("plan.tokens")
    boundaries = ring.groupBy("source").agg(
        find_document_at(start_token).alias("opening"),
        find_document_at(end_token).alias("closing"),
    )
    wrap_count = F.call_function("div", end_token, source_size)
    return materialize(boundaries.join(plans, "source").withColumn("laps", wrap_count))


def _source_key() -> Column:
    # Wrapping the source in a struct makes the join key null-safe.
    return F.struct("source")


def _source_plans(plan: MixPlan) -> DataFrame:
    source_plan = F.struct("size", "target", "shard_ends", "tokens", "first_token")
    return plan.sources.select(_source_key().alias("source"), source_plan.alias("plan"))


def _ring_hash(plan: MixPlan, doc_key: Column | None) -> Column:
    return F.xxhash64(F.lit(plan.seed), document_hash() if doc_key is None else doc_key)


def _document_slices(
    offset: Column, size: Column, source_plan: Column, plan: MixPlan
) -> Column:
    """Return the sampled slices of a document of ``size`` tokens at ``offset`` in its ring."""

    def slice_for_epoch(epoch: Column) -> Column:
        run_offset = offset - source_plan["first_token"] + epoch * source_plan["size"]
        start = F.greatest(-run_offset, F.lit(0))
        end = F.when(
            source_plan.isNotNull(), F.least(size, source_plan["tokens"] - run_offset)
        )
        return F.struct(
            start.alias("first"),
            (end - start).alias("tokens"),
            (end - start == size).alias("whole"),
            count_up_to(
                source_plan["shard_ends"], run_offset + start, plan.shards
            ).alias("shard"),
        )

    epochs = F.sequence(F.lit(0), F.lit(plan.max_epochs - 1))
    return F.filter(
        F.transform(epochs, slice_for_epoch), lambda doc_slice: doc_slice["tokens"] > 0
    )


def _explode_slices(sampled: DataFrame, shard_column: str | None = None) -> DataFrame:
    """Explode ``pieces`` into one unpacked ``row`` per slice, with the text of that slice."""
    docs = sampled.select("row.*")
    (slice_col,) = unique_column_names(docs, "piece")
    sampled = sampled.select("row.*", F.explode("pieces").alias(slice_col))
    start = F.col(slice_col)["first"].cast("int")
    count = F.col(slice_col)["tokens"].cast("int")
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0)
    sliced_text = F.when(
        ~F.col(slice_col)["whole"], F.array_join(F.slice(words, start + 1, count), "")
    )
    columns = {"text": F.coalesce(sliced_text, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length(sliced_text), "n_chars")
    if shard_column:
        columns[shard_column] = F.col(slice_col)["shard"]
    return sampled.withColumns(columns).drop(slice_col)
