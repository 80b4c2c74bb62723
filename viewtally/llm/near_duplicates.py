"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps eight bits of each MinHash (Li and König, "b-Bit Minwise Hashing", 2010), and
the Hamming distance between two signatures is the number of differing symbols. Signatures are split
into chunks. By the pigeonhole principle, two signatures within the radius have a chunk with at
most ``chunk_errors`` differences (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). Each chunk is indexed under every combination of that many masked positions, so
every pair within the radius shares a bucket. Candidates are then verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.llm.support.crowds import count_exclusive_elements, prune_large_groups
from viewtally.llm.support.expressions import long_array, or_empty
from viewtally.llm.support.tiles import PairPredicate, PruneFn, connect_within_groups
from viewtally.operators.skew import lookup_join
from viewtally.operators.sparse import split_by_keys
from viewtally.sources.scratch import materialize

_MAX_CHUNK_SYMBOLS = 6
_SHINGLES_PER_BATCH = 2048
# Fixed per-row overhead, in shingles, which limits how many short texts fit in a block.
_SHINGLES_PER_ROW = 144
_ID_DIGITS = 20
_MIN_ID = -(2**63)


@dataclass(frozen=True)
class SignatureIndex:
    """Configuration for the signature layout and comparison block sizes.

    The defaults give 144 symbols and a radius of 47. The false negative rate is about 1 in 9,000
    for pairs with a similarity of exactly 0.8, and 1 in 35 million at 0.85.
    """

    chunks: int = 24
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 0

    block_signatures: int = 4096
    """Number of signatures from one bucket that a task compares at a time."""

    block_shingles: int = 250_000
    """Number of shingles from one cluster that a task holds on each side of a comparison."""

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols <= _MAX_CHUNK_SYMBOLS:
            raise ValueError(
                f"need 0 <= chunk_errors < chunk_symbols <= {_MAX_CHUNK_SYMBOLS}"
            )

    @property
    def symbols(self) -> int:
        """The length of a signature, in bytes."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: SignatureIndex = SignatureIndex(),
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two
    documents are linked if the Jaccard similarity of their sets is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows
    with that id.

    Null or blank text has an empty set and matches nothing. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Duplicate rows get identical
    results, and text is never truncated. Other columns are ignored regardless of their names.
    Empty input returns no rows.
    """
    assignments = _assign_representatives(docs, shingle_words, similarity, index)
    doc_id = _doc_id_from_key("row")
    component_id = _doc_id_from_key("keeper")
    return assignments.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: SignatureIndex = SignatureIndex(),
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept. If several rows share both id and text, only one is kept.
    """
    (key_col,) = unique_column_names(docs, "row")
    assignments = _assign_representatives(
        docs, shingle_words, similarity, index
    ).withColumnRenamed("row", key_col)
    assignments = assignments.groupBy(
        key_col, (F.col(key_col) == F.col("keeper")).alias("kept")
    ).count()
    duplicates = materialize(assignments.filter(~F.col("kept") | (F.col("count") > 1)))
    candidates, unmatched = split_by_keys(
        docs.withColumn(key_col, _row_key()), duplicates, key_col
    )
    deduped = candidates.join(
        duplicates.filter(~F.col("kept")), key_col, "left_anti"
    ).dropDuplicates([key_col])
    return unmatched.unionByName(deduped).drop(key_col)


def cluster_signatures(
    signatures: DataFrame, index: SignatureIndex, prune: PruneFn | None = None
) -> DataFrame:
    """Find the connected components of the Hamming join, as ``node`` and ``root`` pairs.

    ``signatures`` must be materialized, with a unique 64-bit ``node`` and its binary ``signature``.
    The root is the smallest node in a cluster and has no output row of its own. ``prune`` may
    remove nodes from very large buckets if they are known to have no match in that bucket.
    """
    # Range partitioning on both key and node spreads skewed buckets across many tasks.
    entries = _index_entries(signatures, index).repartitionByRange("key", "node")
    candidates = entries.sortWithinPartitions("key").mapInArrow(
        _filter_singleton_buckets, "group BIGINT, node BIGINT"
    )
    members = materialize(candidates.distinct()).withColumn("weight", F.lit(1))
    payloads = signatures.select("node", "signature")
    predicate_factory = partial(_make_hamming_predicate, index=index)
    return connect_within_groups(
        members,
        payloads,
        predicate_factory,
        index.block_signatures,
        overlapping=True,
        thin=prune,
    )


def _assign_representatives(
    docs: DataFrame, width: int, similarity: float, index: SignatureIndex
) -> DataFrame:
    """Return each document's ``row`` key, ``n_shingles`` and representative's key (``keeper``)."""
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "need shingles of at least one word, and a similarity in (0, 1]"
        )
    texts = docs.select(
        _row_key().alias("row"), or_empty("text").cast("binary").alias("text")
    )
    signatures = materialize(_compute_signatures(texts, width, index))
    # Collapse documents with identical shingle sets into one node before pairwise comparison.
    shingle_sets = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = _link_similar_sets(
        shingle_sets, texts, width, Fraction(similarity).limit_denominator(), index
    )
    representatives = (
        shingle_sets.join(roots.toDF("row", "root"), "row", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("digest", F.coalesce("root", "row").alias("keeper"))
    )
    return lookup_join(signatures, representatives, ["digest"], "row", "left").select(
        "row", "n_shingles", F.coalesce("keeper", "row").alias("keeper")
    )


def _link_similar_sets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    index: SignatureIndex,
) -> DataFrame:
    """Map each non-root set's ``row`` key to the smallest key in its connected component."""

    def prune(large_groups: DataFrame, node_col: str) -> DataFrame:
        selected = shingle_sets.join(
            large_groups.select(F.col("node").alias(node_col)).distinct(), node_col
        )
        stats = _add_unique_shingle_counts(
            materialize(selected.select("node", "row", "n_shingles")), texts, width
        )
        stats = stats.select(node_col, "n_shingles", "private").toDF(
            "node", "size", "private"
        )
        return prune_large_groups(large_groups.join(stats, "node"), threshold)

    clusters = cluster_signatures(shingle_sets, index, partial(prune, node_col="node"))
    clusters = clusters.union(clusters.select("root", "root").distinct())
    candidates = materialize(
        clusters.join(shingle_sets, "node").select("root", "row", "n_shingles")
    )
    # Split each signature cluster into connected components using exact Jaccard similarity.
    weight = F.col("n_shingles") + _SHINGLES_PER_ROW
    return connect_within_groups(
        candidates.select("root", "row", weight).toDF("group", "node", "weight"),
        materialize(
            _lookup_texts(candidates, texts).select(F.col("row").alias("node"), "text")
        ),
        partial(_make_jaccard_predicate, width=width, similarity=threshold),
        index.block_shingles,
        thin=partial(prune, node_col="row"),
    )


def _lookup_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` to a materialized DataFrame on ``row``, without shuffling the other texts."""
    candidates, _ = split_by_keys(texts, selected, "row")
    return candidates.dropDuplicates(["row"]).join(selected, "row")


def _add_unique_shingle_counts(
    selected: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Add ``private``, the number of each set's shingles that occur in no other selected set."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = (
            _shingle_hashes(_split_words(text.as_py()), width).view(np.int64)
            for text in texts
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    shingles = _lookup_texts(selected, texts).select(
        "node", hash_shingles("text").alias("elements")
    )
    counts = count_exclusive_elements(
        shingles.select("node", F.explode_outer("elements").alias("element"))
    )
    return selected.join(counts, "node", "left").fillna({"private": 0})


def _compute_signatures(
    texts: DataFrame, width: int, index: SignatureIndex
) -> DataFrame:
    """Compute the shingle set's size, 128-bit digest and MinHash signature for each ``row``."""
    rng = np.random.default_rng(index.seed)
    multipliers = rng.integers(2**32, size=(index.symbols, 1), dtype=np.uint32) | 1

    def fingerprint_text(text: bytes) -> tuple[int, bytes, bytes]:
        hashes = _shingle_hashes(_split_words(text), width)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            _minhash_signature(hashes, multipliers),
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(fingerprint_text(text.as_py()) for text in batch["text"]))
            yield pa.record_batch(
                [batch["row"], *map(pa.array, columns)],
                ["row", "n_shingles", "digest", "signature"],
            )

    return texts.mapInArrow(
        fingerprint_batches,
        "row STRING, n_shingles BIGINT, digest BINARY, signature BINARY",
    )


def _split_words(text: bytes) -> list[bytes]:
    # bytes.lower() and bytes.split() are ASCII-only, as the tokenization rules require.
    return text.lower().split()


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a word sequence's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for shift in range(1, min(width, len(words))):
        hashes = _splitmix64(hashes[:-1]) + word_hashes[shift:]
    hashes = np.sort(_splitmix64(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _minhash_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return one MinHash byte per permutation, where each odd multiplier defines a permutation."""
    values = hashes.astype(np.uint32)
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = multipliers * values[start : start + _SHINGLES_PER_BATCH]
        minima = np.minimum(minima, permuted.min(axis=1))
    return _splitmix64(minima.astype(np.uint64)).astype(np.uint8).tobytes()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection whose output bits depend on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _index_entries(signatures: DataFrame, index: SignatureIndex) -> DataFrame:
    """Generate a bucket ``key`` for each node, chunk and combination of masked symbols."""
    positions = range(index.chunk_symbols)
    masks = [
        sum(
            0xFF << 8 * position
            for position in positions
            if position not in masked_positions
        )
        for masked_positions in combinations(positions, index.chunk_errors)
    ]
    chunk_no = F.col("chunk_no")
    chunk = F.substring(
        "signature", chunk_no * index.chunk_symbols + 1, index.chunk_symbols
    )
    table_no = (chunk_no * len(masks) + F.col("mask_no")).cast("bigint")
    key = F.shiftleft(table_no, 8 * _MAX_CHUNK_SYMBOLS) + F.col("chunk").bitwiseAND(
        F.col("mask")
    )
    return (
        signatures.withColumn(
            "chunk_no", F.explode(F.sequence(F.lit(0), F.lit(index.chunks - 1)))
        )
        .select(
            "node", chunk_no, F.conv(F.hex(chunk), 16, 10).cast("bigint").alias("chunk")
        )
        .select("*", F.posexplode(long_array(masks)).alias("mask_no", "mask"))
        .select(key.alias("key"), "node")
    )


def _filter_singleton_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop buckets known to have a single member from index entries sorted by key.

    A bucket fully contained in a batch is identified by a hash of its members, so buckets with the
    same members can be deduplicated. The first and last buckets may continue in other batches, so
    they are always emitted under their original keys.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        nodes = batch["node"].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(starts, append=len(keys))
        bucket_ids = np.add.reduceat(_splitmix64(~nodes.view(np.uint64)), starts).view(
            np.int64
        )
        keep_mask = sizes > 1
        bucket_ids[[0, -1]], keep_mask[[0, -1]] = keys[[0, -1]], True
        groups = np.repeat(bucket_ids[keep_mask], sizes[keep_mask])
        yield pa.record_batch(
            {"group": groups, "node": nodes[np.repeat(keep_mask, sizes)]}
        )


def _make_hamming_predicate(rows: pa.Table, index: SignatureIndex) -> PairPredicate:
    symbols = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
    symbols = symbols.reshape(-1, index.symbols)
    return (
        lambda left, right: (symbols[left] != symbols[right]).sum(axis=1)
        <= index.radius
    )


def _make_jaccard_predicate(
    rows: pa.Table, width: int, similarity: Fraction
) -> PairPredicate:
    """Build an exact Jaccard predicate from bitsets of the shingles shared within each tile."""
    _, starts = np.unique(rows["tile"].to_numpy(), return_index=True)
    tiles = list(pairwise([*starts, len(rows)]))
    sizes, tile_bitsets = zip(
        *(
            _shared_shingle_bitsets(rows["text"][start:end], width)
            for start, end in tiles
        )
    )
    sizes = np.concatenate(sizes)
    bits = np.zeros(
        (len(rows), max(tile_bits.shape[1] for tile_bits in tile_bitsets)), np.uint64
    )
    for (start, end), tile_bits in zip(tiles, tile_bitsets):
        bits[start:end, : tile_bits.shape[1]] = tile_bits

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_size = np.bitwise_count(bits[left] & bits[right]).sum(
            axis=1, dtype=np.int64
        )
        union_size = sizes[left] + sizes[right] - intersection_size
        return (
            similarity.denominator * intersection_size
            >= similarity.numerator * union_size
        )

    return is_similar


def _shared_shingle_bitsets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts."""
    vocab, id_sets = {}, []
    for text in texts:
        words = _split_words(text.as_py())
        shingles = zip(*(words[shift:] for shift in range(min(width, len(words)))))
        id_sets.append(
            np.fromiter(
                {vocab.setdefault(shingle, len(vocab)) for shingle in shingles}, int
            )
        )
    sizes = np.array(list(map(len, id_sets)))
    shingle_ids = np.concatenate(id_sets)
    is_shared = np.bincount(shingle_ids) > 1
    row_indices = np.repeat(np.arange(len(id_sets)), sizes)[is_shared[shingle_ids]]
    bit_positions = np.cumsum(is_shared, dtype=np.uint64)[
        shingle_ids[is_shared[shingle_ids]]
    ]
    bits = np.zeros((len(id_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits, (row_indices, bit_positions // 64), np.uint64(1) << bit_positions % 64
    )
    return sizes, bits


def _row_key() -> Column:
    """Build a string key from the id and text hash that sorts by id, with nulls last."""
    shifted_id = (F.col("doc_id").cast("decimal(20,0)") - _MIN_ID).cast("string")
    padded_id = F.coalesce(F.lpad(shifted_id, _ID_DIGITS, "0"), F.lit("none"))
    return F.concat(padded_id, F.hex(F.xxhash64("text")))


def _doc_id_from_key(key_col: str) -> Column:
    shifted_id = F.substring(key_col, 1, _ID_DIGITS).try_cast("decimal(20,0)")
    return (shifted_id + _MIN_ID).cast("bigint")
