"""Find connected components of similar group members without enumerating all pairs.

Members are compared in tiles of bounded size, and each tile returns only a spanning forest of
its matches. Members that are already known to be connected are never compared.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.operators.components import find_connected_components
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize

# When groups overlap, one in this many is processed first as a probe.
_GROUPS_PER_PROBE = 12
# Up to this many blocks, comparing all block pairs is cheaper than pruning.
_MAX_BLOCKS_WITHOUT_PRUNING = 6

# Takes two arrays of row indices and returns a mask of the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds that predicate for rows that are sorted by ``tile`` and include their payloads.
PairPredicateFactory = Callable[[pa.Table], PairPredicate]

# Prunes the members of large groups, given with their ``blocks``, while preserving all edges.
PruneFn = Callable[[DataFrame], DataFrame]


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: PairPredicateFactory,
    capacity: int,
    overlapping: bool = False,
    thin: PruneFn | None = None,
) -> DataFrame:
    """Return the connected components of the graph linking similar members of the same group.

    ``members`` is a materialized table of ``group``, ``node`` and ``weight``. ``payloads`` has one
    row per ``node`` with the columns that ``predicate_factory`` needs to test similarity. The
    result is the output of ``find_connected_components``.

    A group of at most ``capacity`` weight is a single tile. A larger one is hashed into blocks
    twice with different salts, which connects a cluster of similar members in linear time. Only
    members outside the group's main component are then compared with every block, so that no edge
    is missed.

    With ``overlapping`` groups, the same nodes co-occur in many groups, each of which would emit
    the same edges. A few probe groups then run first, and the rest reuse their connections.
    If any group is very large, all groups over ``capacity`` are first pruned with ``thin``.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / capacity)

    def assign_block(num_blocks_col: str, salt: int = 0) -> Column:
        return F.pmod(F.xxhash64("group", "node", F.lit(salt)), F.col(num_blocks_col))

    def find_edges(
        df: DataFrame, tile_keys: list[Column], label: Column, side: Column
    ) -> DataFrame:
        tile_id = F.xxhash64("group", *tile_keys).alias("tile")
        tile_members = df.select(
            "node", "weight", tile_id, label.alias("label"), side.alias("side")
        )
        return _find_tile_edges(
            tile_members.join(payloads, "node"), predicate_factory, capacity
        )

    node = F.col("node")
    node_hash = F.xxhash64("node")

    def find_initial_edges(df: DataFrame, tile_keys: list[Column]) -> DataFrame:
        if not overlapping:
            return find_edges(df, tile_keys, node, node_hash)
        is_probe = F.pmod(F.xxhash64("group"), F.lit(_GROUPS_PER_PROBE)) == 0
        probe_edges = materialize(
            find_edges(df.filter(is_probe), tile_keys, node, node_hash).distinct()
        )
        min_labels = probe_edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("lowest")
        )
        remaining = df.filter(~is_probe).join(min_labels, "node", "left")
        return probe_edges.union(
            find_edges(remaining, tile_keys, F.coalesce("lowest", node), node_hash)
        )

    large_groups = members.groupBy("group").agg(
        count_blocks(F.sum("weight")).alias("blocks")
    )
    large_groups = materialize(large_groups.filter(F.col("blocks") > 1))
    max_blocks = large_groups.agg(F.max("blocks")).first()[0]
    if max_blocks is None:
        return find_connected_components(find_initial_edges(members, []))

    members = lookup_join(members, large_groups, ["group"], "node", "left")
    is_large = F.col("blocks").isNotNull()
    if thin and max_blocks > _MAX_BLOCKS_WITHOUT_PRUNING:
        small_members = members.filter(~is_large).drop("blocks")
        members = materialize(
            small_members.unionByName(thin(materialize(members.filter(is_large))))
        )
        return connect_within_groups(
            members, payloads, predicate_factory, capacity, overlapping
        )

    salted_blocks = F.array(assign_block("blocks"), -1 - assign_block("blocks", salt=1))
    block_members = members.withColumn(
        "block", F.explode_outer(F.when(is_large, salted_blocks))
    )
    roots = find_connected_components(
        find_initial_edges(block_members, [F.col("block")])
    )

    large_members = members.filter(is_large).join(roots, "node", "left")
    large_members = materialize(
        large_members.withColumn("root", F.coalesce("root", node))
    )
    components = large_members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = components.groupBy("group").agg(
        F.max_by("root", F.struct("weight", "root")).alias("main"),
        count_blocks(F.max("weight")).alias("main_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    large_members = lookup_join(
        large_members, layouts.filter(F.col("stray_blocks") > 0), ["group"], "node"
    )
    # Blocks of the main component have negative ids and are never compared with each other.
    in_main = F.col("root") == F.col("main")
    block = F.when(in_main, -1 - assign_block("main_blocks")).otherwise(
        assign_block("stray_blocks")
    )
    first_paired_block = F.when(in_main, 0).otherwise(-F.col("main_blocks"))
    paired_blocks = F.sequence(first_paired_block, F.col("stray_blocks") - 1)
    paired_block = F.col("partner")
    remaining_edges = find_edges(
        large_members.withColumn("partner", F.explode(paired_blocks)),
        [F.least(block, paired_block), F.greatest(block, paired_block)],
        F.col("root"),
        F.when(block == paired_block, node_hash).otherwise(block),
    )
    return find_connected_components(remaining_edges.union(roots))


def _find_tile_edges(
    tile_members: DataFrame, predicate_factory: PairPredicateFactory, capacity: int
) -> DataFrame:
    """Return edges between the labels of similar rows that share a tile and differ in ``side``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, capacity):
            high, low = _spanning_forest(table, predicate_factory(table))
            yield from pa.table(
                {"high": table["label"].take(high), "low": table["label"].take(low)}
            ).to_batches()

    label_type = tile_members.schema["label"].dataType.simpleString()
    # Sort rows deterministically so that a retried task produces the same forest.
    tiles = (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .drop("node")
    )
    return tiles.mapInArrow(process_partition, f"high {label_type}, low {label_type}")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of complete tiles, each of about ``capacity`` weight."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        _, starts = np.unique(table["tile"].to_numpy(), return_index=True)
        batch_ids = np.cumsum(table["weight"].to_numpy())[starts] // capacity
        boundaries = sorted(
            {*starts[np.unique(batch_ids, return_index=True)[1]], starts[-1]}
        )
        yield from (
            table.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        pending_batches = table.slice(boundaries[-1]).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _spanning_forest(
    table: pa.Table, is_similar: PairPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that link each label to the smallest label in its component.

    For increasing gaps, each row is compared with the row ``gap`` positions ahead, wrapping around
    within its tile. All tiles are processed at once, and matches are merged with union-find. Only
    pairs with a row outside the tile's main component are checked, so those rows drive the cost.
    """
    _, starts, sizes = np.unique(
        table["tile"].to_numpy(), return_index=True, return_counts=True
    )
    tile_start = np.repeat(starts, sizes)
    tile_size = np.repeat(sizes, sizes)
    _, row_by_label, labels = np.unique(
        table["label"].to_numpy(), return_index=True, return_inverse=True
    )
    sides, parents = table["side"].to_numpy(), np.arange(len(row_by_label))

    def shift_in_tile(indices: np.ndarray, offset: int) -> np.ndarray:
        return (
            tile_start[indices]
            + (indices - tile_start[indices] + offset) % tile_size[indices]
        )

    def find_root(label: int) -> int:
        while parents[label] != label:
            label = parents[label]
        return label

    for gap in range(1, sizes.max() // 2 + 1):
        if gap.bit_count() == 1:
            roots = parents[labels]
            size_keys = np.bincount(roots)[roots] * len(parents) + roots
            in_main = size_keys == np.repeat(
                np.maximum.reduceat(size_keys, starts), sizes
            )
            active_rows = np.flatnonzero(~in_main)
        active_rows = active_rows[tile_size[active_rows] >= 2 * gap]
        if not len(active_rows):
            break
        predecessors = shift_in_tile(active_rows, -gap)
        left = np.concatenate([active_rows, predecessors[in_main[predecessors]]])
        right = shift_in_tile(left, gap)
        is_candidate = (parents[labels[left]] != parents[labels[right]]) & (
            sides[left] != sides[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if (is_match := is_similar(left, right)).any():
            for pair in zip(
                labels[left[is_match]].tolist(), labels[right[is_match]].tolist()
            ):
                low, high = sorted(map(find_root, pair))
                parents[high] = low
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return row_by_label[non_roots], row_by_label[parents[non_roots]]
