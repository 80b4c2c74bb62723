"""Size-balanced sharding that never splits a group, using a minimax contiguous partition.

Groups are sorted by hash and assigned contiguous offset ranges. A binary search finds the smallest
shard capacity at which greedy packing fits all groups. Where that capacity leaves slack, cuts are
placed to balance the shards; otherwise the last shard would get only the remainder.

The full table of ranges stays in Spark. The search only needs the groups that its cuts fall in, so
it assumes that any offset outside the known groups is a valid cut, collects the groups around the
chosen cuts, and repeats. This relaxation can only lower the capacity, so once all cuts lie on real
group boundaries, the capacity is optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.llm.support.expressions import count_up_to, long_array, or_empty
from viewtally.llm.support.offsets import with_offsets
from viewtally.sources.scratch import materialize, scratch_scope

_ID_BYTES = 8


class GroupRange(NamedTuple):
    """A group's offset range (end exclusive) and hash key."""

    start: int
    end: int
    key: int


class _Line:
    """A partial view of the group layout, where any offset not inside a known group can be cut."""

    def __init__(self, groups: Iterable[GroupRange], total: int):
        self.groups, self.total = sorted(groups), total
        self._starts = [group.start for group in self.groups]

    def borders_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid cuts at or before, and at or after, ``offset``."""
        group = self.groups[bisect_right(self._starts, offset) - 1]
        return group[:2] if group.start < offset < group.end else (offset, offset)

    def reach(self, start: int, capacity: int) -> int:
        """Return the maximum end offset of a shard, which always holds at least one group."""
        before, after = self.borders_around(min(start + capacity, self.total))
        return before if before > start else after

    def greedy_ends(self, capacity: int, shards: int) -> list[int]:
        """Return 0 followed by the end offset of each shard under greedy packing."""
        return list(accumulate([capacity] * shards, self.reach, initial=0))

    def backwards(self) -> "_Line":
        """Return the reversed layout, with offsets measured from the end."""
        total = self.total
        return _Line(
            (GroupRange(total - g.end, total - g.start, g.key) for g in self.groups),
            total,
        )


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.octet_length(or_empty("text")).cast("bigint") + _ID_BYTES


def text_group_key() -> Column:
    """Return a hash key shared by identical texts, treating null as the empty string."""
    return F.xxhash64(or_empty("text"))


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    group: Column | None = None,
    size: Column | None = None,
    groups_per_cut: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the gapless zero-based row number in that shard.

    Rows with the same ``group`` (default: identical text) share a shard. The largest shard by
    ``size`` (default: ``stored_size``) is minimal over all contiguous partitions. Null is a regular
    group, and a size that is null or below 1 counts as 1. Duplicate rows get distinct slots.
    Slots are ordered by a hash of id and group, which spreads duplicates within their shard and
    lets even the largest group be numbered in parallel. Shards are empty only if there are
    fewer groups than shards.

    A text or group that exceeds the shard capacity gets its own shard. Existing ``shard`` or
    ``slot`` columns are replaced, and all others pass through. Empty input returns no rows.
    """
    group = text_group_key() if group is None else group
    size = stored_size() if size is None else size
    (key_col,) = unique_column_names(docs, "key")
    docs = docs.withColumn(key_col, F.xxhash64(group))
    group_sizes = (
        docs.groupBy(key_col).agg(F.sum(F.greatest(size, F.lit(1)))).toDF("key", "size")
    )
    boundaries = long_array(minimax_boundaries(group_sizes, shards, groups_per_cut))
    docs = docs.withColumn("shard", count_up_to(boundaries, F.col(key_col), shards))
    sort_hash = F.xxhash64("doc_id", key_col)
    return with_offsets(docs, "slot", F.col("shard"), sort_hash, F.lit(1)).drop(key_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by ``shard`` and sorted by ``slot``."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def minimax_boundaries(
    group_sizes: DataFrame, shards: int, groups_per_cut: int = 256
) -> list[int]:
    """Return the first ``key`` of each shard after the first, for groups with a positive ``size``.

    A group larger than the capacity gets its own shard. The largest shard could not be any
    smaller, and the other shards stay balanced. Each lookup collects at most
    ``groups_per_cut`` groups per cut, regardless of the total number of groups.
    """
    if shards < 1 or groups_per_cut < 1:
        raise ValueError("shards and groups_per_cut must be at least 1")
    with scratch_scope(group_sizes.sparkSession):
        ranges = with_offsets(
            materialize(group_sizes), "start", F.lit(0), F.col("key"), F.col("size")
        )
        ranges = materialize(ranges.withColumn("end", F.col("start") + F.col("size")))
        last_groups = _collect_first_groups(ranges, F.desc("start"), shards)
        if len(last_groups) < shards:
            return sorted(group.key for group in last_groups)[1:]
        total = last_groups[0].end
        search_radius = groups_per_cut * total // ranges.count()
        known_groups = {
            *last_groups,
            *_collect_first_groups(ranges, F.desc("size"), shards),
        }
        while True:
            cuts = _find_min_capacity_cuts(_Line(known_groups, total), shards)
            # Reserve at least one group for each remaining shard.
            cuts = [
                min(cut, reserved.start)
                for cut, reserved in zip(cuts, last_groups[-2::-1])
            ]
            key_by_start = {group.start: group.key for group in known_groups}
            unresolved_cuts = [cut for cut in cuts if cut not in key_by_start]
            if not unresolved_cuts:
                return [key_by_start[cut] for cut in cuts]
            nearby = ranges.withColumn(
                "distance", _distance_to_nearest_cut(unresolved_cuts)
            )
            nearby = nearby.filter(F.col("distance") <= search_radius)
            known_groups.update(
                _collect_first_groups(
                    nearby, F.asc("distance"), groups_per_cut * len(unresolved_cuts)
                )
            )


def _find_min_capacity_cuts(layout: _Line, shards: int) -> list[int]:
    """Return the end offset of each shard but the last, at the minimum feasible capacity."""

    def is_feasible(capacity: int) -> bool:
        return layout.greedy_ends(capacity, shards)[-1] == layout.total

    capacity = bisect_left(range(layout.total + 1), True, lo=1, key=is_feasible)
    suffix_capacities = layout.backwards().greedy_ends(capacity, shards)
    cuts, start = [], 0
    for remaining_shards in reversed(range(1, shards)):
        target = start + (layout.total - start) // (remaining_shards + 1)
        nearest = min(
            layout.borders_around(target), key=lambda boundary: abs(boundary - target)
        )
        earliest = max(
            layout.total - suffix_capacities[remaining_shards], layout.reach(start, 1)
        )
        start = min(max(nearest, earliest), layout.reach(start, capacity))
        cuts.append(start)
    return cuts


def _distance_to_nearest_cut(cuts: list[int]) -> Column:
    """Return a group's distance to the nearest cut; at most 0 if a cut falls in its range."""
    cut_offsets = long_array(cuts)
    next_index = count_up_to(cut_offsets, F.col("end") - 1, len(cuts))
    distance_to_previous = F.col("start") - F.get(cut_offsets, next_index - 1)
    distance_to_next = F.get(cut_offsets, next_index) - F.col("end") + 1
    return F.least(distance_to_previous, distance_to_next)


def _collect_first_groups(
    ranges: DataFrame, order_by: Column, limit: int
) -> list[GroupRange]:
    rows = (
        ranges.orderBy(order_by, "start")
        .limit(limit)
        .select(*GroupRange._fields)
        .collect()
    )
    return [GroupRange(*row) for row in rows]
