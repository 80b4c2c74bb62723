"""Skew-tolerant window functions for groups of any size.

A window sends each group to one task, which becomes a straggler when one file, video or channel
holds a large share of all rows. In that case ``scan_groups`` splits the sorted rows into roughly
equal slices, runs the window within each slice, and corrects the result using per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtally.functions.values import or_zero
from viewtally.operators.skew import has_hot_key, is_small, lookup_join
from viewtally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_MIN_POSITION = -(1 << 63)


class Scan(NamedTuple):
    """A window function decomposed so that it can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result, treating the window partition as the whole group."""

    summary: Column
    """The per-slice aggregate used to correct the group's other slices."""

    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's correction from its group's ordered slice summaries."""

    merge: Callable[[Column, Column], Column]
    """Combines ``within`` and ``across`` (null for an unsplit group) into the final result."""


def running_sum(value: Column) -> Scan:
    """Compute the group's cumulative sum of a non-null value, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_frame(window, Window.currentRow)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda within, across: within + or_zero(across),
    )


def running_count() -> Scan:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Scan:
    """Compute the group's cumulative maximum, including the current row and ignoring nulls."""
    return Scan(
        lambda window: F.max(value).over(_cumulative_frame(window, Window.currentRow)),
        F.max(value),
        lambda summary, window: F.max(summary).over(_cumulative_frame(window, -1)),
        F.greatest,
    )


def running_min(value: Column) -> Scan:
    """Compute the group's cumulative minimum, including the current row and ignoring nulls."""
    return Scan(
        lambda window: F.min(value).over(_cumulative_frame(window, Window.currentRow)),
        F.min(value),
        lambda summary, window: F.min(summary).over(_cumulative_frame(window, -1)),
        F.least,
    )


def group_sum(value: Column) -> Scan:
    """Sum a value over the row's whole group."""
    return Scan(
        lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda within, across: F.coalesce(across, within),
    )


def group_size() -> Scan:
    """Count the rows in the row's group."""
    return group_sum(F.lit(1))


def lag(value: Column) -> Scan:
    """Get a non-null column's value from the previous row; null for the group's first row."""
    return Scan(
        F.lag(value).over,
        F.max_by(value, _POSITION_COLUMN),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def lead(value: Column) -> Scan:
    """Get a non-null column's value from the next row; null for the group's last row."""
    return Scan(
        F.lead(value).over,
        F.min_by(value, _POSITION_COLUMN),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_width: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order_by``.

    Keys must not be null, and ``order_by`` must be unique within a group. Without keys, all rows
    form one group. Unless the input is small, it is eagerly materialised and checked for skew;
    if there is no hot key, a regular window is used.

    If ``order_by`` is a single row-number column, pass ``slice_width``: each slice then covers that
    many consecutive numbers, which avoids sampling, a shuffle and a second materialisation.
    """
    if keys and not is_small(df):
        df = materialize(df)
        needs_slices = has_hot_key(df, keys)
    else:
        needs_slices = not keys
    if needs_slices:
        return _scan_in_slices(df, keys, order_by, slice_width, scans)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_width: int | None,
    scans: dict[str, Scan],
) -> DataFrame:
    if slice_width:
        (row_number,) = order_by
        position = F.coalesce(row_number, F.lit(_MIN_POSITION))
        sliced = df.withColumns(
            {_SLICE_COLUMN: F.floor(position / slice_width), _POSITION_COLUMN: position}
        )
    else:
        # Range bounds are sampled, so materialise to give both consumers the same slices.
        sliced = materialize(
            df.repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumns(
                {
                    _SLICE_COLUMN: F.spark_partition_id(),
                    _POSITION_COLUMN: F.monotonically_increasing_id(),
                }
            )
        )
    summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(scan.summary.alias(name) for name, scan in scans.items())
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    is_split = (
        F.count("*").over(_cumulative_frame(group_window, Window.unboundedFollowing))
        > 1
    )
    corrections = summaries.select(
        *keys,
        _SLICE_COLUMN,
        is_split.alias("_is_cut"),
        *(
            scan.across(F.col(name), group_window).alias(f"_across_{name}")
            for name, scan in scans.items()
        ),
    ).filter("_is_cut")
    if slice_width:
        # The number of fixed-width slices grows with the input, so check size before broadcasting.
        joined = lookup_join(
            sliced, corrections, [*keys, _SLICE_COLUMN], _POSITION_COLUMN, "left"
        )
    else:
        # Only a slice's first and last group can be split: at most two rows per shuffle partition.
        joined = sliced.join(F.broadcast(corrections), [*keys, _SLICE_COLUMN], "left")
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(_POSITION_COLUMN)
    return joined.select(
        *df.columns,
        *(
            scan.merge(scan.within(slice_window), F.col(f"_across_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
