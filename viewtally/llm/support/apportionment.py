"""Apportion a total across the rows of a DataFrame, as fractional shares or whole seats.

The rows stay in Spark, so their number is unbounded; only a few aggregates per total are collected
to the driver. The input is scanned several times and should be materialized.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.support.expressions import long_array
from viewtally.operators.scans import running_sum, scan_groups

# Sum fractions as decimals so that the result does not depend on row order.
EXACT_FRACTION_TYPE = "decimal(38,12)"

_QUOTIENTS_PER_BATCH = 4096


def capped_share(df: DataFrame, weight: Column, cap: Column, total: int) -> Column:
    """Return each row's weighted share of ``total``, redistributing any excess over its cap.

    Rows with a null or non-positive weight get 0.
    """
    weight, cap = _effective_weight_and_cap(weight, cap)
    (level,) = _water_filling_levels(df, weight, cap, [total])
    if level == math.inf:
        return cap.cast("double")
    return F.least(cap, weight * float(level.numerator) / float(level.denominator))


def sainte_lague(parties: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Return a ``seats`` array per ``place``, with the party's allocation for each house size.

    ``parties`` has a unique ``place``, ``votes`` and a ``cap`` on seats. Seats go to the highest
    Sainte-Laguë quotients ``votes / (2k + 1)``, with ties broken by ascending ``place``.

    Rounding changes a party's seats by at most 0.5, so two bounding divisors determine all but
    about two seats per party. Only quotients between them are ranked, even for billions of seats.
    """
    votes, cap = _effective_weight_and_cap(F.col("votes"), F.col("cap"))
    margin = parties.count()
    totals = [size + sign * margin for size in house_sizes for sign in (-1, 1)]
    levels = F.lit(
        [float(level) for level in _water_filling_levels(parties, votes, cap, totals)]
    )

    def count_seats(bound_index: int) -> Column:
        return F.floor(
            F.least(votes * levels[2 * F.col("house") + bound_index] + 0.5, cap)
        )

    batch_start, seat = F.col("first"), F.col("seat")
    candidates = (
        parties.select(
            "*", F.posexplode(long_array(house_sizes)).alias("house", "house_size")
        )
        .withColumns({"sure": count_seats(0), "most": count_seats(1)})
        # Explode in batches: a dominant party has as many candidate seats as all others combined.
        .withColumn(
            "first", F.explode(F.sequence("sure", "most", F.lit(_QUOTIENTS_PER_BATCH)))
        )
        .repartition("place", "house", "first")
        .withColumn("last", F.least(batch_start + (_QUOTIENTS_PER_BATCH - 1), "most"))
        .withColumn("seat", F.explode(F.sequence(batch_start, "last")))
    )
    # A party's first row represents all of its guaranteed seats.
    is_guaranteed = seat == F.col("sure")
    candidates = candidates.withColumn(
        "quotient", F.when(is_guaranteed, math.inf).otherwise(votes / (2 * seat - 1))
    )
    cumulative_seats = running_sum(F.when(is_guaranteed, seat).otherwise(1))
    return (
        scan_groups(
            candidates,
            ["house"],
            [F.desc("quotient"), "place", "seat"],
            given=cumulative_seats,
        )
        .filter(F.col("given") <= F.col("house_size"))
        .groupBy("place", "house")
        .agg(F.max(seat).alias("seat"))
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("house", seat)))["seat"].alias("seats")
        )
    )


def _effective_weight_and_cap(weight: Column, cap: Column) -> tuple[Column, Column]:
    """Return the weight and cap, both set to 0 unless the weight is positive."""
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    return weight, F.when(weight.cast(EXACT_FRACTION_TYPE) > 0, cap).otherwise(0)


def _water_filling_levels(
    df: DataFrame, weight: Column, cap: Column, totals: Sequence[int]
) -> list[Fraction | float]:
    """For each total, find the level at which ``min(cap, level * weight)`` sums to it.

    Each pass distributes the remainder among the rows below their cap, until no more rows reach
    it. The level is infinite if every row is capped.
    """
    is_capped = cap <= F.col("level") * weight
    aggregates = (
        F.sum(F.when(is_capped, cap).otherwise(0)),
        F.sum(F.when(~is_capped, weight.cast(EXACT_FRACTION_TYPE))),
        F.min(F.when(~is_capped, cap / weight)),
    )
    levels = [Fraction(0)] * len(totals)
    needs_pass = True
    while needs_pass:
        level_cols = F.posexplode(F.lit(list(map(float, levels)))).alias(
            "total_no", "level"
        )
        stats = (
            df.select("*", level_cols).groupBy("total_no").agg(*aggregates).collect()
        )
        needs_pass = False
        for i, capped_total, uncapped_weight, next_cap_level in stats:
            level = (
                (totals[i] - capped_total) / Fraction(uncapped_weight)
                if uncapped_weight
                else math.inf
            )
            if level > levels[i]:
                levels[i] = level
                needs_pass |= next_cap_level is not None and level > next_cap_level
    return levels
