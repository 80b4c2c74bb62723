"""Prune large groups of sets before pairwise comparison, without losing any match.

Pages built from one template, or edited copies of one text, form large groups in which most pairs
fall below the similarity threshold. Checking every pair would take quadratic time. However,
elements exclusive to one set (``private``) only add to the union, so with ``shared`` other elements

    similarity(a, b) <= min(shared) / (max(shared) + private(a) + private(b)),

which eliminates most members using counts alone.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.ranking import top_k_per_group
from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize

_HUBS = 4


def count_exclusive_elements(elements: DataFrame) -> DataFrame:
    """Count the ``element`` rows exclusive to each ``node``, omitting nodes that have none."""
    element_counts = elements.groupBy("element")
    element_counts = element_counts.agg(
        F.count("*").alias("nodes"), F.min("node").alias("node")
    )
    return (
        element_counts.filter(F.col("nodes") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def prune_large_groups(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the ``group``, ``node`` and ``weight`` of the members that may still have a match.

    ``members`` also has each group's ``blocks``, and each member's ``size`` and ``private`` count.
    Members also form small extra groups with the hubs, the few members with the fewest exclusive
    elements, so that copies similar only to their original need not search the whole group for it.
    """
    numerator, denominator = similarity.as_integer_ratio()
    size = F.col("size")
    private = F.col("private")
    shared = F.col("shared")
    members = materialize(members.withColumn("shared", size - private))
    # Among members with the same shared count, the smallest has the highest similarity bound.
    min_private = members.groupBy("group", "shared").agg(
        F.min(private).alias("private")
    )
    window = Window.partitionBy("group")
    bounds = min_private.select(
        "group",
        "shared",
        F.min(shared + private).over(window.orderBy(shared.desc())).alias("least_size"),
        F.max(denominator * shared - numerator * private)
        .over(window.orderBy(shared))
        .alias("most_offered"),
    )
    may_match_more_shared = denominator * shared >= numerator * (
        F.col("least_size") + private
    )
    may_match_fewer_shared = F.col("most_offered") >= numerator * size
    candidates = lookup_join(members, bounds, ["group", "shared"], "node")
    candidates = materialize(
        candidates.filter(may_match_more_shared | may_match_fewer_shared)
    )

    scored = candidates.withColumn("centrality", F.struct(-private, shared))
    hubs = top_k_per_group(scored, ["group"], "centrality", "node", _HUBS)
    num_buckets = 2 * F.col("blocks")
    bucketed = [
        candidates.withColumn("circle", F.pmod(F.xxhash64("node"), num_buckets)),
        hubs.withColumn("circle", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    ]
    bucket_members, bucket_hubs = (
        df.select(F.xxhash64("group", "circle"), "node", "weight") for df in bucketed
    )
    return (
        candidates.select("group", "node", "weight")
        .union(bucket_members)
        .union(bucket_hubs)
    )
