"""Tests for the shared operators, covering the code paths for small and large inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.tables import line, collect_sorted_rows
from viewtally.operators import scans
from viewtally.operators.components import group_linked_nodes
from viewtally.operators.ranking import sum_by_key, top_k, top_k_per_group
from viewtally.operators.skew import is_small, lookup_join
from viewtally.plans.exports.rejoin import assign_record_starts
from viewtally.session import broadcast_limit
from viewtally.sources.scratch import materialize
from viewtally.sources.tables import read_table


def make_skewed_dataframe(spark, num_rows=600):
    """Return a DataFrame of ``id`` and ``key`` where about two thirds of the rows have key 5."""
    key = F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 20)
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_matches_python_reference(spark, keys):
    id_col = F.col("id")
    result = scans.scan_groups(
        make_skewed_dataframe(spark),
        keys,
        [F.desc("id")],
        place=scans.running_count(),
        so_far=scans.running_sum(id_col),
        peak=scans.running_max(F.when(id_col % 150 == 7, -id_col)),
        size=scans.group_size(),
        before=scans.lag(id_col),
        after=scans.lead(id_col),
    )
    rows = collect_sorted_rows(make_skewed_dataframe(spark))
    expected = []
    for row_id, key in rows:
        group_ids = [
            other_id for other_id, other_key in rows if not keys or other_key == key
        ]
        frame_ids = [other_id for other_id in group_ids if other_id >= row_id]
        running_max = max(
            (-other_id for other_id in frame_ids if other_id % 150 == 7), default=None
        )
        lag_id = min(
            (other_id for other_id in group_ids if other_id > row_id), default=None
        )
        lead_id = max(
            (other_id for other_id in group_ids if other_id < row_id), default=None
        )
        expected.append(
            (
                row_id,
                key,
                len(frame_ids),
                sum(frame_ids),
                running_max,
                len(group_ids),
                lag_id,
                lead_id,
            )
        )
    assert collect_sorted_rows(result) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", ["1m", "-1"])
def test_large_file_is_partitioned_by_line_number_range(
    spark, configure, tables, monkeypatch, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    # Each tuple is an input row followed by its record's start line and broken-record flag.
    expected = [
        (1, -20_000, "no opener before it", -20_000, False),
        (1, 0, None, -20_000, True),
        (1, 9_999, line(), 9_999, True),
        *[(1, 10_000, "a repeated tail", 9_999, True)] * 2,
        (1, 70_000, "", 9_999, True),
        (1, 2**63 - 1, line(), 2**63 - 1, False),
        (2, 5, "alone", 5, False),
        (2, None, line(), None, True),
        (None, 1, line(), 1, True),
        (None, 2, "a tail", 1, True),
    ]
    lines_df = read_table(
        spark, tables(export_lines=[row[:3] for row in expected]), "export_lines"
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(scans, "is_small", lambda _: False)
    monkeypatch.setattr(scans, "materialize", materialize_spy)
    assert collect_sorted_rows(assign_record_starts(lines_df)) == [
        row[:2] + row[3:] for row in expected
    ]
    assert len(materialized_dfs) == 1


@pytest.mark.usefixtures("as_if_large")
def test_fixed_width_slices_spread_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    scan_specs = {"place": scans.running_count(), "before": scans.lag(F.col("id"))}
    skewed_df = make_skewed_dataframe(spark, 6000)
    sliced_df = scans.scan_groups(
        skewed_df, ["key"], ["id"], slice_width=100, **scan_specs
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        scans.scan_groups(skewed_df, ["key"], ["id"], **scan_specs)
    )
    assert largest_task_share(sliced_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_scan_and_join_spread_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = make_skewed_dataframe(spark, 6000)
    numbered_df = scans.scan_groups(
        skewed_df, ["key"], ["id"], place=scans.running_count()
    )
    joined_df = lookup_join(skewed_df, spark.range(20).toDF("key"), ["key"], "id")
    assert largest_task_share(numbered_df) < 0.3
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, how):
    skewed_df = make_skewed_dataframe(spark).withColumn(
        "key", F.nullif(F.col("key"), F.lit(3))
    )
    lookup_df = spark.range(4, 30).select(
        (F.col("id") / 2).cast("bigint").alias("key"), -F.col("id")
    )
    lookup_df = lookup_df.toDF("key", "tag")
    expected = collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(lookup_join(skewed_df, lookup_df, ["key"], "id", how))
        == expected
    )


@pytest.mark.parametrize(
    "wrap", ["{}", "array(named_struct('inner', {}))", "map(1, {})"]
)
def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, configure, wrap
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    filler_col = F.expr(wrap.format("repeat('x', 2000)")).alias("filler")
    lookup_df = materialize(
        spark.range(500, numPartitions=1).select(F.col("id").alias("key"), filler_col)
    )
    skewed_df = make_skewed_dataframe(spark, 20_000).withColumns(
        {"_salt": F.lit("mine"), "_salts": F.lit("mine")}
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", "left")
    summary_df = joined_df.groupBy("_salt", "_salts").agg(F.count("filler"))
    assert is_small(lookup_df)
    assert [tuple(row) for row in summary_df.collect()] == [("mine", "mine", 20_000)]
    final_plan = (
        summary_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "SortMergeJoin" in final_plan


def test_broadcast_threshold_parses_size_units(spark, configure):
    for setting, expected_bytes in {
        "-1": -1,
        "2048": 2048,
        "10MB": 10 << 20,
        "1g": 1 << 30,
    }.items():
        configure({"spark.sql.autoBroadcastJoinThreshold": setting})
        assert broadcast_limit(spark) == expected_bytes


def test_top_k_breaks_ties_by_code_point_without_exceeding_limit(spark):
    totals_df = spark.createDataFrame(
        [(key, 1) for key in ("😂", "！", "a", "Z")], ["key", "total"]
    )
    assert collect_sorted_rows(top_k(totals_df, "total", "key", 3)) == [
        (1, "Z", 1),
        (2, "a", 1),
        (3, "！", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_top_k_per_group_matches_with_and_without_limit_pushdown(spark, configure):
    pushdown_rows = collect_sorted_rows(
        top_k_per_group(make_skewed_dataframe(spark), ["key"], "id", "id", 12)
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "11"})
    assert (
        collect_sorted_rows(
            top_k_per_group(make_skewed_dataframe(spark), ["key"], "id", "id", 12)
        )
        == pushdown_rows
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_by_key_raises_only_when_final_total_overflows(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame(
        [("k", n) for n in (2**63 - 1, 1, -2)], ["key", "n"]
    ).coalesce(1)
    assert collect_sorted_rows(sum_by_key(df, ["key"], "n", "total")) == [
        ("k", 2**63 - 2)
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        sum_by_key(df.filter("n > 0"), ["key"], "n", "total").collect()


def test_finds_connected_components_in_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 900)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    random_nodes = nodes[600:]
    links = [
        *zip(chain_nodes, chain_nodes[1:]),
        star_nodes,
        *(rng.choices(random_nodes, k=2) for _ in range(170)),
    ]
    components = {node: {node} for node in nodes}
    for linked_nodes in links:
        merged = set().union(*(components[node] for node in linked_nodes))
        components.update(dict.fromkeys(merged, merged))
    memberships = [
        (link_id, node)
        for link_id, linked_nodes in enumerate(links)
        for node in linked_nodes
    ]
    result = group_linked_nodes(
        spark.createDataFrame(memberships, ["link", "node"]), "link", "node"
    )
    roots = {node: min(component) for node, component in components.items()}
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
