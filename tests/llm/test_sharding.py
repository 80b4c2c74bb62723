"""Tests for minimax sharding, which minimises the size of the largest shard."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain_models import minimax_partition_sum
from tests.support.tables import part_files, collect_sorted_rows
from viewtally.llm.queries import balanced_shards
from viewtally.llm.sharding import assign_shards, minimax_boundaries, write_shards

DOCS = [(n, random_text(n if n % 3 else 0, 4 + n % 3 * (n % 50))) for n in range(300)]


def shard_sizes(spark, sizes, num_shards, **options):
    groups_df = spark.createDataFrame(list(enumerate(sizes)), "key BIGINT, size BIGINT")
    boundaries = [0, *minimax_boundaries(groups_df, num_shards, **options), len(sizes)]
    return [sum(sizes[start:end]) for start, end in pairwise(boundaries)]


@pytest.mark.parametrize(("seed", "groups_per_cut"), [(1, 1), (2, 2), (3, 256)])
def test_boundaries_minimize_largest_shard(spark, seed, groups_per_cut):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(3, 1.2)) + 1 for _ in range(250)]
    actual = shard_sizes(spark, sizes, 7, groups_per_cut=groups_per_cut)
    assert len(actual) == 7
    assert max(actual) == minimax_partition_sum(sizes, 7)


def test_oversized_group_keeps_other_shards_balanced(spark):
    assert shard_sizes(spark, [1] * 40 + [500] + [1] * 40, 5) == [20, 20, 500, 20, 20]


def test_spare_capacity_is_distributed_across_shards(spark):
    assert sorted(shard_sizes(spark, [1] * 61, 6)) == [10] * 5 + [11]


def test_avoids_empty_shards_with_ties_or_few_groups(spark):
    assert sorted(shard_sizes(spark, [5] * 5, 4)) == [5, 5, 5, 10]
    assert shard_sizes(spark, [5, 9], 4) == [5, 9]
    assert shard_sizes(spark, [5, 9], 1) == [14]


@pytest.mark.usefixtures("either_size")
def test_duplicates_share_a_shard_and_slots_are_contiguous(spark):
    docs = [
        *DOCS,
        DOCS[1],
        (None, "no id"),
        (None, "no id"),
        (900, None),
        (901, None),
        (902, ""),
    ]
    sharded_df = assign_shards(with_conflicting_columns(make_dataframe(spark, docs)), 6)
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        shards_by_text[row["text"]].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(slots_by_shard) == list(range(6)) and sum(
        map(len, slots_by_shard.values())
    ) == len(docs)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_conflicting_columns_preserved(sharded_df)


@pytest.mark.usefixtures("as_if_large")
def test_slot_assignment_spreads_skewed_group_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    sharded_df = assign_shards(
        make_dataframe(spark, [(n, "same") for n in range(2000)]), 4
    )
    partition_sizes = Counter(
        row[0]
        for row in sharded_df.selectExpr("spark_partition_id()", "slot").collect()
    )
    assert max(partition_sizes.values()) < 600


def test_written_shards_are_in_slot_order(spark, output_dir):
    write_shards(assign_shards(make_dataframe(spark, DOCS), 3), output_dir)
    for shard in range(3):
        files = part_files(f"{output_dir}/shard={shard}")
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_sizes_and_checksums_use_utf8_bytes(spark, corpus):
    texts = [None, "", "é😂", "long " * 400_000]
    result_df = balanced_shards(spark, corpus(documents=enumerate(texts))).drop(
        "shard", "slot"
    )
    payloads = enumerate((text or "").encode() for text in texts)
    expected = [
        (n, len(payload) + 8, zlib.crc32(payload), "bytes", None)
        for n, payload in payloads
    ]
    assert collect_sorted_rows(result_df) == expected
