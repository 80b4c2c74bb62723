"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain_models import split_on_whitespace
from tests.support.tables import collect_sorted_rows
from viewtally.llm.mixing import (
    weights_by_name,
    mix_documents,
    plan_mix,
    select_blocks,
    source_sizes,
    word_count,
)
from viewtally.llm.queries import source_mix, plan_standard_mix
from viewtally.llm.support.apportionment import capped_share, sainte_lague

DOCS = [
    (n, random_text(n, 5 + n % 40), "en", "aabc"[n % 4] if n % 25 else None)
    for n in range(300)
]


def make_indexed_dataframe(spark, **columns):
    table = pa.table(columns)
    return spark.createDataFrame(
        table.append_column("place", pa.array(range(1, len(table) + 1)))
    )


def allocate_seats(spark, votes, caps, seat_totals):
    allocations_df = sainte_lague(
        make_indexed_dataframe(spark, votes=votes, cap=caps), seat_totals
    )
    return [
        list(allocation)
        for allocation in zip(
            *(seats for _, seats in collect_sorted_rows(allocations_df))
        )
    ]


@pytest.mark.parametrize("seed", range(8))
def test_allocates_seats_by_highest_quotient(spark, seed):
    rng = random.Random(seed)
    votes = [
        rng.choice((0, 1, 3, 3, 9, 15, rng.randint(1, 99))) for _ in range(2 + 4 * seed)
    ]
    caps = [rng.randint(0, 12) for _ in votes]
    seats = [0] * len(votes)
    expected = []
    for _ in range(sum(caps) + 3):
        expected.append(list(seats))
        if eligible := [n for n, cap in enumerate(caps) if votes[n] and seats[n] < cap]:
            seats[
                max(eligible, key=lambda n: Fraction(votes[n], 2 * seats[n] + 1))
            ] += 1
    assert allocate_seats(spark, votes, caps, range(len(expected))) == expected


def test_allocates_billions_of_seats_exactly(spark):
    allocations = allocate_seats(spark, [1.0, 2.0, 3.0], [10**12] * 3, [6 * 10**10 + 1])
    assert allocations == [[10**10, 2 * 10**10, 3 * 10**10 + 1]]


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    def compute_targets(caps, weights, total):
        df = make_indexed_dataframe(spark, cap=caps, weight=weights)
        share = capped_share(df, F.col("weight"), F.col("cap"), total)
        return [target for _, target in collect_sorted_rows(df.select("place", share))]

    assert compute_targets([300, 45, 6], [1, 2, 3], 120) == [69, 45, 6]
    assert compute_targets([10, 10, 10], [1, 0, 1], 100) == [10, 0, 10]
    assert compute_targets([10, 10, 10, 10], [0.1, None, -1, 0.3], 8) == pytest.approx(
        [2, 0, 0, 6]
    )


def test_each_shard_gets_integer_quotas_proportional_to_weights(spark):
    sizes = make_indexed_dataframe(spark, source=list("abc"), size=[4000] * 3)
    plan = plan_mix(
        sizes, weights_by_name({"a": 5, "b": 3, "c": 2}), shards=12, block_tokens=100
    )
    assert [set(row["quotas"]) for row in sorted(plan.sources.collect())] == [
        {5},
        {3},
        {2},
    ]


def test_apportions_one_dominant_source_and_many_tied_sources(spark):
    num_small_sources = 150_000
    names = list(map(str, range(num_small_sources + 1)))
    weights = [num_small_sources // 2] + [1] * num_small_sources
    sizes = make_indexed_dataframe(
        spark, source=names, size=[10**6] * len(names), weight=weights
    )
    plan = plan_mix(
        sizes, F.col("weight"), total_tokens=3 * num_small_sources // 2, shards=2
    )
    quota_groups = plan.sources.groupBy("quotas").agg(
        F.count("*"), F.min(F.col("source").cast("int"))
    )
    assert collect_sorted_rows(quota_groups) == [
        ([0, 1], num_small_sources // 2, num_small_sources // 2 + 1),
        ([1, 0], num_small_sources // 2, 1),
        ([num_small_sources // 4] * 2, 1, 0),
    ]


@pytest.mark.usefixtures("either_size")
def test_select_blocks_fills_source_quotas_and_upsamples_evenly(spark):
    docs = make_dataframe(spark, DOCS)
    sizes = source_sizes(docs, word_count())
    weight = weights_by_name({"a": 1, "b": 3, "c": 2, None: 4})
    plan = plan_mix(sizes, weight, shards=4, block_tokens=16)
    selected = select_blocks(docs, word_count(), plan).collect()
    assert collect_sorted_rows(sizes.select("place", "source")) == list(
        enumerate(["a", "b", "c", None], 1)
    )
    source_plans = {row.source: row for row in plan.sources.collect()}
    for source, source_plan in source_plans.items():
        rows = [row for row in selected if row["source"] == source]
        repeat_factors = [
            row["taken"] / len(split_on_whitespace(row["text"])) for row in rows
        ]
        selected_tokens = sum(row["taken"] for row in rows)
        assert selected_tokens == min(
            16 * sum(source_plan.quotas), 3 * source_plan.size
        )
        assert abs(selected_tokens - source_plan.target) <= 16
        assert max(repeat_factors) <= min(min(repeat_factors) + 1, 3)
        assert sum(not factor.is_integer() for factor in repeat_factors) <= 2
        assert max(len(row["pieces"]) for row in rows) <= 3
        tokens_by_shard = Counter()
        for piece in (piece for row in rows for piece in row["pieces"]):
            tokens_by_shard[piece["shard"]] += piece["tokens"]
        assert all(
            abs(tokens_by_shard[n] - 16 * quota) < 45 + 16
            for n, quota in enumerate(source_plan.quotas)
        )
    assert source_plans[None].target == 3 * source_plans[None].size


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    def collect_selection(docs, seed):
        weight = weights_by_name({"a": 1, "b": 3})
        plan = plan_mix(source_sizes(docs, word_count()), weight, seed=seed)
        return collect_sorted_rows(
            select_blocks(docs, word_count(), plan).select("doc_id", "taken")
        )

    baseline = collect_selection(make_dataframe(spark, DOCS), 0)
    configure({"spark.sql.shuffle.partitions": "13"})
    assert (
        collect_selection(make_dataframe(spark, DOCS[::-1]).repartition(3), 0)
        == baseline
    )
    assert collect_selection(make_dataframe(spark, DOCS), 1) != baseline


def test_mixed_texts_match_selected_word_counts(spark):
    docs = make_dataframe(spark, [(*doc, len(doc[1])) for doc in DOCS])
    plan = plan_standard_mix(docs, word_count())
    mixed_df = mix_documents(docs, plan)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row["text"] in DOCS[row["doc_id"]][1] and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["doc_id"]] += len(split_on_whitespace(row["text"]))
    selected_df = (
        select_blocks(docs, word_count(), plan)
        .filter("taken > 0")
        .select("doc_id", "taken")
    )
    assert mixed_df.dtypes == docs.dtypes
    assert word_counts == dict(selected_df.collect())
    assert_conflicting_columns_preserved(
        mix_documents(with_conflicting_columns(docs), plan)
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("total_tokens", [900, 12_000])
def test_mix_returns_same_rows_with_and_without_shard_column(spark, total_tokens):
    duplicates = [(7, "one text again and again", "en", "copies")] * 200
    edge_cases = [
        (None, random_text(1, 5000), None, "long"),
        (8, None, "en", "a"),
        (9, " ", "en", "blank"),
    ]
    docs = make_dataframe(spark, DOCS + duplicates + edge_cases)
    sizes = source_sizes(docs, word_count())
    plan = plan_mix(
        sizes, F.lit(1), total_tokens, shards=2, block_tokens=7, seed=total_tokens
    )
    sharded_rows = mix_documents(docs, plan, "shard").collect()
    assert {row["shard"] for row in sharded_rows} == {0, 1}
    assert Counter(mix_documents(docs, plan).collect()) == Counter(
        row[:-1] for row in sharded_rows
    )


def test_mix_without_shard_column_does_not_shuffle_whole_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus(documents=DOCS)}/documents.parquet")
    mixed_df = mix_documents(docs, plan_standard_mix(docs, word_count()))
    union_plan = mixed_df._jdf.queryExecution().executedPlan().initialPlan()
    whole_documents_plan = union_plan.children().head().toString()
    assert "FileScan parquet [doc_id" in whole_documents_plan
    assert "partitioning" not in whole_documents_plan


def test_source_mix_handles_edge_case_rows(spark, corpus):
    docs = [
        (1, "w " * 90_000, None, "B"),
        (2, "x\ty\x0bz z", None, "a"),
        (2, "x\ty\x0bz z", None, "a"),
        (3, None, None, "a"),
        (4, " \n", None, "é"),
        (None, "one two", None, None),
    ]
    assert collect_sorted_rows(
        source_mix(spark, corpus(documents=docs)).drop("source")
    ) == [
        (1, 90_000, 90_000, 89_984.0, 89_984),
        (2, 3, 6, 18.0, 9),
        (2, 3, 6, 18.0, 9),
        (3, 0, 6, 18.0, 0),
        (4, 0, 0, 0.0, 0),
        (None, 2, 2, 6.0, 6),
    ]
