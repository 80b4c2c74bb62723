"""Tests for near-duplicate grouping and deduplication."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_dataframe,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.plain_models import expected_near_duplicate_rows, connected_components
from tests.support.tables import collect_sorted_rows
from viewtally.llm.near_duplicates import (
    SignatureIndex,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_signatures,
)
from viewtally.llm.queries import near_duplicate_groups
from viewtally.llm.support.crowds import count_exclusive_elements, prune_large_groups
from viewtally.llm.support.tiles import connect_within_groups


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_clusters_exactly_the_pairs_within_hamming_radius(spark, chunk_errors):
    index = SignatureIndex(chunks=4, chunk_symbols=5, chunk_errors=chunk_errors)
    rng, signatures = random.Random(chunk_errors), []
    for n in range(120):
        original = rng.randbytes(index.symbols)
        # Spread errors round-robin across chunks so that only one chunk can match the pair.
        chunk_positions = [
            rng.sample(range(start, start + 5), 5)
            for start in rng.sample(range(0, 20, 5), 4)
        ]
        error_positions = [
            pos for positions in zip(*chunk_positions) for pos in positions
        ][: index.radius + n % 2]
        signatures += [
            original,
            bytes(b ^ (pos in error_positions) for pos, b in enumerate(original)),
        ]
    table = pa.table({"node": range(len(signatures)), "signature": signatures})
    clusters = cluster_signatures(spark.createDataFrame(table), index)
    assert collect_sorted_rows(clusters) == [
        (node + 1, node) for node in range(0, 240, 4)
    ]


def test_large_group_in_small_blocks_matches_brute_force_components(spark, as_if_large):
    base = random_text("base", 120)
    chain = [random_text("chain", 120)]
    for n in range(25):
        chain.append(replace_random_words(chain[-1], f"chain {n}", 5))
    texts = (
        [replace_random_words(base, n, 2 + n % 6) for n in range(120)]
        + chain
        + [random_text("copy", 30)] * 60
    )
    texts += [f"{base[:400]} {random_text(n, 25)}" for n in range(30)]
    random.Random(1).shuffle(texts)
    docs = list(enumerate(texts))
    index = SignatureIndex(block_signatures=16, block_shingles=3000)
    expected = expected_near_duplicate_rows(docs, 2)
    assert (
        collect_sorted_rows(
            group_near_duplicates(make_dataframe(spark, docs), 2, index=index)
        )
        == expected
    )
    assert 40 < sum(is_kept for *_, is_kept in expected) < 140


def test_comparison_count_is_linear_for_large_group_of_similar_members(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(rows):
        def is_similar(left_indices, right_indices):
            comparison_count.add(len(left_indices))
            return left_indices >= 0

        return is_similar

    members = spark.range(5000).selectExpr("0 AS group", "id AS node", "1 AS weight")
    roots = connect_within_groups(members, members.select("node"), make_comparator, 100)
    assert collect_sorted_rows(roots) == [(node, 0) for node in range(1, 5000)]
    assert comparison_count.value < 3 * 5000


def test_finds_all_edges_in_large_sparse_group(spark):
    def make_comparator(rows):
        tags = rows["tag"].to_numpy()
        return (
            lambda left_indices, right_indices: abs(
                tags[left_indices] - tags[right_indices]
            )
            <= 1
        )

    tags = random.Random(2).sample(range(900), 300)
    payloads = spark.createDataFrame(pa.table({"node": range(300), "tag": tags}))
    members = payloads.selectExpr("0 AS group", "node", "1 AS weight")
    edges = [
        (a, b) for a, b in combinations(range(300), 2) if abs(tags[a] - tags[b]) <= 1
    ]
    roots = connected_components(range(300), edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert (
        collect_sorted_rows(
            connect_within_groups(members, payloads, make_comparator, 20)
        )
        == expected
    )


def test_pruning_preserves_similar_pairs_and_groups_variants_with_original(spark):
    rng, base_elements = random.Random(3), range(100)

    def make_variant(num_removed, num_added):
        return {
            *rng.sample(base_elements, 100 - num_removed),
            *(rng.getrandbits(60) for _ in range(num_added)),
        }

    groups = {
        "template": [make_variant(0, 15) for _ in range(50)],
        "star": [make_variant(8, 8) for _ in range(49)] + [make_variant(0, 0)],
        "mixed": [
            make_variant(rng.randrange(25), rng.randrange(25)) for _ in range(200)
        ],
    }
    rows = [
        (group, variant)
        for group, variants in enumerate(groups.values())
        for variant in variants
    ]
    elements = [
        {"node": n, "element": element}
        for n, (_, variant) in enumerate(rows)
        for element in variant
    ]
    members = [
        {"group": group, "node": n, "weight": 1, "blocks": 3, "size": len(variant)}
        for n, (group, variant) in enumerate(rows)
    ]
    elements, members = (
        spark.createDataFrame(pa.Table.from_pylist(x)) for x in (elements, members)
    )
    members = members.join(count_exclusive_elements(elements), "node", "left").fillna(0)
    retained = {
        row[:2]
        for row in collect_sorted_rows(prune_large_groups(members, Fraction(4, 5)))
    }
    for (a, (group_a, set_a)), (b, (group_b, set_b)) in combinations(
        enumerate(rows), 2
    ):
        if group_a == group_b and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b):
            assert {(group_a, a), (group_a, b)} <= retained
    assert min(node for _, node in retained) == 50
    mixed_stats = {
        n: (len(variant & {*base_elements}), len(variant))
        for n, variant in enumerate(groups["mixed"], 100)
    }
    assert {node for group, node in retained if group == 2} == {
        n
        for n, (overlap, size) in mixed_stats.items()
        for other_overlap, other_size in mixed_stats.values()
        if 9 * min(overlap, other_overlap) >= 4 * (size + other_size)
    }
    groups_with_original = {group for group, node in retained if node == 99} - {1}
    assert {node for group, node in retained if group in groups_with_original} == set(
        range(50, 100)
    )


def test_applies_exact_threshold_and_handles_edge_case_texts(spark, corpus):
    words = random_text("words", 101).split()
    long_text = random_text("book", 150_000)
    texts = [
        *(" ".join(words[:count]) for count in (101, 81, 64)),
        *(
            None,
            None,
            "",
            " \n",
            "One",
            "one\t",
            "É",
            "é",
            "a b",
            "a b",
            "A\x0bB",
            "a b a b",
        ),
        *(
            long_text,
            f"{long_text} more",
            f"{long_text[:300_000]} {random_text('other', 100_000)}",
        ),
    ]
    docs = list(enumerate(texts, -3))
    result = collect_sorted_rows(near_duplicate_groups(spark, corpus(documents=docs)))
    assert result == expected_near_duplicate_rows(docs, 2)
    assert [doc_id for doc_id, *_, is_kept in result if not is_kept] == [-2, 5, 10, 13]


@pytest.mark.usefixtures("either_size")
def test_keeps_one_row_per_group_with_null_duplicate_or_extreme_ids(spark):
    text_a, text_b, text_c = (random_text(n, 200) for n in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (2**63 - 1, f"{text_a} x"),
        (None, text_a),
        (5, text_b),
        (-(2**63), text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, None)]
    docs = with_conflicting_columns(make_dataframe(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(-(2**63), text_b), (5, text_a), (7, None), (8, None), (None, text_c)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
    assert_conflicting_columns_preserved(deduplicated_df)


def test_grouping_preserves_duplicate_rows_and_null_ids(spark):
    docs = make_dataframe(spark, [(5, "a b"), (5, "a b"), (None, "a b"), (None, "c d")])
    expected = [
        (5, 1, 5, True),
        (5, 1, 5, True),
        (None, 1, 5, False),
        (None, 1, None, True),
    ]
    assert collect_sorted_rows(group_near_duplicates(docs)) == expected


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == expected_near_duplicate_rows(docs, 2)
