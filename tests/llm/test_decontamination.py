"""Tests for detecting and removing benchmark contamination."""

import random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_dataframe,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.plain_models import find_contained_items
from tests.support.tables import collect_sorted_rows
from viewtally.llm.decontamination import drop_contaminated, find_benchmark_items
from viewtally.llm.queries import benchmark_contamination


def collect_benchmark_matches(spark, texts, items):
    matches_df = find_benchmark_items(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, items, "benchmark"),
    )
    rows = matches_df.select("doc_id", "benchmark_items").orderBy("doc_id").collect()
    return [list(map(tuple, row["benchmark_items"])) for row in rows]


@pytest.mark.usefixtures("either_size")
def test_benchmark_search_matches_brute_force(spark):
    rng = random.Random(1)
    items = [(n, random_text(f"item {n}", n)) for n in (*range(1, 40), 64, 65, 200)]
    texts = []
    for n in range(500):
        words = replace_random_words(
            rng.choice(items)[1], n, rng.choice((0, 0, 1))
        ).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.75, 1.1))])
        texts.append(
            f"{random_text(n, rng.choice((0, 3, 80)))} {excerpt} {random_text(-n, n % 3)}"
        )
    expected = [find_contained_items(text, items) for text in texts]
    assert collect_benchmark_matches(spark, texts, items) == expected
    containment_scores = [score for matches in expected for _, score in matches]
    assert 0.8 in containment_scores and 100 < len(containment_scores) < 450


def test_finds_short_item_at_end_of_long_document(spark):
    item = random_text("item", 9)
    other_item = random_text("other", 30)
    long_text = random_text("book", 200_000)
    reformatted_item = item.upper().replace(" ", " *\n")
    texts = [
        f"{other_item} {long_text} {reformatted_item}",
        long_text,
        " ".join(reversed(item.split())),
    ]
    assert collect_benchmark_matches(spark, texts, [(1, item), (2, other_item)]) == [
        [(1, 1), (2, 1)],
        [],
        [],
    ]


def test_handles_null_empty_and_duplicate_inputs(spark):
    item = random_text("item", 12)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    matches = collect_benchmark_matches(spark, [None, "", "?!", item], items)
    assert matches == [[], [], [], [(None, 1), (1, 1)]]
    assert collect_benchmark_matches(spark, [item], []) == [[]]


@pytest.mark.usefixtures("either_size")
def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = random_text("item", 12)
    rows = [(1, item), (1, item), (1, "clean"), (2, None), (3, "x"), (3, "x")]
    rows += [(None, item), (None, "")]
    docs = with_conflicting_columns(make_dataframe(spark, rows)).selectExpr(
        "*", "'mine' AS benchmark_items"
    )
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_dataframe(spark, [(1, item)], "benchmark"))
    )
    assert clean_df.columns == docs.columns
    clean_rows = collect_sorted_rows(clean_df.select("doc_id", "benchmark_items"))
    assert clean_rows == [(doc_id, "mine") for doc_id in (1, 2, 3, 3, None)]
    assert_conflicting_columns_preserved(clean_df)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        scores = [score for _, score in find_contained_items(text, items)]
        expected.append((doc_id, bool(scores), len(scores), max(scores, default=0)))
    assert collect_sorted_rows(benchmark_contamination(spark, sample_dir)) == sorted(
        expected
    )
    assert any(row[1] for row in expected)
