"""Tests for document fingerprints and threshold-scaled sketches."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain_models import shingle_set
from viewtally.llm.fingerprints import (
    add_fingerprints,
    serialize_fingerprint,
    containment,
    fingerprint_containment,
    merge_sketches,
    union_sketches,
    downsample_sketch,
    scaled_sketch,
)

LONG_TEXT = random_text(1, 60_000)


def evaluate(spark, *columns, **texts):
    df = spark.createDataFrame(
        [tuple(texts.values())], ", ".join(f"{name} STRING" for name in texts)
    )
    return tuple(
        df.select(*(column.alias(f"c{n}") for n, column in enumerate(columns))).first()
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    all_hashes, sampled_hashes, downsampled_sketch, direct_sketch = evaluate(
        spark,
        scaled_sketch("book", 1),
        scaled_sketch("book", 8),
        downsample_sketch(scaled_sketch("book", 8), 64),
        scaled_sketch("book", 64),
        book=f"{LONG_TEXT} {LONG_TEXT}",
    )
    assert len(all_hashes) == len(shingle_set(LONG_TEXT.split() * 2, 5))
    assert sampled_hashes == [
        value for value in all_hashes if (value + 2**63) * 8 < 2**64
    ]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.05)
    assert downsampled_sketch == direct_sketch


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    excerpt = " ".join(LONG_TEXT.split()[-2000:])
    book_sketch, excerpt_sketch, half_overlap_sketch = (
        scaled_sketch(name) for name in ("book", "quoted", "half")
    )
    estimates = evaluate(
        spark,
        containment(excerpt_sketch, book_sketch),
        containment(half_overlap_sketch, book_sketch),
        containment(book_sketch, excerpt_sketch),
        book=LONG_TEXT,
        quoted=excerpt.upper().replace(" ", ",\n"),
        half=f"{excerpt} {random_text(2, 2000)}",
    )
    assert estimates == (
        1,
        pytest.approx(0.5, abs=0.06),
        pytest.approx(1 / 30, abs=0.006),
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    words = LONG_TEXT.split()[:900]
    texts = {
        "one": " ".join(words[:600]),
        "other": " ".join(words[300:]),
        "both": " ".join(words),
    }
    union_col = union_sketches(scaled_sketch("one"), scaled_sketch("other"))
    merged_sketch, full_sketch = evaluate(
        spark, union_col, scaled_sketch("both"), **texts
    )
    docs = make_dataframe(
        spark, [(1, texts["one"], "en"), (2, texts["other"], "en"), (3, None, "en")]
    )
    by_language = merge_sketches(add_fingerprints(docs), "lang").collect()
    assert merged_sketch == full_sketch == sorted(row["hash"] for row in by_language)


def test_texts_with_empty_sketches_match_only_exact_duplicates(spark):
    pairs = [
        (None, ""),
        ("?", "?"),
        ("?", "!"),
        ("", LONG_TEXT[:2000]),
        (LONG_TEXT[:2000], None),
    ]
    docs = make_dataframe(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    docs = add_fingerprints(add_fingerprints(docs), "lang", "other").orderBy("doc_id")
    left, right = F.col("fingerprint"), F.col("other")
    comparison_df = docs.select(
        fingerprint_containment(left, right).alias("near"),
        serialize_fingerprint(left) == serialize_fingerprint(right),
    )
    assert (
        list(map(tuple, comparison_df.collect())) == [(1, True)] * 2 + [(0, False)] * 3
    )


def test_add_fingerprints_preserves_rows_and_columns(spark):
    docs = with_conflicting_columns(
        make_dataframe(spark, [(1, "a b"), (1, "a b"), (None, None)])
    )
    assert add_fingerprints(docs).count() == 3
    assert add_fingerprints(docs.limit(0)).collect() == []
    assert_conflicting_columns_preserved(add_fingerprints(docs))
