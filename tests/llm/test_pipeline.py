"""Tests for the corpus pipeline and behavior common to all corpus jobs. Toxic text is synthetic."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain_models import split_on_whitespace
from tests.support.tables import collect_sorted_rows
from viewtally.llm import queries
from viewtally.llm.cli import main
from viewtally.llm.tables import SCHEMAS
from viewtally.sources.scratch import materialize
from viewtally.twin_sql import load_equivalent_sql

BENCHMARK_ITEM = random_text("item", 20)
CLEAN_DOCS = [(n, random_text(n, 100), "en", "abc"[n % 3]) for n in range(90)]
EDGE_CASE_DOCS = [(90, None), (91, ""), (None, random_text("no id", 100), None, "a")]
TOXIC_DOCS = [(n, f"{random_text(n, 100)} nitwit", "en", "a") for n in range(100, 120)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, *CLEAN_DOCS[1][1:]),
    (201, replace_random_words(CLEAN_DOCS[2][1], 1, 1), "en", "a"),
]
CONTAMINATED_DOCS = [(300, f"{random_text(300, 30_000)} {BENCHMARK_ITEM}", "en", "b")]

NATIVE_JOBS = [
    queries.personal_data_spans,
    queries.balanced_shards,
    queries.benchmark_contamination,
    queries.document_fingerprints,
]
OTHER_JOBS = [
    queries.source_mix,
    queries.token_counts,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


def count_ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    labels = [
        (row[0], None, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:15]
    ]
    documents = (
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    input_dir = corpus(
        documents=documents, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs = with_conflicting_columns(input_df)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs[name] = docs.collect()
    assert count_ids(stage_outputs["toxicity"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert count_ids(stage_outputs["near_dedup"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
    )
    assert count_ids(stage_outputs["decontamination"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS
    )
    word_counts = Counter()
    for row in stage_outputs["mixing"]:
        word_counts[row["source"]] += len(split_on_whitespace(row["text"]))
    assert word_counts == pytest.approx(
        {"a": 9100 / 6, "b": 9100 / 3, "c": 9100 / 2}, abs=5
    )
    assert count_ids(stage_outputs["sharding"]) == count_ids(stage_outputs["mixing"])
    assert {row["shard"] for row in stage_outputs["sharding"]} == set(range(24))
    assert_conflicting_columns_preserved(docs)
    result = corpus_pipeline.run(spark, input_dir)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        docs.select(*input_df.columns, "shard", "slot")
    )


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS)
def test_empty_input_returns_no_rows(spark, corpus, job):
    assert job(spark, corpus()).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_job_plan_has_no_python_operators(spark, corpus, job):
    result = job(
        spark,
        corpus(
            documents=CLEAN_DOCS + CONTAMINATED_DOCS, benchmark=[(1, BENCHMARK_ITEM)]
        ),
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


@pytest.mark.parametrize(
    "job", [job for job in NATIVE_JOBS + OTHER_JOBS if load_equivalent_sql(job)]
)
@pytest.mark.parametrize("case", ["sample", "odd"])
def test_job_matches_equivalent_sql(spark, corpus, sample_dir, case, job):
    pages = [
        (n, None, html) for n, html in enumerate([None, "", "p" * 1000, "p" * 1000])
    ]
    items = [(1, BENCHMARK_ITEM), (2, None), (3, random_text(5, 2))]
    edge_case_dir = corpus(
        documents=CLEAN_DOCS
        + EDGE_CASE_DOCS[:2]
        + DUPLICATE_DOCS[1:]
        + CONTAMINATED_DOCS,
        pages=pages,
        benchmark=items,
    )
    input_dir = sample_dir if case == "sample" else edge_case_dir
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        expected = connection.sql(load_equivalent_sql(job)).to_arrow_table()
    actual = job(spark, input_dir)
    assert actual.columns == expected.column_names
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_job_runs_from_cli(spark, corpus, output_dir, monkeypatch):
    monkeypatch.setattr("viewtally.cli.build_session", lambda _: spark)
    args = [corpus(documents=CLEAN_DOCS), "--shards", "2", "--result-dir", output_dir]
    assert main(["balanced_shards", *args]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("shard").distinct()
    ) == [(0,), (1,)]
