"""Tests that output columns overwrite input columns of the same name. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_dataframe, random_text
from viewtally.llm.decontamination import find_benchmark_items
from viewtally.llm.fingerprints import add_fingerprints
from viewtally.llm.language.identification import LanguageModel, identify_languages
from viewtally.llm.mixing import select_blocks, word_count
from viewtally.llm.personal_data.detection import find_personal_data
from viewtally.llm.queries import plan_standard_mix
from viewtally.llm.sharding import assign_shards
from viewtally.llm.token_counts import add_prefix_tables, resolve_tokenizer_path
from viewtally.llm.toxicity.classifier import ToxicityModel, score_toxicity

DOCS = [(1, random_text(1, 30)), (1, random_text(1, 30)), (2, ""), (None, None)]

OPERATORS_BY_OUTPUT_COLUMNS = {
    "spans": find_personal_data,
    "source_size target pieces taken": lambda docs: select_blocks(
        docs, word_count(), plan_standard_mix(docs, word_count())
    ),
    "prefix_table": lambda docs: add_prefix_tables(docs, resolve_tokenizer_path()),
    "shard slot": assign_shards,
    "fingerprint": add_fingerprints,
    "lang_pred score lang_probabilities": lambda docs: identify_languages(
        docs, LanguageModel((), None)
    ),
    "score predicted": lambda docs: score_toxicity(docs, ToxicityModel(-2.0, {})),
    "benchmark_items": lambda docs: find_benchmark_items(
        docs, make_dataframe(docs.sparkSession, DOCS[:1], "benchmark")
    ),
}


@pytest.mark.parametrize("results", OPERATORS_BY_OUTPUT_COLUMNS)
def test_output_columns_overwrite_existing_columns_case_insensitively(spark, results):
    docs = make_dataframe(spark, DOCS)
    output_columns = results.split()
    stale_df = docs.withColumns(
        {name.upper(): F.lit("stale") for name in output_columns}
    )
    result_df = OPERATORS_BY_OUTPUT_COLUMNS[results](stale_df)
    rows = result_df.collect()
    assert sorted(result_df.columns) == sorted(docs.columns + output_columns)
    assert len(rows) == len(DOCS) and not any("stale" in list(row) for row in rows)
