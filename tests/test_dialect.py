"""Tests for field and value parsing, using explicit cases and the pure-Python reference model."""

import re
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import model
from tests.support.awkward_tables import CHANNELS, TIMES, VIEWS
from viewtally.functions import fields, values
from viewtally.functions.normalizing import normalized_line, quote_safe_line
from viewtally.functions.tags import tag_list
from viewtally.operators.records import line_values, normalized_values

noise_text = st.text(',,"" \t\\a1-😂\u2028\x85', max_size=8)
record_like_lines = st.tuples(
    st.sampled_from(["v1", "v1", "video_id"]) | noise_text,
    st.just("d,t") | noise_text,
    st.sampled_from(CHANNELS) | noise_text,
    st.just("c"),
    st.sampled_from(TIMES) | noise_text,
    st.just('"a"|"b,c"') | noise_text,
    st.sampled_from(VIEWS) | noise_text,
).map(",".join)
line_batches = st.lists(
    record_like_lines | st.text(',,"a1 ', max_size=30), min_size=60, max_size=60
)
# Each example runs a Spark job, so use a few large batches of lines and disable shrinking.
batch_settings = settings(
    phases=[Phase.generate],
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_dataframe(spark, texts):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(texts))).alias("value")
    )


def apply(spark, column_fn, texts):
    return [
        row[0]
        for row in make_dataframe(spark, texts)
        .select(column_fn(F.col("value")))
        .collect()
    ]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_splits_fields_on_unquoted_commas(spark):
    cases = {
        "": [""],
        ",": ["", ""],
        "a,b,": ["a", "b", ""],
        'a,"b,c",d': ["a", '"b,c"', "d"],
        'a,"b ""x"" c",d': ["a", '"b ""x"" c"', "d"],
        'a,b"c,d"e,f': ["a", 'b"c,d"e', "f"],
        'a,b,"c,d': ["a", "b", '"c,d'],
        'a,"b\\",c",d': ["a", '"b\\"', 'c",d'],
    }
    assert_maps(spark, fields.raw_fields, cases)


def test_parses_field_with_many_quoted_segments(spark):
    field = '"x"y' * 100_000
    line = f"a,b,{field},d,e,2024-02-09T17,{field},7"
    assert apply(spark, fields.raw_fields, [line])[0][2] == field
    assert apply(spark, normalized_line, [line]) == [line.replace("T17", "")]
    parsed_df = normalized_values(
        make_dataframe(spark, [line]), "field_count", "publish_date", "views"
    )
    assert tuple(parsed_df.first()) == (8, "2024-02-09", 7)


@batch_settings
@given(line_batches)
def test_splitting_matches_reference_model(spark, lines):
    def build_result_struct(line):
        raw_fields = fields.raw_fields(line)
        selected = fields.select_fields(line, [7, 0, 3, 3, 11])
        return F.struct(
            raw_fields,
            fields.join_fields(raw_fields),
            fields.field_count(line),
            selected,
        )

    for line, actual in zip(lines, apply(spark, build_result_struct, lines)):
        raw_fields = model.raw_fields(line)
        selected = ",".join(
            (raw_fields + [""] * 12)[position] for position in (7, 0, 3, 3, 11)
        )
        assert tuple(actual) == (raw_fields, line, len(raw_fields), selected)


@batch_settings
@given(line_batches)
def test_report_values_match_reference_model(spark, lines):
    normalized = [model.normalized(line) for line in lines]
    assert apply(spark, normalized_line, lines) == normalized
    for parse, texts in ((line_values, lines), (normalized_values, normalized)):
        actual = parse(
            make_dataframe(spark, lines), "channel_title", "views", "publish_date"
        ).collect()
        assert list(map(tuple, actual)) == list(map(model.report_values, texts))


@batch_settings
@given(line_batches)
def test_quote_safe_normalization_preserves_other_fields_and_is_idempotent(
    spark, lines
):
    normalized = apply(spark, quote_safe_line, lines)
    assert apply(spark, quote_safe_line, normalized) == normalized
    columns = ("channel_title", "views", "publish_date")
    actual = normalized_values(
        make_dataframe(spark, lines), *columns, normalize=quote_safe_line
    ).collect()
    assert list(map(tuple, actual)) == list(map(model.report_values, normalized))
    for before, after in zip(
        map(model.raw_fields, lines), map(model.raw_fields, normalized)
    ):
        assert before[:5] + before[6:] == after[:5] + after[6:]
        assert before == after or re.fullmatch(r"\d{4}-\d\d-\d\d", after[5])


def test_integer_parsing(spark):
    valid = {"12": 12, "+5": 5, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "",
        "1.5",
        "12.",
        "1e3",
        "1_000",
        "0x10",
        "12L",
        "12\x7f",
        "١٢",
        str(2**63),
    ]
    assert_maps(spark, values.integer, valid | dict.fromkeys(invalid))


def test_trim_strips_only_spaces_and_c0_control_characters(spark):
    assert_maps(
        spark,
        values.trimmed,
        {"\t a b \x01": "a b", "\xa0a\x7f": "\xa0a\x7f", "\0 ": ""},
    )


def test_date_format_and_calendar_validation(spark):
    format_cases = {
        "9999-99-99": "9999-99-99",
        "2024-02-09\u2028": None,
        "2024-2-9": None,
    }
    assert_maps(spark, values.date_shaped, format_cases)
    calendar_cases = {
        "2024-02-29T23": date(2024, 2, 29),
        "1900-02-29": None,
        "1899-12-31": None,
    }
    assert_maps(spark, values.leading_real_date, calendar_cases)
    trending_cases = {
        "99.31.12": date(2099, 12, 31),
        "23.29.02": None,
        "24.01.13": None,
        "4.1.1": None,
    }
    assert_maps(spark, values.list_date, trending_cases)


def test_tags_are_split_even_inside_quotes(spark):
    assert_maps(
        spark, tag_list, {'"A"|" a "\t|"b|C d"||': ["a", "b", "c d"], " [None]": []}
    )


def test_rejects_negative_field_position(spark):
    with pytest.raises(ValueError):
        apply(spark, lambda line: fields.raw_field(line, -1), ["a"])
