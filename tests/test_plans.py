"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from viewtally.operators.records import read_report_values
from viewtally.plans.channels.leaders import top_channels_by_latest_views
from viewtally.plans.exports.archives import with_archive_keys
from viewtally.plans.exports.inspection import extract_report_values, split_fields
from viewtally.plans.exports.repair import repair_damaged_quoting
from viewtally.plans.reports.chain import run_all_jobs, run_all_jobs_on_uploads
from viewtally.plans.reports.normalize import MERGED_FOLDER, export_merged_csv
from viewtally.plans.reports.top_ten import (
    rank_channels_and_dates,
    rank_channels,
    rank_dates,
)
from viewtally.plans.videos.lifecycle import daily_view_gains
from viewtally.plans.videos.popularity import top_videos_per_channel
from viewtally.sources.tables import LINE_ORDER, read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("job", "sorts"), [(run_all_jobs_on_uploads, 0), (run_all_jobs, 1)]
)
def test_pipeline_writes_shuffle_only_for_required_sorts(
    spark, plan_of, awkward_dir, monkeypatch, job, sorts
):
    plans, write_text = [], DataFrameWriter.text

    def write_text_spy(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        write_text(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", write_text_spy)
    job(spark, awkward_dir)
    assert len(plans) >= 3 and sum(map(shuffles, plans)) == sorts


def test_merged_export_is_numbered_without_copy_or_shuffle(spark, plan_of, awkward_dir):
    merged_df = export_merged_csv(spark, awkward_dir, files=3)
    assert sum(MERGED_FOLDER in file for file in merged_df.inputFiles()) == 3
    assert shuffles(plan_of(merged_df)) == 0


@pytest.mark.parametrize(
    "job", [split_fields, extract_report_values, repair_damaged_quoting]
)
def test_per_line_jobs_avoid_shuffles_and_python_udfs(spark, plan_of, awkward_dir, job):
    plan = plan_of(job(spark, awkward_dir))
    assert shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.parametrize("rank", [rank_channels, rank_dates])
def test_report_uses_one_regex_match_per_line_and_one_shuffle(
    spark, plan_of, awkward_dir, rank
):
    values_df = read_report_values(
        spark, awkward_dir, "channel_title", "views", "publish_date"
    )
    plan = plan_of(rank(values_df))
    assert plan.count("(?!video_id,)") == 1
    assert shuffles(plan) == 1
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_both_reports_share_one_scan(spark, plan_of, awkward_dir):
    values_df = read_report_values(
        spark, awkward_dir, "channel_title", "views", "publish_date"
    )
    assert plan_of(rank_channels_and_dates(values_df)).count("FileScan") == 1


@pytest.mark.usefixtures("as_if_large")
def test_rejection_reasons_are_computed_without_shuffling_text(
    spark, plan_of, awkward_dir
):
    input_dfs = (
        read_table(spark, awkward_dir, name)
        for name in ("export_lines", "export_files")
    )
    plan = plan_of(with_archive_keys(*input_dfs).select(*LINE_ORDER, "reason"))
    post_shuffle_plan, _ = plan.split("Exchange hashpartitioning", 1)
    assert "value#" not in post_shuffle_plan


def test_window_group_limit_is_applied_before_shuffle(spark, plan_of, awkward_dir):
    plan = plan_of(top_videos_per_channel(spark, awkward_dir))
    assert re.search(
        r"hashpartitioning\(channel_title.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize("job", [daily_view_gains, top_channels_by_latest_views])
def test_feed_jobs_prune_columns_and_push_down_filters(
    spark, plan_of, awkward_dir, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert "GreaterThanOrEqual(views,0)" in plan
    assert "tags" not in plan
