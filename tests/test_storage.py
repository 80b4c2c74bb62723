"""Tests for scratch storage, the versioned store and replay batches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.tables import collect_sorted_rows
from viewtally.sources.replay import arrival_batch_filters, file_batch_filters
from viewtally.sources.scratch import materialize, create_scratch_folder, scratch_scope
from viewtally.sources.store import Store, Table
from viewtally.sources.tables import read_table

OVERWRITE_TABLE = Table("whole", "id BIGINT")
LOG_TABLE = Table("log", "id BIGINT", log=True)
PARTITIONED_TABLE = Table("split", "id BIGINT, tens BIGINT", split_by="tens")


def make_ids_dataframe(spark, *ids):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ids)).cast("array<bigint>")).alias("id")
    )


def commit_ids(store, *ids):
    df = make_ids_dataframe(store.spark, *ids)
    store.commit(
        {
            OVERWRITE_TABLE: df,
            LOG_TABLE: df,
            PARTITIONED_TABLE: df.withColumn("tens", F.expr("id div 10")),
        }
    )


def read_stored_ids(store, table, partitions=None):
    return [row[0] for row in collect_sorted_rows(store.read(table, partitions))]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert str(checkpoint_dir) in materialize(spark.range(3)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_commit_supports_overwrite_append_and_partition_overwrite(spark, tmp_path):
    commit_ids(Store(spark, str(tmp_path)), 1, 2, 11)
    commit_ids(Store(spark, str(tmp_path)), 12, 21)
    store = Store(spark, str(tmp_path))
    assert store.version == 2
    assert read_stored_ids(store, OVERWRITE_TABLE) == [12, 21]
    assert read_stored_ids(store, LOG_TABLE) == [1, 2, 11, 12, 21]
    assert read_stored_ids(store, PARTITIONED_TABLE) == [1, 2, 12, 21]
    assert read_stored_ids(store, PARTITIONED_TABLE, [0, 2, 7]) == [1, 2, 21]


def test_failed_commit_preserves_last_committed_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({OVERWRITE_TABLE: make_ids_dataframe(spark, 1)})
    failing_df = make_ids_dataframe(spark, 2).filter(F.raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {OVERWRITE_TABLE: make_ids_dataframe(spark, 2), LOG_TABLE: failing_df}
        )
    assert (
        read_stored_ids(store, OVERWRITE_TABLE)
        == read_stored_ids(Store(spark, str(tmp_path)), OVERWRITE_TABLE)
        == [1]
    )
    with pytest.raises(ValueError, match="does not follow"):
        store.commit({OVERWRITE_TABLE: make_ids_dataframe(spark, 3)}, version=1)


def test_store_deletes_only_superseded_data_from_its_own_commits(spark, tmp_path):
    Store(spark, str(tmp_path)).commit({OVERWRITE_TABLE: make_ids_dataframe(spark, 1)})
    store = Store(spark, str(tmp_path))
    store.commit(
        {
            OVERWRITE_TABLE: make_ids_dataframe(spark, 2),
            LOG_TABLE: make_ids_dataframe(spark, 2),
        }
    )
    for row_id in (3, 4, 5):
        store.commit({OVERWRITE_TABLE: make_ids_dataframe(spark, row_id)})

    def list_versions_containing(name):
        return sorted(
            int(path.parent.name.split("-")[0]) for path in tmp_path.glob(f"*/{name}")
        )

    assert list_versions_containing("whole") == [1, 4, 5]
    assert list_versions_containing("_COMMITTED") == [1, 2, 4, 5]
    assert read_stored_ids(Store(spark, str(tmp_path)), LOG_TABLE) == [2]


@pytest.mark.parametrize("files", [[7], [-5, 0, 2**40], [1, 2, 3, 4], list(range(50))])
def test_file_batches_include_each_file_exactly_once(spark, files):
    df = make_ids_dataframe(spark, *files, *files[:1] * 99).toDF("file_id")
    batches = [
        collect_sorted_rows(df.filter(condition).distinct())
        for condition in file_batch_filters(df)
    ]
    assert len(list(filter(None, batches))) == min(3, len(files))
    assert sorted(file_id for batch in batches for (file_id,) in batch) == files


def test_arrival_batches_include_each_snapshot_exactly_once_in_order(
    spark, awkward_dir
):
    arrivals_df = read_table(spark, awkward_dir, "video_snapshots").select(
        "received_at"
    )
    batches = [
        collect_sorted_rows(arrivals_df.filter(condition))
        for condition in arrival_batch_filters(arrivals_df, 4)
    ]
    assert len(list(filter(None, batches))) == 4
    assert sum(batches, []) == collect_sorted_rows(arrivals_df)
