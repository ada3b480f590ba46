"""Tests for table writes, recovery from interrupted writes, and shared scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from stockwarden.actions import run_concurrently
from stockwarden.operators.rows import max_row_per_key
from stockwarden.sources import files, scratch
from stockwarden.sources.stored import StoredTable
from tests.helpers import SimulatedFailure, data_files, stopping_at, values


@pytest.fixture
def table(spark, tmp_path):
    columns = {"id": "int", "version": "int", "month": "int"}
    return StoredTable(spark, str(tmp_path / "table"), columns, ("month",))


def _create_df(table, *rows):
    return table.spark.createDataFrame(list(rows), "id int, version int, month int")


def _read_rows(table):
    return values(table.read(), *table.columns)


def _merge_latest(stored, changes):
    return max_row_per_key(stored.unionByName(changes), ["id"])


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == list(table.columns.items())
    assert _read_rows(table) == []


def test_replace_partitions_preserves_files_in_other_partitions(table):
    table.replace_partitions(_create_df(table, (1, 1, 1), (2, 1, 2), (3, 1, None)))
    january_files = data_files(f"{table.path}/month=1")
    table.replace_partitions(_create_df(table, (4, 2, 2), (5, 2, None)))
    assert _read_rows(table) == [(1, 1, 1), (4, 2, 2), (5, 2, None)]
    assert data_files(f"{table.path}/month=1") == january_files


def test_rewrite_partitions_clears_partitions_with_no_new_rows(table):
    initial_df = _create_df(table, (1, 1, 1), (2, 1, None))
    table.overwrite(initial_df.union(_create_df(table, (3, 1, 3))))
    table.rewrite_partitions(
        table.partitions_of(initial_df), _create_df(table, (4, 2, 1))
    )
    assert _read_rows(table) == [(3, 1, 3), (4, 2, 1)]


def test_overwrite_with_unreadable_input_leaves_table_unchanged(table):
    table.overwrite(_create_df(table, (1, 1, 1)))
    failing_df = _create_df(table, (2, 1, 1)).filter(
        "raise_error('unreadable') IS NULL"
    )
    with pytest.raises(PySparkException, match="unreadable"):
        table.overwrite(failing_df)
    assert _read_rows(table) == [(1, 1, 1)]


def test_append_ignores_uncommitted_files_from_killed_job(table):
    table.append(_create_df(table, (1, 1, 1)))
    uncommitted_dir = Path(
        table.path, "_temporary/0/task_202407010600_0001_m_000000/month=1"
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(
        min(data_files(table.path)), uncommitted_dir / "part-of-a-killed-job.parquet"
    )
    table.append(_create_df(table, (2, 1, 1)))
    assert _read_rows(table) == [(1, 1, 1), (2, 1, 1)]


@pytest.mark.parametrize("damage", ["nothing", "part", "all"])
def test_next_merge_recovers_interrupted_merge(table, damage):
    table.merge(_create_df(table, (1, 1, 1), (2, 1, 1), (3, 1, 2)), _merge_latest)
    with stopping_at(table.path, damage), pytest.raises(SimulatedFailure):
        table.merge(_create_df(table, (2, 2, 1)), _merge_latest)
    table.merge(_create_df(table, (4, 1, 2)), _merge_latest)
    assert _read_rows(table) == [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 1, 2)]


def test_rename_does_not_overwrite_existing_destination(spark, tmp_path):
    for name in ("old", "taken"):
        files.write_text_file(spark, str(tmp_path / name), name)
    with pytest.raises(OSError, match="Cannot rename"):
        files.rename(spark, str(tmp_path / "old"), str(tmp_path / "taken"))
    assert files.read_text_file(spark, str(tmp_path / "taken")) == "taken"


def _mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_use_configured_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_folder(session, "rows").startswith("hdfs:///shared/stockwarden-")


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(_mock_cluster_session({}), "rows")


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    retained_df = scratch.materialize(spark.range(3))
    with pytest.raises(SimulatedFailure), scratch.temporary_folder(
        spark, "test"
    ) as temp_dir:
        scratch.materialize(retained_df, files.child(temp_dir, "copy"))
        raise SimulatedFailure
    assert not Path(urlparse(temp_dir).path).exists()
    assert retained_df.count() == 3


def test_scratch_space_removes_only_current_application_dirs(spark, monkeypatch):
    other_app_df = scratch.materialize(spark.range(3))
    monkeypatch.setattr(scratch, "_OWN_FOLDER", "stockwarden-under-test")
    with scratch.scratch_space(spark) as scratch_dir:
        scratch.materialize(spark.range(3))
        assert data_files(urlparse(scratch_dir).path)
    assert not Path(urlparse(scratch_dir).path).exists()
    assert other_app_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []

    def fail():
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(5).count())])
    assert counts == [5]
