"""Test workspace configuration and fault-tolerant table storage."""

from types import SimpleNamespace

import pytest

from filingtone.jobs.threads import run_concurrently
from filingtone.sources.csv_files import save_csv
from filingtone.sources.stored import VersionedTable, save_table
from filingtone.workspace import get_checkpoint_folder


def _fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(_fake_session("yarn", {}))


@pytest.mark.parametrize("save", [save_table, save_csv])
def test_save_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path, save):
    save(spark.range(5), str(tmp_path))
    assert save(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.write(spark.range(1))
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(versioned_table.path(1))
    assert versioned_table.read().count() == 1
    versioned_table.write(spark.range(2))
    assert (
        versioned_table.versions(),
        versioned_table.read().count(),
        versioned_table.read_all().count(),
    ) == ([0, 1], 2, 3)


def test_concurrent_jobs_inherit_caller_job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(spark.range(1).collect, spark.range(1).collect)
            == [[(0,)]] * 2
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("nightly")) == 2
