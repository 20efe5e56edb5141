"""Tests for the storage location and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from tallyflow import storage
from tallyflow.plans.workspace import materialize, get_shared_folder, transient_step
from tallyflow.session import scoped_settings


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = storage.qualify(spark, get_shared_folder(spark))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.qualify(spark, file).startswith(f"{shared_folder}/") for file in files
    )


def test_transient_step_removes_only_its_own_results(spark):
    existing_df = materialize(spark.range(1))
    with transient_step(spark):
        files = materialize(spark.range(2)).inputFiles()
    assert files and not any(storage.exists(spark, file) for file in files)
    assert (existing_df.count(), materialize(spark.range(3)).count()) == (1, 3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    assert (
        get_shared_folder(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_owned_folder_rejects_existing_path_and_removes_created_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.OwnedFolder(spark, str(tmp_path))
    storage.OwnedFolder(spark, str(tmp_path / "own")).remove()
    assert list(tmp_path.iterdir()) == []


def test_scoped_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tallyflow.example": "on"}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
