"""Tests that temporary data uses the shared folder and cleanup removes only files the library created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from soletra import storage
from soletra.errors import JobError


def make_stub_session(master, shared_folder=None):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_shared_folder_setting_is_required_on_cluster():
    assert (
        storage.shared_folder(make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(JobError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(make_stub_session("yarn"))
    assert Path(storage.shared_folder(make_stub_session("local[2]"))).is_dir()


def test_staged_files_are_deleted_on_exit(spark):
    with storage.staging(spark.range(5), "example") as staged_df:
        staged_file = staged_df.inputFiles()[0]
        assert staged_df.count() == 5 and storage.exists(spark, staged_file)
    assert not storage.exists(spark, staged_file) and storage.exists(
        spark, storage.shared_folder(spark)
    )
