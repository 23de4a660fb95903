"""Tests for locks, state files and intermediate results on shared storage."""

from datetime import timedelta
from types import SimpleNamespace

import pytest

from ticketlake.sources.locks import AlreadyRunningError, exclusive_run
from ticketlake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialized,
    get_checkpoint_folder,
)
from ticketlake.sources.storage import StoragePath


@pytest.fixture
def folder(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, str(tmp_path))


def test_lock_rejects_concurrent_run_until_released(folder):
    with exclusive_run(folder, timedelta(hours=1)):
        with pytest.raises(AlreadyRunningError), exclusive_run(
            folder, timedelta(hours=1)
        ):
            pass
    with exclusive_run(folder, timedelta(hours=1)):
        assert len(folder.names()) == 1


def test_expired_lock_does_not_block_new_run(folder):
    with exclusive_run(folder, timedelta(0)), exclusive_run(folder, timedelta(hours=1)):
        assert len(folder.names()) == 2


def test_create_json_rejects_existing_file_and_save_json_overwrites_it(folder):
    state_file = folder / "state.json"
    state_file.create_json({"run": 1})
    with pytest.raises(FileExistsError):
        state_file.create_json({"run": 2})
    assert state_file.read_json() == {"run": 1}
    state_file.save_json({"run": 3})
    assert (state_file.read_json(), folder.names()) == ({"run": 3}, ["state.json"])


def test_materialized_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3).coalesce(1)) as df:
        (file,) = (StoragePath(spark, path) for path in df.inputFiles())
        assert spark.conf.get(CHECKPOINT_SETTING) in str(file)
        assert df.count() == 3
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
