"""Tests for scratch directories and job execution helpers."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from perigee.session import run_concurrently, materialise, scratch_folder, staged
from tests.compare import assert_rows


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/"}
    )
    assert scratch_folder(configured_session, "job").startswith("hdfs://shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "job")


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_staged_cleans_up_only_its_own_files_on_failure(spark):
    unrelated_df = materialise(spark.range(1), "neighbour")
    with pytest.raises(LookupError), staged(spark.range(2)) as staged_df:
        assert_rows(staged_df, [(0,), (1,)])
        files = [Path(urlsplit(uri).path) for uri in staged_df.inputFiles()]
        raise LookupError
    assert files and not any(file.exists() for file in files)
    assert_rows(unrelated_df, [(0,)])
