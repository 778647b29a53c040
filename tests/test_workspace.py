from threading import Event
from types import SimpleNamespace

import pytest

from quotelake.errors import StorageError
from quotelake.workspace import (
    materialize,
    new_temp_path,
    get_shared_root,
    run_concurrently,
)
from tests.support import get_file_mtimes


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert new_temp_path(spark, "test").startswith(f"{checkpoint_dir}/test-")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise KeyError

    def finish_after_failure():
        failed.wait()
        spark.range(9).count()
        finished.set()

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, finish_after_failure)
    assert finished.is_set()
