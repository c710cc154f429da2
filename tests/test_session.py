"""Tests for scratch directories and concurrent job execution."""

import time
from types import SimpleNamespace

import pytest

from loanlens.errors import MissingInputError
from loanlens.session import (
    SingleFlightCache,
    run_in_parallel,
    new_scratch_folder,
    get_shared_folder,
    working_ahead,
)


def mock_cluster_session(conf):
    """Return a mock YARN session, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "x")
    second = new_scratch_folder(spark, "x")
    assert first != second and spark.conf.get("spark.checkpoint.dir") in first


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///s"}))
        == "hdfs:///s"
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(9).count, lambda: "quick") == [9, "quick"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(9).count, lambda: 1 / 0)


def test_run_in_parallel_skips_pending_steps_after_failure(spark):
    started = []
    steps = [lambda: started.append(1), lambda: 1 / 0, lambda: started.append(3)]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, *steps, at_once=1)
    assert started == [1]


def test_single_flight_cache_computes_once_and_does_not_cache_failures(spark):
    cache, calls = SingleFlightCache(), []

    def compute_slowly():
        time.sleep(0.1)
        calls.append(None)
        return len(calls)

    with pytest.raises(ZeroDivisionError):
        cache.get("key", lambda: 1 / 0)
    assert (
        run_in_parallel(spark, *[lambda: cache.get("key", compute_slowly)] * 4)
        == [1] * 4
    )


def test_background_job_is_cancelled_when_with_block_raises(spark):
    huge_df = spark.range(10**15, numPartitions=2).where("hash(id) = 0")
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError), working_ahead(spark, huge_df.count):
        assert 1 / 0
    assert time.monotonic() - start_time < 60 and spark.range(9).count() == 9
