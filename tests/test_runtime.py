"""Test shared checkpoint storage and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from brickwatch import runtime


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session({runtime.CHECKPOINT_SETTING: "hdfs:///shared"})
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(cluster_session({}))


def test_checkpoint_writes_to_shared_dir(spark):
    shared_dir = Path(urlparse(runtime.get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    checkpointed_df = runtime.checkpoint(spark.range(5))
    assert set(shared_dir.iterdir()) - paths_before
    assert checkpointed_df.count() == 5


def test_use_all_cores_repartitions_only_with_too_few_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    serial_df, parallel_df = (
        spark.range(1_000, numPartitions=n) for n in (1, n_cores * 2)
    )
    assert runtime.use_all_cores(serial_df, "id").rdd.getNumPartitions() == n_cores
    assert runtime.use_all_cores(parallel_df, "id") is parallel_df


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, {"fine": spark.range(1).count, "broken": lambda: 1 / 0}
        )
