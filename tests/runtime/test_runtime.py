"""Tests for scratch directories, path validation, partition sizing and concurrency."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from placevault.runtime import filesystem
from placevault.runtime.scratch import CHECKPOINT_DIR_CONF, ScratchDir
from placevault.runtime.settings import disable_file_packing, use_concurrent_writers
from placevault.runtime.sizing import find_hot_keys, repartition_small_input
from placevault.runtime.threads import run_concurrently
from tests.support.execution import records_moved
from tests.support.rows import assert_rows_equal, column


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    with ScratchDir(spark) as scratch:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF)
        assert to_local_path(scratch.path("table")).is_relative_to(
            to_local_path(checkpoint_dir)
        )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        ScratchDir(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_job_cleans_up_only_its_own_scratch_dir(spark):
    with ScratchDir(spark) as other_scratch:
        other_df = other_scratch.materialise(spark.range(3))
        with pytest.raises(InterruptedError), ScratchDir(spark) as scratch:
            [scratch_file, *_] = scratch.materialise(spark.range(3)).inputFiles()
            raise InterruptedError
        assert not to_local_path(scratch_file).exists()
        assert_rows_equal(other_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "other", ["/data/out", "/data/out/", "file:/data/out/keys", "/data"]
)
def test_require_disjoint_paths_rejects_equal_or_nested_paths(spark, other):
    with pytest.raises(ValueError, match="must be apart"):
        filesystem.require_disjoint_paths(spark, "/data/out", "/data/out-keys", other)


def test_require_disjoint_paths_allows_shared_prefix(spark):
    filesystem.require_disjoint_paths(
        spark, "/data/out", "/data/out-keys", "/data/outer"
    )


def test_find_hot_keys_returns_only_skewed_keys(spark, nothing_is_small):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 200) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    assert column(df.filter(hot_keys.include("key")).distinct(), "key") == [-1]


def test_repartition_small_input_skips_tiny_and_large_inputs(spark):
    tiny_df, medium_df, large_df = (
        spark.range(n, numPartitions=1) for n in (10, 10**4, 10**10)
    )
    assert repartition_small_input(medium_df).rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )
    assert repartition_small_input(tiny_df) is tiny_df
    assert repartition_small_input(large_df) is large_df


def test_disable_file_packing_reads_one_partition_per_file(spark):
    n_files = 3 * spark.sparkContext.defaultParallelism
    with ScratchDir(spark) as scratch:
        stored_df = scratch.materialise(spark.range(n_files, numPartitions=n_files))
        with disable_file_packing(spark):
            assert stored_df.select("id").rdd.getNumPartitions() == n_files
        assert stored_df.select("id").rdd.getNumPartitions() < n_files


def test_concurrent_writers_write_partitions_without_buffering_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS folder")
    with ScratchDir(spark) as scratch:
        with records_moved(spark) as metrics, use_concurrent_writers(spark):
            stored_df = scratch.materialise(df, "folder")
        assert metrics["task_memory"] == 0
        assert_rows_equal(stored_df, df)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
