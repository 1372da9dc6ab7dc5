"""Size estimation and skew detection, used by operators to choose an execution strategy.

Estimates and samples only affect how rows are partitioned. They never change a result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, create_map, greatest, lit, when, xxhash64

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
# Use more salt buckets than partitions, so that hash partitioning distributes rows evenly.
_SALT_BUCKETS_PER_PARTITION = 64
# Roughly how much input can be parsed or encrypted in the time it takes to run an empty task.
_MIN_BYTES_PER_TASK = 2**13


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for keys too frequent for one task, indexed by 64-bit key hash."""

    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def include(self, *key_columns: Column | str) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(*key_columns).isin(list(self.pieces_by_hash))

    def pieces(self, *key_columns: Column | str) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        buckets_by_hash = create_map(
            *map(lit, chain.from_iterable(self.pieces_by_hash.items()))
        )
        return when(
            self.include(*key_columns), buckets_by_hash[xxhash64(*key_columns)]
        ).otherwise(1)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_much_smaller_than(df: DataFrame, other: DataFrame) -> bool:
    """Return whether ``df`` is estimated to be less than a tenth of the size of ``other``."""
    return 10 * estimate_size_bytes(df) < estimate_size_bytes(other)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` to find keys that would fill at least half of an average shuffle partition.

    This triggers a job over the key columns unless ``df`` is small or streaming. If the input is
    expensive to compute, use :func:`hot_keys_by_count` on existing counts instead.
    """
    if df.isStreaming or is_broadcastable(df):
        return HotKeys({})
    sample = df.select(xxhash64(*keys).alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    return _collect_hot_keys(sample.groupBy("hash").count(), _MIN_SAMPLE_COUNT)


def hot_keys_by_count(counted: DataFrame, keys: Sequence[str], n_rows: str) -> HotKeys:
    """Find hot keys from pre-aggregated data whose ``n_rows`` column holds the row counts."""
    counts = counted.groupBy(xxhash64(*keys).alias("hash")).agg(
        F.sum(n_rows).alias("count")
    )
    return _collect_hot_keys(counts, _MIN_SAMPLE_COUNT / _SAMPLE_FRACTION)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores, before expensive per-row work.

    More tasks increase parallelism, but each adds fixed overhead and often an output file, so the
    optimal count grows with the square root of the input size. If Spark would already read the
    input with nearly that many tasks, it is returned unchanged to avoid a shuffle.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, math.isqrt(size_bytes // _MIN_BYTES_PER_TASK))
    n_splits = size_bytes // _get_sql_conf(df).filesOpenCostInBytes()
    has_enough_partitions = n_tasks <= 2 * max(n_splits, 1) or n_tasks <= len(
        df.inputFiles()
    )
    return df if has_enough_partitions else df.repartition(n_tasks)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a stored table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _collect_hot_keys(counts: DataFrame, min_count: float) -> HotKeys:
    """Collect hot keys to the driver. The threshold bounds them to two per shuffle partition."""
    rows_per_partition = counts.agg(
        F.sum("count") / _get_sql_conf(counts).numShufflePartitions()
    ).scalar()
    hot_counts = counts.filter(
        col("count") >= greatest(rows_per_partition / 2, lit(min_count))
    )
    n_buckets = ceil(_SALT_BUCKETS_PER_PARTITION * col("count") / rows_per_partition)
    return HotKeys(dict(hot_counts.select("hash", n_buckets).collect()))


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
