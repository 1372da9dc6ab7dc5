"""Skew-tolerant many-to-one joins and Bloom filter pre-filtering."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from placevault.operators.schema import unused_column_names
from placevault.runtime.sizing import (
    HotKeys,
    find_hot_keys,
    is_much_smaller_than,
    is_broadcastable,
)

# Maximum Bloom filter size in 64-bit words, enough for tens of millions of keys.
_BLOOM_FILTER_WORDS = 2**22


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    split_by: Sequence[str] = (),
    hot_keys: Callable[[], HotKeys] | None = None,
    stream_rows: bool = False,
) -> DataFrame:
    """Run a skew-tolerant ``df.join(lookup, on, how)`` against a lookup with few rows per key.

    A lookup under Spark's broadcast threshold is broadcast. Otherwise, hot keys (including null)
    are salted and only the lookup rows for those keys are replicated. This also covers joins that
    feed an aggregation on the same key, where adaptive query execution does not handle skew.

    The salt is derived from the input partition ID and, for a finer split, the ``split_by``
    columns. It is deterministic, so a retried task routes its rows the same way. Spark cannot push
    filters below the salting step, so filter ``df`` first.

    Hot keys are detected by sampling ``df``, which evaluates it an extra time. Callers that can
    derive them from existing counts can pass ``hot_keys``, which is only called when needed.

    ``stream_rows`` requests a shuffle hash join: each task holds its lookup partition in memory
    and ``df`` is never sorted. Use it when ``df`` is many times larger than the lookup.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(on), how)
    if stream_rows:
        lookup = lookup.hint("shuffle_hash")
    skewed_keys = hot_keys() if hot_keys else find_hot_keys(df, on)
    if not skewed_keys:
        return df.join(lookup, list(on), how)

    (salt_col,) = unused_column_names(df, "piece")
    salt_hash = F.hash(spark_partition_id(), *split_by)
    salted = df.withColumn(salt_col, pmod(salt_hash, skewed_keys.pieces(*on)))
    cast_keys = [col(key).try_cast(df.select(key).schema[0].dataType) for key in on]
    salt_values = sequence(lit(0), skewed_keys.pieces(*cast_keys) - 1)
    replicated_lookup = lookup.withColumn(salt_col, explode(salt_values))
    return salted.join(replicated_lookup, [*on, salt_col], how).drop(salt_col)


def prefilter_lookup(lookup: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Apply :func:`bloom_semi_join` if ``lookup`` is too big to broadcast and far exceeds ``df``."""
    if is_broadcastable(lookup) or not is_much_smaller_than(df, lookup):
        return lookup
    return bloom_semi_join(lookup, df, on)


def bloom_semi_join(lookup: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``lookup`` rows that match a key in ``df``, plus a few false positives.

    ``lookup`` is not shuffled, so a large table can be filtered to a batch during the scan. Only a
    size-capped Bloom filter of the batch's keys is broadcast, with four bits per key in one word.
    """
    return _bloom_join(lookup, df, on, "left_semi")


def bloom_anti_join(lookup: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``lookup`` rows that :func:`bloom_semi_join` drops. Null keys compare equal."""
    return _bloom_join(lookup, df, on, "left_anti")


def _bloom_join(
    lookup: DataFrame, df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    hash_col, word_col, bits_col = unused_column_names(lookup, "hash", "word", "bits")
    key_types = (field.dataType for field in lookup.select(*on).schema)
    key_hash = xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in zip(on, key_types))
    )
    word_index = col(hash_col).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_col} >> {n} & 63))" for n in (32, 40, 48, 56)
        )
    )

    by_word = df.select(key_hash.alias(hash_col)).groupBy(word_index.alias(word_col))
    bloom_filter = broadcast(by_word.agg(bit_or(bitmask).alias(bits_col)))
    might_contain = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(bitmask) == bitmask
    )
    return (
        lookup.withColumn(hash_col, key_hash)
        .join(bloom_filter, might_contain, how)
        .drop(hash_col)
    )
