"""Split rows into contiguous shards of nearly equal size using a global prefix sum of bytes.

Rows are range-partitioned and summed within each partition. Only the per-partition totals are
collected and converted to offsets, so each task processes only its own range.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from placevault.llm.arrays import lengths_to_offsets
from placevault.llm.frames import materialize, partition_prefix_sum, text_or_empty
from placevault.operators.schema import unused_column_names

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def line_size_bytes() -> Column:
    """Return the UTF-8 byte length of a document's text (0 if null) plus one for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard), sorted by ``order``.

    The cumulative size is split into ``n_shards`` equal ranges, and each row is assigned to the
    range containing its midpoint. A shard therefore deviates from the target size by less than the
    largest row, and may be empty if a single row exceeds the target. Sizes that are null or below 1
    count as 1. Nulls sort first, tied and duplicate rows get distinct slots, and existing ``shard``
    and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    temp_cols = unused_column_names(
        df, "size", "origin", "part", "byte", "row", "bytes", "rows", "first"
    )
    (
        size_col,
        origin_col,
        partition_col,
        byte_col,
        row_col,
        byte_offset_col,
        row_offset_col,
        first_row_col,
    ) = temp_cols

    # Break ties on the input partition id so that a heavily skewed key still spans many ranges.
    sized_df = df.withColumns(
        {
            size_col: greatest(size.cast("long"), lit(1)),
            origin_col: spark_partition_id(),
        }
    )
    sorted_df = sized_df.repartitionByRange(*order, origin_col).sortWithinPartitions(
        *order, origin_col
    )
    prefix_sums_df = materialize(
        sorted_df.withColumn(byte_col, partition_prefix_sum(col(size_col)))
        .withColumn(partition_col, spark_partition_id())
        .withColumn(row_col, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK))
    )

    totals = (
        prefix_sums_df.groupBy(partition_col)
        .agg(F.sum(size_col), count(size_col))
        .toArrow()
        .sort_by(partition_col)
    )
    byte_offsets, row_offsets = (
        lengths_to_offsets(column.to_numpy()) for column in totals.columns[1:]
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                partition_col: totals[partition_col],
                byte_offset_col: byte_offsets[:-1],
                row_offset_col: row_offsets[:-1],
            }
        )
    )

    doubled_midpoint_sql = (
        f"CAST(2 * ({byte_offset_col} + {byte_col}) + {size_col} AS DECIMAL(20))"
    )
    shard = expr(
        f"{doubled_midpoint_sql} * {n_shards} DIV {2 * max(byte_offsets[-1], 1)}"
    ).cast("int")
    sharded_df = prefix_sums_df.join(broadcast(offsets_df), partition_col).withColumns(
        {"shard": shard, row_col: col(row_offset_col) + col(row_col)}
    )
    shard_starts_df = sharded_df.groupBy(col("shard").alias(origin_col)).agg(
        F.min(row_col).alias(first_row_col)
    )
    joined_df = sharded_df.drop(origin_col).join(
        broadcast(shard_starts_df), col("shard") == col(origin_col)
    )
    return joined_df.withColumn("slot", col(row_col) - col(first_row_col)).drop(
        *temp_cols
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to a new directory in ``doc_id`` order, one Parquet file per ``shard=N``."""
    sharded_df = assign_shards(docs, n_shards, line_size_bytes(), ["doc_id"])
    output_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    output_df.write.partitionBy("shard").parquet(path)


def iter_broadcast_shards(
    df: DataFrame, size: Column, shard_bytes: int
) -> Iterator[pa.Table]:
    """Collect a lookup table in shards of about ``shard_bytes``, each small enough to broadcast.

    Rows of similar size are grouped into the same shard. An empty table yields one empty shard.
    """
    total_bytes = df.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield df.toArrow()
        return
    n_shards = math.ceil(total_bytes / shard_bytes)
    sharded_df = assign_shards(df, n_shards, size, [size])
    for shard in range(n_shards):
        yield sharded_df.filter(col("shard") == shard).drop("shard", "slot").toArrow()
