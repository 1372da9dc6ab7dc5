"""Context managers that temporarily override Spark session settings."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# A task that writes to more partitions than this sorts its remaining rows, spilling if needed.
_MAX_CONCURRENT_WRITERS = 16


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a Spark setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Write each row directly to its partition's file, so tasks do not buffer and sort rows."""
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_CONCURRENT_WRITERS
    )


def disable_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop Spark packing small files into one task. Useful when rows fan out after the scan."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_setting(
        spark, "spark.sql.files.openCostInBytes", max_partition_bytes
    )
