"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex

from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back.

    The data is kept for the lifetime of ``scratch`` if given, otherwise until the application ends.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return (scratch or ScratchDir(df.sparkSession)).materialise(df)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def digest(content: Column) -> Column:
    """Return a 16-byte hash of a string or binary column, for use in equality comparisons."""
    return unhex(substring(sha2(content, 256), 1, 32))


def partition_prefix_sum(value: Column) -> Column:
    """Return the exclusive prefix sum of ``value`` within each partition.

    The result is nondeterministic, so materialize any DataFrame derived from it.
    """

    @arrow_udf("long")
    def running_total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(offset + np.cumsum(values) - values)
            offset += int(values.sum())

    return running_total.asNondeterministic()(value.cast("long"))
