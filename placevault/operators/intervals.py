"""Interval operations on a bounded integer domain, such as calendar days or minutes of a day.

Intervals are half-open: ``[start, stop)``. No self-join is used. Intervals are first aggregated to
one row per key and point, so the size of the domain bounds every window partition, regardless of
how many intervals a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    collect_set,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key.

    Returns ``start``, ``stop`` and ``n_intervals``, the number of distinct intervals merged.
    """
    by_start = intervals.groupBy(*keys, "start").agg(
        F.max("stop").alias("stop"),
        array_size(collect_set("stop")).alias("n_intervals"),
    )
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = by_start.withColumn(
        "_after_gap", col("start") > prev_max_stop
    ).withColumn("_run", count_if("_after_gap").over(window))
    merged = with_run_id.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.sum("n_intervals").alias("n_intervals"),
    )
    return merged.drop("_run")


def count_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the intervals that cover each distinct key and ``point``.

    An interval with a null ``stop`` is open-ended. Returns the keys, ``point`` and ``n_intervals``.
    """
    endpoints = array(
        struct(col("start").alias("point"), lit(1).alias("step")),
        struct(col("stop").alias("point"), lit(-1).alias("step")),
    )
    deltas = intervals.select(*keys, inline(endpoints)).filter(isnotnull("point"))
    events = deltas.unionByName(points.select(*keys, "point", lit(0).alias("step")))
    by_point = events.groupBy(*keys, "point").agg(
        F.sum("step").alias("net_step"), bool_or(col("step") == 0).alias("is_asked")
    )
    active_count = F.sum("net_step").over(Window.partitionBy(*keys).orderBy("point"))
    counts = by_point.withColumn("n_intervals", active_count)
    return counts.filter("is_asked").select(*keys, "point", "n_intervals")
