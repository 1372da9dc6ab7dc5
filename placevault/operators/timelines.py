"""Skew-tolerant running aggregates and version histories over per-key time series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit, struct

from placevault.runtime.scratch import materialise
from placevault.runtime.sizing import find_hot_keys

_SLICE = "_slice"


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Name -> (aggregate function, function that merges two partial results). Both ignore nulls.
_AGGREGATES: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's strictly earlier or strictly later rows."""

    aggregate: Literal["sum", "min", "max"]
    value: Column
    over: Literal["earlier", "later"]

    def along(
        self, value: Column, partition_cols: Sequence[str], time_col: str
    ) -> Column:
        """Apply the aggregate over an expanding window frame, which Spark evaluates in one pass."""
        order = asc(time_col) if self.over == "earlier" else desc(time_col)
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return self.total(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def total(self, value: Column) -> Column:
        """Apply the aggregate to a whole group."""
        return _AGGREGATES[self.aggregate][0](value)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        return _AGGREGATES[self.aggregate][1](left, right)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Append running aggregates to a table with one row per non-null key and timestamp.

    Each key is normally one window partition. Hot keys are split into one-minute slices, which are
    processed in parallel and then combined with the partial aggregates of the other slices. The
    input may be read more than once.
    """
    window_exprs = {
        name: agg.along(agg.value, keys, time_col) for name, agg in aggregates.items()
    }
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumns(window_exprs)
    is_hot = hot_keys.include(*keys)
    sliced = _with_running_aggregates_sliced(
        df.filter(is_hot), keys, time_col, aggregates
    )
    return df.filter(~is_hot).withColumns(window_exprs).unionByName(sliced)


def build_version_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from snapshots with one row per key and timestamp.

    Consecutive rows with equal ``tracked_cols`` form one version. ``version`` starts at 1,
    ``valid_from`` is the version's first timestamp and ``valid_to`` is that of the next version, or
    null. Comparison is null-safe, and reverting to earlier values creates a new version.
    """
    state = struct(*tracked_cols)
    previous = RunningAggregate(
        "max", struct(col(time_col), state.alias("state")), "earlier"
    )
    with_previous = with_running_aggregates(
        materialise(snapshots), keys, time_col, {"_previous": previous}
    )
    changes = with_previous.filter(~state.eqNullSafe(col("_previous.state")))
    version_starts = materialise(
        changes.select(*keys, col(time_col).alias("valid_from"), *tracked_cols)
    )

    version_aggregates = {
        "_n_earlier": RunningAggregate("sum", lit(1), "earlier"),
        "valid_to": RunningAggregate("min", col("valid_from"), "later"),
    }
    version = (coalesce("_n_earlier", lit(0)) + 1).cast("int")
    versions = with_running_aggregates(
        version_starts, keys, "valid_from", version_aggregates
    )
    return versions.select(
        *keys, version.alias("version"), "valid_from", "valid_to", *tracked_cols
    )


def _with_running_aggregates_sliced(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Measure from an epoch of the same type, so daylight saving time cannot reorder the slices.
    epoch = lit("1970-01-01").cast(df.select(time_col).schema[0].dataType)
    minute = (col(time_col) - epoch).cast("interval minute")
    sliced = df.withColumn(_SLICE, minute)
    slice_key = [*keys, _SLICE]

    slice_totals = sliced.groupBy(*slice_key).agg(
        *(agg.total(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_totals = slice_totals.withColumns(
        {name: agg.along(col(name), keys, _SLICE) for name, agg in aggregates.items()}
    )
    combined_exprs = {
        name: agg.combine(col(name), agg.along(agg.value, slice_key, time_col))
        for name, agg in aggregates.items()
    }
    return (
        sliced.join(cross_slice_totals, slice_key)
        .withColumns(combined_exprs)
        .drop(_SLICE)
    )
