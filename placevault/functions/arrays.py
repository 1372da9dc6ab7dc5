"""Helpers for cleaning and measuring arrays, to minimise their size before they are exploded."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from placevault.functions import ColumnOrName
from placevault.functions.text import non_blank


def length(array: ColumnOrName) -> Column:
    """Return the number of elements, or null for a null array, regardless of ANSI mode."""
    return array_size(array)


def has_entries(array: ColumnOrName) -> Column:
    """Return whether the array has any elements, including null ones. Never returns null."""
    return isnotnull(array) & (length(array) > 0)


def contains_label(array: ColumnOrName, label: str) -> Column:
    """Return whether the array contains an exact match for ``label``. Never returns null."""
    return coalesce(array_contains(array, label), lit(False))


def distinct_labels(array: ColumnOrName) -> Column:
    """Return the array's distinct non-blank strings, untrimmed, in order of first appearance."""
    return array_distinct(F.filter(array, non_blank))


def distinct_entries(array: ColumnOrName) -> Column:
    """Return the array's distinct non-null elements in order of first appearance."""
    return array_distinct(F.filter(array, isnotnull))


def exploded_row_count(*arrays: ColumnOrName) -> Column:
    """Return the row count after exploding all arrays, where a null or empty array yields one."""
    sizes = (greatest(length(array), lit(1)).cast("bigint") for array in arrays)
    return reduce(operator.mul, sizes)


def covered_length(intervals: ColumnOrName) -> Column:
    """Return the total length of an array of integer ``(start, stop)`` structs, less overlaps."""

    def make_accumulator(covered: Column, max_stop: Column) -> Column:
        return struct(covered.alias("covered"), max_stop.alias("reached"))

    def add_interval(acc: Column, interval: Column) -> Column:
        start, stop = (
            greatest(interval[bound], acc["reached"]) for bound in ("start", "stop")
        )
        return make_accumulator(acc["covered"] + stop - start, stop)

    initial = make_accumulator(lit(0), lit(None).cast("int"))
    return aggregate(sort_array(intervals), initial, add_interval)["covered"]
