"""Row-level summaries of multiple boolean conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
