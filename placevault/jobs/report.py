"""Job results: the output table and the counts used to reconcile its rows.

Counts come from queries on stored tables rather than accumulators, which can double-count when a
task is retried.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from placevault.runtime.scratch import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output table, totals and optional breakdown for counts that grow with the data."""

    table: DataFrame
    counts: dict[str, int]
    breakdown: DataFrame | None = None


def report(job_name: str, table: DataFrame, **counts: int) -> JobResult:
    """Log the counts of a finished job and return them with its table."""
    log.info("%s: %s", job_name, ", ".join(f"{name}={n}" for name, n in counts.items()))
    return JobResult(table, counts)


def report_by_group(job_name: str, table: DataFrame, breakdown: DataFrame) -> JobResult:
    """Like :func:`report`, for a ``breakdown`` with a group column followed by count columns."""
    breakdown = materialise(breakdown)
    if log.isEnabledFor(logging.INFO):
        for group, *counts in breakdown.toLocalIterator():
            report(
                f"{job_name} for {group}",
                table,
                **dict(zip(breakdown.columns[1:], counts)),
            )
    totals = breakdown.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in breakdown.columns[1:])
    )
    return replace(
        report(job_name, table, **totals.first().asDict()), breakdown=breakdown
    )
