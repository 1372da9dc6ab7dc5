"""Tests for interval and timeline operators against brute-force reference implementations."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from placevault.operators.intervals import count_covering_intervals, merge_intervals
from placevault.operators.timelines import (
    RunningAggregate,
    build_version_history,
    with_running_aggregates,
)
from tests.support.execution import largest_task_share
from tests.support.rows import assert_rows_equal, table

INTERVAL_SCHEMA = "k string, start int, stop int"
POINTS = range(-5, 60)
interval_strategy = st.tuples(
    st.sampled_from("ab"), st.integers(-3, 50), st.integers(1, 6)
)
interval_list_strategy = st.lists(
    interval_strategy.map(lambda i: (i[0], i[1], i[1] + i[2])), min_size=20
)


@given(intervals=interval_list_strategy)
def test_merge_intervals_returns_contiguous_covered_ranges(spark, intervals):
    expected = []
    for key in "ab":
        key_spans = [
            range(start, stop) for k, start, stop in set(intervals) if k == key
        ]
        for is_covered, run in groupby(
            POINTS, lambda point: any(point in span for span in key_spans)
        ):
            points = list(run)
            if is_covered:
                expected.append(
                    (
                        key,
                        points[0],
                        points[-1] + 1,
                        sum(s[0] in points for s in key_spans),
                    )
                )
    assert_rows_equal(
        merge_intervals(table(spark, INTERVAL_SCHEMA, intervals * 2), ["k"]), expected
    )


@given(intervals=interval_list_strategy)
def test_counts_covering_intervals_per_distinct_point(spark, intervals):
    def count_covering(key: str, point: int) -> int:
        ends = [stop for k, start, stop in all_intervals if k == key and start <= point]
        return sum(stop is None or point < stop for stop in ends)

    all_intervals = [*intervals, ("a", 40, None)]
    query_points = [(key, point) for key in "abc" for point in POINTS[::2]]
    points_df = table(spark, "k string, point int", query_points * 2)
    result = count_covering_intervals(
        points_df, table(spark, INTERVAL_SCHEMA, all_intervals), ["k"]
    )
    assert_rows_equal(result, [(*pair, count_covering(*pair)) for pair in query_points])


def timelines() -> dict[int, list[tuple[datetime, int | None]]]:
    """Return events by key. Key 0 has most of the rows and spans a daylight saving transition."""
    rng = Random(0)
    start = datetime(2025, 3, 30)
    step = timedelta(seconds=7.5)
    return {
        key: [(start + n * step, rng.choice([1, 1, 2, None])) for n in range(size)]
        for key, size in enumerate([4000, 1, *[20] * 50])
    }


def make_timeline_df(spark, events_by_key):
    rows = [
        (key, *event)
        for key, events in events_by_key.items()
        for event in reversed(events)
    ]
    return table(spark, "k int, t timestamp_ntz, v int", rows)


def test_running_aggregates_use_only_strictly_preceding_or_following_rows(
    spark, any_size
):
    expected = []
    for key, events in timelines().items():
        total = None
        for (time, value), (next_time, _) in zip(events, [*events[1:], (None, None)]):
            expected.append((key, time, value, total, next_time))
            total = total if value is None else (total or 0) + value
    aggregates = {
        "sum": RunningAggregate("sum", col("v"), "earlier"),
        "next": RunningAggregate("min", col("t"), "later"),
    }
    assert_rows_equal(
        with_running_aggregates(
            make_timeline_df(spark, timelines()), ["k"], "t", aggregates
        ),
        expected,
    )


def test_running_aggregates_distribute_skewed_key_across_tasks(spark, nothing_is_small):
    aggregates = {"sum": RunningAggregate("sum", col("v"), "earlier")}
    result = with_running_aggregates(
        make_timeline_df(spark, timelines()), ["k"], "t", aggregates
    )
    assert largest_task_share(result.filter("sum > 0")) < 1 / 4


def test_version_history_collapses_consecutive_equal_values(spark, any_size):
    expected = []
    for key, events in timelines().items():
        starts = [next(run) for _, run in groupby(events, lambda event: event[1])]
        ends = [*(time for time, _ in starts[1:]), None]
        expected += [
            (key, n + 1, time, ends[n], value) for n, (time, value) in enumerate(starts)
        ]
    assert_rows_equal(
        build_version_history(make_timeline_df(spark, timelines()), ["k"], "t", ["v"]),
        expected,
    )
