"""Range lookups: label each number with the range that contains it."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from placevault.functions.binding import literal
from placevault.operators.joins import lookup_join
from placevault.operators.nested import compute_once
from placevault.runtime.scratch import materialise

_NUMBER = "_number"
_VALUE = "_value"
_STEPS_PER_PAGE = 16
_INLINE_STEPS = 256


class RangeTable:
    """Lookup table of labelled integer ranges. Where ranges overlap, the lowest precedence wins.

    Lookups are stateless, so they work on both batch and streaming DataFrames, with any number of
    ranges. Up to ``max_inline`` ranges are inlined as one ``CASE`` expression. Larger tables are
    resolved into disjoint steps, which are searched with equi-joins.
    """

    def __init__(
        self,
        ranges: DataFrame,
        *,
        label: str,
        precedence: str,
        lo: str = "lo",
        hi: str = "hi",
        max_inline: int = 256,
    ) -> None:
        ranges = ranges.selectExpr(
            f"{precedence} AS precedence",
            f"CAST({lo} AS BIGINT) AS lo",
            f"CAST({hi} AS BIGINT) AS hi",
            f"CAST({label} AS STRING) AS label",
        )
        top_ranges = ranges.orderBy("precedence").limit(max_inline + 1).collect()
        self._inline = top_ranges if len(top_ranges) <= max_inline else None
        self._steps = cache(
            lambda hi_offset: _StepFunction(_build_disjoint_steps(ranges, hi_offset))
        )

    def label(
        self,
        df: DataFrame,
        number: Column,
        output_col: str,
        *,
        include_hi: bool = True,
        default: str | None = None,
    ) -> DataFrame:
        """Append the label of the range that contains ``number``. No rows are dropped or added.

        Args:
            include_hi: whether the upper bound is inclusive.
            default: the label to use when the number is null or matches no range.
        """
        with_number = compute_once(df, {_NUMBER: number.cast("bigint")})
        hi_offset = 0 if include_hi else 1
        if self._inline is None:
            with_number = self._steps(hi_offset).look_up(with_number)
            label = col(_VALUE)
        else:
            in_range_sql = f"{_NUMBER} >= {{}} AND {_NUMBER} <= {{}}".format
            label = _first_matching_case(
                (in_range_sql(lo, hi - hi_offset), value)
                for _, lo, hi, value in self._inline
            )
        return with_number.withColumn(output_col, coalesce(label, lit(default))).drop(
            _NUMBER, _VALUE
        )


class _StepFunction:
    """Map a number to the string ``value`` of the greatest ``start`` less than or equal to it.

    Large tables are split into pages and indexed like a skip list. The page boundaries form a much
    smaller step function, which maps each number to the single page it is joined with.
    """

    def __init__(self, steps: DataFrame, level: int = 0) -> None:
        steps = materialise(steps)
        self._last_first = (
            steps.orderBy(desc("start")).limit(_INLINE_STEPS + 1).collect()
        )
        self._index = None
        if len(self._last_first) > _INLINE_STEPS:
            page_starts = steps.filter(
                xxhash64("start", lit(level)) % _STEPS_PER_PAGE == 0
            )
            index_steps = page_starts.selectExpr("start", "string(start) AS value")
            self._index = _StepFunction(index_steps, level + 1)
            paged = self._with_page(steps.withColumn(_NUMBER, col("start")))
            page_steps = collect_list(struct("start", "value")).alias("_steps")
            self._pages = materialise(paged.groupBy("_page").agg(page_steps))

    def look_up(self, df: DataFrame) -> DataFrame:
        if self._index is None:
            cases = (
                (f"{_NUMBER} >= {start}", value) for start, value in self._last_first
            )
            return df.withColumn(_VALUE, _first_matching_case(cases))
        joined = lookup_join(self._with_page(df), self._pages, ["_page"])
        step_value_sql = (
            f"array_max(filter(_steps, _step -> _step.start <= {_NUMBER})).value"
        )
        return joined.withColumn(_VALUE, expr(step_value_sql)).drop("_page", "_steps")

    def _with_page(self, df: DataFrame) -> DataFrame:
        page_id = coalesce(_VALUE, lit("first"))
        return self._index.look_up(df).withColumn("_page", page_id).drop(_VALUE)


def _first_matching_case(cases: Iterable[tuple[str, str | None]]) -> Column:
    """Build a ``CASE`` expression that returns the label of the first matching SQL condition."""
    sql_cases = (
        (condition, "NULL" if label is None else literal(label))
        for condition, label in cases
    )
    when_clauses = (f"WHEN {condition} THEN {value}" for condition, value in sql_cases)
    return expr(
        f"CASE WHEN {_NUMBER} IS NULL THEN string(NULL) {' '.join(when_clauses)} END"
    )


def _build_disjoint_steps(ranges: DataFrame, hi_offset: int) -> DataFrame:
    """Return each range boundary (``lo`` or ``hi + 1``) with the label that takes precedence there.

    A range narrower than ``2**scale`` overlaps at most two aligned buckets of that width and is
    indexed under those. Each boundary probes its own bucket at every scale, of which there are at
    most 64.
    """
    ranges = ranges.withColumn("hi", col("hi") - hi_offset).filter("lo <= hi")
    ranges = ranges.withColumn(
        "scale", expr("coalesce(length(bin(try_subtract(hi, lo))), 63)")
    )
    buckets_sql = "sequence(shiftright(lo, scale), shiftright(hi, scale))"
    bucketed_ranges = ranges.withColumn("bucket", explode(expr(buckets_sql)))

    starts = (
        ranges.selectExpr("explode(array(lo, try_add(hi, 1))) AS start")
        .dropna()
        .distinct()
    )
    scales = [row.scale for row in ranges.select("scale").distinct().collect()]
    probes = starts.withColumn("scale", explode(lit(scales).cast("array<int>")))
    probes = probes.withColumn("bucket", expr("shiftright(start, scale)"))
    matches = probes.join(bucketed_ranges, ["scale", "bucket"]).filter(
        "start BETWEEN lo AND hi"
    )
    resolved_labels = matches.groupBy("start").agg(
        min_by("label", "precedence").alias("value")
    )
    return starts.join(resolved_labels, "start", "left")
