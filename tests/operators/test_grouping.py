"""Tests for the deduplication and data profiling operators."""

from itertools import product

from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from placevault.operators import dedup, profile
from placevault.runtime.scratch import ScratchDir
from tests.support.execution import get_query_plan
from tests.support.rows import assert_rows_equal, column, table


def test_dedup_uses_deep_equality_for_nested_columns(spark):
    rows = [([1, 2], None), ([2, 1], None), ([], None), (None, None), (None, (None,))]
    source_df = table(spark, "a array<int>, b struct<c: int>", rows + rows[:1])
    assert_rows_equal(
        dedup.dedup_with_counts(source_df),
        [(*rows[0], 2), *((*row, 1) for row in rows[1:])],
    )


def test_dedup_on_digest_matches_dedup_on_full_rows(spark):
    values_by_field = {
        "shown int": [1, None],
        "text string": [None, "", "null"],
        "list array<string>": [None, [], [None], ["a", "b"], ["b", "a"], ['a","b']],
        "home struct<street: string>": [None, (None,)],
        "spot struct<x: double>": [(0.0,), (-0.0,), (float("nan"),), None],
    }
    source_df = table(
        spark, ", ".join(values_by_field), product(*values_by_field.values())
    )
    deduped_df = dedup.dedup_with_counts(
        dedup.select_with_digest(source_df, "shown")
    ).drop(dedup.REST_DIGEST)
    assert_rows_equal(
        deduped_df, dedup.dedup_with_counts(source_df).select("shown", "n_copies")
    )


def test_latest_per_key_keeps_entire_row_and_uses_partial_aggregation(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    source_df = table(spark, "k string, day int, line int, v string", rows)
    latest_df = dedup.latest_per_key(
        source_df, ["k"], ["day", "line"], count("*").alias("n")
    )
    assert_rows_equal(latest_df, [("a", 2, 2, None, 3), (None, 1, 1, "only", 1)])
    assert "partial_max_by" in get_query_plan(latest_df)


def test_null_keys_are_not_treated_as_duplicates(spark, any_size):
    source_df = table(spark, "id int, v int", enumerate([5, 5, 6, None, None]))
    with ScratchDir(spark) as scratch:
        duplicate_keys = dedup.count_duplicate_keys(source_df, col("v"), scratch)
        unique_df, duplicates_df = dedup.split_unique_and_duplicates(
            source_df, col("v"), duplicate_keys
        )
        assert_rows_equal(unique_df, [(2, 6), (3, None), (4, None)])
        assert_rows_equal(duplicates_df, [(0, 5), (1, 5)])


def test_field_coverage_distinguishes_null_empty_and_missing_fields(spark):
    rows = [((" ",), []), ((None,), [None]), (None, None)]
    source_df = table(spark, "home struct<street: string>, tags array<string>", rows)
    expected_schema = StructType.fromDDL(
        "home struct<street: string, floor: int>, tags array<string>"
    )
    assert_rows_equal(
        profile.field_coverage(source_df, expected_schema),
        [
            ("home", True, 3, 2, 1),
            ("home.street", True, 3, 1, 0),
            ("home.floor", False, 3, 0, 0),
            ("tags", True, 3, 2, 1),
        ],
    )


def test_frequent_values_threshold_is_inclusive(spark):
    source_df = table(spark, "v string", zip(["a"] * 2 + ["b"] + [" "] * 7))
    assert_rows_equal(
        profile.frequent_values(source_df, {"v": col("v")}, 20), [("v", "a", 2, 10)]
    )


def test_hll_sketches_do_not_double_count_values_across_groups(spark):
    source_df = spark.range(300_000).selectExpr("id % 3 AS g", "id % 100000 AS v")
    sketches_df = profile.build_hll_sketches(
        source_df, "g", {"n": col("v"), "none": lit(None)}
    )
    estimates_df = profile.estimate_distinct_counts(sketches_df, "g")
    assert_rows_equal(
        estimates_df.drop("n"),
        [(None, 300_000, 0), *((g, 100_000, 0) for g in range(3))],
    )
    assert all(abs(n - 100_000) < 3_000 for n in column(estimates_df, "n"))
