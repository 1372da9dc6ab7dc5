"""Tests for exploding arrays and for flattening and updating structs."""

import pytest
from pyspark.sql.functions import col, expr, lit

from placevault.operators import nested
from tests.support.execution import get_query_plan
from tests.support.rows import assert_rows_equal, column, table


@pytest.fixture
def labelled(spark):
    rows = [
        (1, ["a", "a", "", " ", None, " a"]),
        (2, []),
        (3, None),
        (4, [" "]),
        (1, ["a", "b"]),
    ]
    return table(spark, "id int, labels array<string>", rows)


@pytest.fixture
def homes(spark):
    schema = "id int, home struct<street: string, spot: struct<x: int, y: int>>"
    return table(spark, schema, [(1, ("Laan", (3, 4))), (2, None)])


def test_explode_array_keeps_all_parent_rows_without_shuffle(labelled):
    exploded_df = nested.explode_array(labelled, "labels")
    unlabelled_rows = [(2, None), (3, None), (4, None)]
    assert_rows_equal(
        exploded_df, [(1, "a"), (1, " a"), (1, "a"), (1, "b"), *unlabelled_rows]
    )
    assert "Exchange" not in get_query_plan(exploded_df)


def test_explode_array_can_drop_empty_arrays_and_deduplicate_rows(labelled):
    exploded_df = nested.explode_array(
        labelled, "labels", keep_empty=False, dedup_rows=True
    )
    assert_rows_equal(exploded_df, [(1, "a"), (1, " a"), (1, "b")])


def test_explode_array_keeps_null_struct_elements(spark):
    source_df = table(
        spark, "hours array<struct<opens: int>>", [([(8,), None, (8,), (None,)],)]
    )
    exploded_df = nested.explode_array(source_df, "hours", keep_empty=False)
    assert_rows_equal(exploded_df, [((8,),), (None,), ((None,),)])


def test_explode_combinations_builds_cross_product_per_row(spark):
    source_df = table(
        spark, "a array<int>, b array<int>", [([1, 2], [3, 4]), ([5], [])]
    )
    expected = [(1, 3), (1, 4), (2, 3), (2, 4), (5, None)]
    assert_rows_equal(nested.explode_combinations(source_df, ["a", "b"]), expected)


def test_split_on_empty_assigns_each_row_to_one_output(labelled):
    non_empty_df, empty_df = nested.split_on_empty(labelled, "labels")
    assert column(empty_df, "id") == [2, 3]
    assert_rows_equal(non_empty_df.unionByName(empty_df), labelled)


def test_flatten_structs_prefixes_fields_with_struct_name(homes):
    flat_df = nested.flatten_structs(homes, ["home"])
    assert flat_df.columns == ["id", "home_street", "home_spot"]
    assert_rows_equal(flat_df, [(1, "Laan", (3, 4)), (2, None, None)])
    assert "home" in nested.flatten_structs(homes, ["home"], keep_structs=True).columns


def test_extract_fields_uses_leaf_field_names(homes):
    result = nested.extract_fields(homes, "home.street", "home.spot.y")
    assert_rows_equal(result.select("street", "y"), [("Laan", 4), (None, None)])


def test_set_fields_preserves_sibling_fields_and_null_structs(homes):
    swapped_fields = {
        "home.spot.x": col("home.spot.y"),
        "home.spot.y": col("home.spot.x"),
    }
    result = nested.set_fields(
        homes, {**swapped_fields, "home.floor": lit(1), "id": lit(0)}
    )
    assert_rows_equal(result.collect(), [(0, ("Laan", (4, 3), 1)), (0, None)])


def test_compute_once_expression_is_not_inlined_into_filter(spark):
    computed_df = nested.compute_once(
        spark.range(3), {"digest": expr("sha1(string(id))")}
    )
    assert get_query_plan(computed_df.filter("digest > 'a'")).count("sha1(") == 1
