"""Tests for conforming and unioning sources with different schemas."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from placevault.operators.schema import (
    add_missing_columns,
    conform_to_schema,
    select_fields,
    union_sources,
)
from tests.support.rows import assert_rows_equal, collect_dicts, table

TARGET_SCHEMA = "id bigint, home struct<street: string, floor: bigint>, shut array<struct<till: string>>"


@pytest.fixture
def wanted(spark):
    return StructType.fromDDL(TARGET_SCHEMA)


def test_conform_reorders_widens_adds_and_drops_nested_fields(spark, wanted):
    schema = "extra int, shut array<struct<why: string, TILL: string>>, Home struct<floor: int>"
    source_df = table(spark, schema, [(1, [("x", "May"), None], (2,)), (2, None, None)])
    result = conform_to_schema(source_df, wanted)
    assert result.schema.simpleString() == wanted.simpleString()
    assert_rows_equal(result, [(None, (None, 2), [("May",), None]), (None, None, None)])


def test_conform_accepts_empty_and_null_arrays_of_mismatched_type(spark, wanted):
    result = conform_to_schema(
        table(spark, "shut array<string>", [([],), (None,)]), wanted
    )
    assert_rows_equal(result.select("shut"), [([],), (None,)])


def test_conform_raises_on_type_mismatch_unless_set_to_discard(spark, wanted):
    source_df = table(
        spark, "home string, shut array<string>", [("somewhere", ["until May"])]
    )
    with pytest.raises(SparkRuntimeException, match="shut holds array<string>"):
        conform_to_schema(source_df.drop("home"), wanted).collect()
    assert_rows_equal(
        conform_to_schema(source_df, wanted, on_clash="discard"), [(None, None, [])]
    )


def test_conform_passes_other_types_through(spark):
    schema = "price decimal(5, 2), day date, notes map<string, int>, `a.b` int"
    source_df = table(spark, schema, [(Decimal("1.50"), date(2025, 3, 3), {"a": 1}, 1)])
    assert collect_dicts(
        conform_to_schema(source_df, source_df.schema)
    ) == collect_dicts(source_df)


def test_add_missing_columns_fills_only_missing_string_columns(spark):
    schema = StructType.fromDDL("NAME string, service string, opens bigint")
    source_df = table(spark, "name string", [("a",)])
    assert_rows_equal(add_missing_columns(source_df, schema), [("a", None, None)])
    filled_df = add_missing_columns(source_df, schema, text_fill="")
    assert filled_df.dtypes == [
        ("name", "string"),
        ("service", "string"),
        ("opens", "bigint"),
    ]
    assert_rows_equal(filled_df, [("a", "", None)])


def test_union_sources_matches_by_name_and_preserves_types_and_duplicates(spark):
    sources = {
        "A": table(spark, "id int, opens bigint", [(1, 800), (1, 800)]),
        "B": table(spark, "opens bigint, id int", [(900, 2)]),
        "C": table(spark, "id int", [(3,)]),
    }
    expected = [(1, 800, "A"), (1, 800, "A"), (2, 900, "B"), (3, None, "C")]
    assert_rows_equal(union_sources(sources, "brand"), expected)


def test_select_fields_prunes_structs_unless_selected_in_full(wanted):
    pruned_schema = select_fields(wanted, ["HOME.floor", "id"])
    assert pruned_schema.simpleString() == "struct<home:struct<floor:bigint>,id:bigint>"
    assert select_fields(wanted, ["home.floor", "home"]).fields == [wanted["home"]]
    with pytest.raises(KeyError, match="home.roof"):
        select_fields(wanted, ["home.roof"])
