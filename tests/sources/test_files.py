"""Round-trip tests for files and catalog tables."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from placevault.sources import catalog, files, quarantine
from placevault.sources.tables import read_tables
from tests.support.execution import get_query_plan, snapshot_files
from tests.support.rows import assert_rows_equal, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    "-a",
    '"',
    '""',
    'a,"b"',
    "\\",
    "#",
    "a\rb",
    "a\r\nb",
    "\0",
]


@given(texts=st.lists(st.text(',"\\\r\n\t #aé'), min_size=40))
@example(texts=EDGE_CASE_TEXTS)
def test_csv_round_trips_arbitrary_strings(spark, tmp_path, texts):
    rows = [*enumerate(texts), (None, "x"), (2**63 - 1, "")]
    source_df = table(spark, "id bigint, text string", rows)
    files.write_csv(source_df, str(tmp_path))
    assert_rows_equal(files.read_csv(spark, str(tmp_path), source_df.schema), source_df)


def test_csv_types_are_inferred_only_without_a_schema(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("placeId\n007\n")
    assert_rows_equal(files.read_csv(spark, str(tmp_path)), [(7,)])
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path), "placeid string"), [("007",)]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        files.read_csv(spark, str(tmp_path), "customer string").collect()


def test_read_json_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1, "home": {"floor": 2}}\n')
    assert_rows_equal(files.read_json(spark, str(tmp_path)), [((2,), 1)])
    # A deliberately truncated synthetic record.
    (tmp_path / "b.json").write_text('{"id": 2, "ho')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        files.read_json(spark, str(tmp_path), "id bigint").collect()


def test_write_partitioned_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in ([(1, "A"), (2, None)], [(3, "007"), (4, "8")], []):
        files.write_partitioned(
            table(spark, "id int, brand string", rows), str(tmp_path), "brand"
        )
        stored_df = files.read_partitioned(spark, str(tmp_path), "brand")
        assert stored_df.dtypes == [("id", "int"), ("brand", "string")]
        assert_rows_equal(stored_df, rows)


def test_brand_filter_prunes_partitions(spark, tmp_path):
    source_df = table(spark, "id int, brand string", [(1, "A"), (2, "B")])
    filtered_df = files.write_partitioned(source_df, str(tmp_path), "brand").filter(
        "brand = 'A'"
    )
    assert "PartitionFilters: [isnotnull(brand" in get_query_plan(filtered_df)


@pytest.mark.parametrize("brand", ["A", "A/B=50%: é"])
def test_overwrite_partition_leaves_other_partitions_unchanged(spark, tmp_path, brand):
    schema = "id int, brand string"
    path = str(tmp_path)
    files.write_partitioned(table(spark, schema, [(1, brand), (2, "Z")]), path, "brand")
    other_partition_snapshot = snapshot_files(tmp_path / "brand=Z")
    for rows in ([(3, brand)], []):
        files.overwrite_partition(table(spark, schema, rows), path, "brand", brand)
        assert_rows_equal(
            files.read_partitioned(spark, path, "brand"), [*rows, (2, "Z")]
        )
    assert snapshot_files(tmp_path / "brand=Z") == other_partition_snapshot


def test_each_row_is_either_accepted_or_quarantined(spark, tmp_path):
    source_df = table(
        spark, "bad boolean, brand string", [(True, "A"), (False, "A"), (None, "B")]
    )
    result = quarantine.write_with_quarantine(
        source_df, col("bad"), str(tmp_path), "brand"
    )
    assert_rows_equal(result.quarantined, [(True, "A")])
    assert_rows_equal(result.accepted, [(False, "A"), (None, "B")])
    accepted_df = files.read_partitioned(
        spark, quarantine.get_accepted_path(str(tmp_path)), "brand"
    )
    assert_rows_equal(accepted_df, result.accepted)


def test_save_table_overwrites_data_and_schema(spark):
    table_name = f"{catalog.create_scratch_database(spark)}.contacts"
    catalog.save_table(table(spark, "id int, phone string", [(1, "none")]), table_name)
    catalog.save_table(table(spark, "tag string", [("new",)]), table_name)
    assert_rows_equal(spark.sql(f"SELECT * FROM {table_name}"), [("new",)])


def test_query_views_exposes_dataframes_as_named_views(spark):
    query = "SELECT count(*) FROM few JOIN many USING (id)"
    assert_rows_equal(
        catalog.query_views(spark, query, few=spark.range(2), many=spark.range(9)),
        [(2,)],
    )


def test_read_tables_raises_when_no_table_matches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="feed_"):
        read_tables(spark, str(tmp_path), "feed_")
