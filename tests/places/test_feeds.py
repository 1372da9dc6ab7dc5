"""Tests for feed discovery and merging. All records are synthetic."""

import gzip
import json

import pytest
from pyspark.errors import SparkRuntimeException

from placevault.places.feed_files import read_json_feeds
from placevault.places.feeds import filter_feeds_with_lists, merge_feeds
from placevault.places.schema import CLOSURES, JSON_RECORD_SCHEMA, SERVICES
from tests.support.places import make_feed_df, record, write_json_lines
from tests.support.rows import assert_rows_equal, table


def test_brand_is_derived_from_file_or_directory_name(spark, tmp_path):
    write_json_lines(tmp_path / "d-mart", part1=[record(4)], part2=[record(5)])
    (tmp_path / "a-stores.json").write_text(json.dumps([record(1), record(2)]))
    (tmp_path / "b.jsonl.gz").write_bytes(gzip.compress(json.dumps(record(3)).encode()))
    for ignored_file in ("notes.txt", "_SUCCESS", ".c.json"):
        (tmp_path / ignored_file).write_text("no feed")
    merged_df = merge_feeds(read_json_feeds(spark, str(tmp_path))).select(
        "brand", "placeid"
    )
    assert_rows_equal(
        merged_df, [("A", 1), ("A", 2), ("B", 3), ("D-MART", 4), ("D-MART", 5)]
    )


@pytest.mark.parametrize("names", [[], ["a-north", "a-south"]])
def test_read_json_feeds_rejects_no_feeds_or_duplicate_brands(spark, tmp_path, names):
    feed_dir = write_json_lines(tmp_path, **dict.fromkeys(names, [record(1)]))
    with pytest.raises(ValueError, match="exactly one"):
        read_json_feeds(spark, feed_dir)


def test_merge_result_is_same_for_inferred_and_explicit_schemas(spark, tmp_path):
    records = [record(1, ensign=None, geoCoordinates={"latitude": 50}), {"placeId": 2}]
    feed_dir = write_json_lines(tmp_path, a=records)
    for schemas in (None, {"A": JSON_RECORD_SCHEMA}):
        merged_df = merge_feeds(read_json_feeds(spark, feed_dir, schemas))
        assert_rows_equal(merged_df.drop("brand"), make_feed_df(spark, *records))


def test_filter_feeds_with_lists_detects_array_columns_from_schema(spark, tmp_path):
    structured_record = record(1, temporaryClosures=[{"from": "2025-03-01"}])
    free_text_record = {"placeId": 2, "temporaryClosures": ["closed in May"]}
    feeds = read_json_feeds(
        spark,
        write_json_lines(
            tmp_path, periods=[structured_record], notes=[free_text_record]
        ),
    )
    assert (
        list(filter_feeds_with_lists(feeds, CLOSURES))
        == list(filter_feeds_with_lists(feeds, SERVICES))
        == ["PERIODS"]
    )


def test_merge_feeds_raises_on_column_type_mismatch(spark):
    mistyped_df = table(spark, "placeid bigint, address string", [(1, "Straat 1")])
    with pytest.raises(SparkRuntimeException, match="address holds string"):
        merge_feeds({"A": mistyped_df}).collect()
