"""Tests for ingesting and merging brand feeds. All records and corrupt lines are synthetic."""

import pytest

from placevault.jobs import intake, refresh
from placevault.places.deliveries import split_into_arrival_batches
from placevault.places.feeds import merge_feeds
from placevault.places.schema import RECORD_SCHEMA
from placevault.sources import files
from tests.support.execution import records_moved, snapshot_files
from tests.support.places import make_feed_df, line, lines, record, write_json_lines
from tests.support.rows import assert_rows_equal, column, table

QUARANTINE_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    '{"placeId": 1': "malformed",
    '{"placeId": 1} {"placeId": 2}': "malformed",
    '[{"placeId": 1}]': "not_object",
    "null": "not_object",
    '{"placeid": 1}': "no_id",
    '{"placeId": 1, "placeId": null}': "no_id",
    '{"placeId": "1"}': "bad_id",
    '{"placeId": 1.0}': "bad_id",
    '{"placeId": 9223372036854775808}': "bad_id",
}


@pytest.fixture
def feeds(spark):
    closure_rows = [
        (7, ["closed in May", "and June"]),
        (7, ["closed in May", "and June"]),
    ]
    return {
        "A": make_feed_df(spark, record(1), record(1), record(2), record(2, "n/a")),
        "B": table(
            spark, "placeid bigint, temporaryclosures array<string>", closure_rows
        ),
    }


@pytest.fixture
def mixed_lines(spark):
    return lines(
        spark, *map(line, range(20), QUARANTINE_REASONS), line(99, record(1), brand="B")
    )


def test_conform_feeds_counts_discarded_text_closures(feeds):
    result = intake.conform_feeds(feeds)
    assert result.counts == {"text_closures_discarded": 4}
    assert (
        result.table.drop("brand").schema.simpleString() == RECORD_SCHEMA.simpleString()
    )


def test_validate_feeds_deduplicates_and_quarantines_invalid_records(
    spark, feeds, tmp_path
):
    result = intake.validate_feeds(feeds, str(tmp_path))
    assert_rows_equal(
        result.accepted.select(RECORD_SCHEMA.names),
        make_feed_df(spark, record(1), record(2)),
    )
    quarantined_df = result.quarantined.selectExpr(
        "placeid", "size(problems)", "closure_notes"
    )
    assert_rows_equal(
        quarantined_df, [(2, 1, None), (7, 5, ["closed in May", "and June"])]
    )


def test_ingest_lines_stores_valid_records_and_quarantine_reasons(
    spark, mixed_lines, tmp_path
):
    result = intake.ingest_lines(mixed_lines, str(tmp_path))
    assert_rows_equal(
        result.accepted.select(RECORD_SCHEMA.names), make_feed_df(spark, record(1))
    )
    assert_rows_equal(
        result.quarantined.select("payload", "reason"), QUARANTINE_REASONS.items()
    )


def test_quarantine_lines_counts_every_line(mixed_lines, tmp_path):
    result = intake.quarantine_lines(mixed_lines, str(tmp_path))
    assert_rows_equal(result.breakdown, [("A", 0, 11), ("B", 1, 0)])
    assert result.counts == {"accepted": 1, "rejected": 11}


def test_quarantine_lines_handles_high_brand_cardinality(spark, tmp_path):
    lines_df = lines(
        spark, *(line(n, '{"placeId":1}', brand=f"B{n}") for n in range(10_001))
    )
    assert intake.quarantine_lines(lines_df, str(tmp_path)).breakdown.count() == 10_001


def test_load_feeds_counts_and_quarantines_corrupt_lines(spark, tmp_path):
    source = write_json_lines(tmp_path / "feeds", a=[record(1), "text"], b=[record(2)])
    result = intake.load_feeds(spark, source, f"{tmp_path}/out", f"{tmp_path}/damaged")
    assert_rows_equal(
        result.table.drop("brand"), make_feed_df(spark, record(1), record(2))
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/damaged"), [('"text"', "A")])
    assert_rows_equal(result.breakdown, [("A", 1, 1), ("B", 1, 0)])


def test_load_feeds_writes_quarantine_without_rescanning_valid_records(spark, tmp_path):
    source = write_json_lines(tmp_path / "feeds", a=[*map(record, range(1000)), "text"])
    with records_moved(spark) as metrics:
        result = intake.load_feeds(
            spark, source, f"{tmp_path}/out", f"{tmp_path}/damaged"
        )
    assert result.counts == {"loaded": 1000, "damaged": 1}
    # Each record is read three times: to parse it, to partition it by brand and to count it.
    assert metrics["read"] < 3 * 1000 + 20


@pytest.mark.parametrize(
    ("sent", "ids", "damaged"),
    [
        (
            [
                '{"placeId": 1}',
                '{"placeId": null}',
                "{}",
                "null",
                '{"placeId": 2',
                " \t",
            ]
            * 2,
            [1, None, None] * 2,
            ["null", '{"placeId": 2'] * 2,
        ),
        (['{"placeId": 1}'], [1], []),
        (["[]"], [], ["[]"]),
        (["", " "], [], []),
    ],
    ids=["odd and repeated lines", "no damage", "only damage", "no line"],
)
def test_each_non_blank_line_is_loaded_or_quarantined(
    spark, tmp_path, sent, ids, damaged
):
    source, output, quarantine = (
        f"{tmp_path}/{name}" for name in ("feeds", "out", "damaged")
    )
    (tmp_path / "feeds").mkdir()
    (tmp_path / "feeds" / "007.json").write_text("\n".join(sent))
    result = intake.load_feeds(spark, source, output, quarantine, strict=True)
    assert result.counts == {"loaded": len(ids), "damaged": len(damaged)}
    loaded_df = files.read_partitioned(spark, output, "brand")
    assert loaded_df.columns == [*RECORD_SCHEMA.names, "brand"]
    assert_rows_equal(
        loaded_df.select("placeid", "brand"), [(place_id, "007") for place_id in ids]
    )
    quarantined_df = files.read_partitioned(spark, quarantine, "brand")
    assert_rows_equal(quarantined_df, [(text, "007") for text in damaged])


def test_merge_shuffles_only_the_incoming_batch(spark, tmp_path, nothing_is_small):
    snapshot = refresh.PlaceSnapshot(spark, str(tmp_path))
    snapshot.load_snapshot({"A": spark.range(20_000).toDF("placeid")})
    with records_moved(spark) as metrics:
        snapshot.merge(lines(spark, *(line(n, record(n)) for n in range(300))))
    assert metrics["shuffled"] < 5 * 300


@pytest.mark.parametrize(
    ("days", "n_waves"), [([3, 1, 1, 2, 4, 4], 3), ([1, 1], 2), ([], 2), ([1], 1)]
)
def test_batches_contain_each_line_once_in_arrival_order(spark, days, n_waves):
    batches = split_into_arrival_batches(
        lines(spark, *(line(day, None, day) for day in days)), n_waves
    )
    assert [
        day for batch in batches for day in sorted(column(batch, "line_id"))
    ] == sorted(days)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_is_idempotent_and_order_independent(spark, feeds, tmp_path, order):
    batches = [
        lines(
            spark,
            line(1, record(2, "2000"), day=2),
            line(2, record(5, "1000")),
            line(3, "x"),
        ),
        lines(spark, line(4, record(2, "3000")), line(5, record(5, address=None))),
    ]
    snapshot = refresh.PlaceSnapshot(spark, str(tmp_path))
    snapshot.load_snapshot(feeds)
    for batch_idx in (*order, order[0]):
        snapshot.merge(batches[batch_idx])
    assert_rows_equal(
        snapshot.read().select("placeid", "action", "line_id", "address.postalcode"),
        [
            (1, "kept", None, "1000"),
            (2, "updated", 1, "2000"),
            (5, "inserted", 5, None),
            (7, "kept", None, None),
        ],
    )


def test_republish_brand_preserves_schema_and_other_partitions(spark, feeds, tmp_path):
    before_df = files.write_partitioned(merge_feeds(feeds), str(tmp_path), "brand")
    brand_b_files = snapshot_files(tmp_path / "brand=B")
    lines_df = lines(spark, line(1, record(5)), line(2, record(6), brand="B"))
    after_df = refresh.republish_brand(lines_df, str(tmp_path), "A")
    assert after_df.schema == before_df.schema
    assert_rows_equal(
        after_df.select("brand", "placeid"), [("A", 5), ("B", 7), ("B", 7)]
    )
    assert snapshot_files(tmp_path / "brand=B") == brand_b_files
