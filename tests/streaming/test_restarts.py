"""Tests that streams neither lose nor duplicate lines when a batch is retried after a crash.

All records, keys and malformed lines are synthetic.
"""

from pathlib import Path

import pytest

from placevault.operators.encryption import decrypt_fields
from placevault.places.provinces import belgian_province_lookup, build_province_lookup
from placevault.places.schema import PLACE_ID, PROTECTED_FIELDS, STREET
from placevault.sources.key_store import KeyStore
from placevault.streaming.base import LineStream, read_inbox
from placevault.streaming.loading import DedupStream, IngestStream, ProtectedStream
from placevault.streaming.monitoring import (
    DailyCountsStream,
    LatestPlacesStream,
    UnseenLabelsStream,
)
from tests.support.execution import read_stored_text
from tests.support.places import STREET_NAME, line, lines, record
from tests.support.rows import assert_rows_equal, column, table

LATEST_RECORD = record(
    1, "2000", handoverServices=["DRONE", "PICKUP", "DRONE"], isActive=False
)
FIRST_FILE = [
    line(1, LATEST_RECORD, day=20),
    line(2, f'{{"streetName": "{STREET_NAME}', day=20),
]
LATE_FILE = [
    line(3, LATEST_RECORD, day=20),
    line(4, record(1)),
    line(5, record(2)),
    line(6, None),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_crashes(spark, tmp_path):
    """Run a job on both files, deleting each batch's commit to simulate a crash and force a retry."""

    def run(job: LineStream):
        inbox_path = str(tmp_path / "inbox")
        for batch_id, batch_rows in enumerate([FIRST_FILE, LATE_FILE]):
            lines(spark, *batch_rows).write.parquet(inbox_path, mode="append")
            job.start(read_inbox(spark, inbox_path)).awaitTermination()
            for file_name in (f"{batch_id}", f".{batch_id}.crc"):
                Path(job.checkpoint_path, "commits", file_name).unlink()
            job.start(read_inbox(spark, inbox_path)).awaitTermination()
        return job.table()

    return run


def test_ingest_stream_is_idempotent(spark, output, run_with_crashes):
    job = IngestStream(spark, output, belgian_province_lookup(spark))
    loaded_df = run_with_crashes(job).select("line_id", "province")
    assert_rows_equal(
        loaded_df, [(1, "Antwerpen"), (3, "Antwerpen"), (4, "Brussel"), (5, "Brussel")]
    )
    assert_rows_equal(
        job.quarantine().select("line_id", "reason"), [(2, "malformed"), (6, "empty")]
    )


def test_dedup_stream_is_idempotent(spark, output, run_with_crashes):
    deduplicated_df = run_with_crashes(DedupStream(spark, output)).select(
        "line_id", "payload"
    )
    assert_rows_equal(
        deduplicated_df, [(row[0], row[-1]) for row in FIRST_FILE + LATE_FILE[1:3]]
    )


def test_protected_stream_is_idempotent(spark, tmp_path, output, run_with_crashes):
    store = KeyStore(spark, str(tmp_path / "keys"))
    job = ProtectedStream(spark, output, store)
    decrypted_df = decrypt_fields(
        run_with_crashes(job), store.read(), PLACE_ID, PROTECTED_FIELDS
    )
    assert_rows_equal(
        decrypted_df.select("line_id", STREET), [(n, STREET_NAME) for n in (1, 3, 4, 5)]
    )
    assert sorted(column(store.read(), PLACE_ID)) == [1, 2]
    assert sorted(column(job.quarantine(), "line_id")) == [2, 6]
    assert STREET_NAME not in read_stored_text(output)


def test_latest_places_stream_is_idempotent(spark, output, run_with_crashes):
    places_df = run_with_crashes(
        LatestPlacesStream(spark, output, belgian_province_lookup(spark))
    )
    assert_rows_equal(
        places_df.select(PLACE_ID, "line_id", "services", "n_lines"),
        [(1, 3, ["DRONE", "PICKUP"], 3), (2, 5, ["PICKUP"], 1)],
    )


def test_daily_counts_stream_is_idempotent(spark, output, run_with_crashes):
    counts_df = run_with_crashes(
        DailyCountsStream(spark, output, belgian_province_lookup(spark))
    )
    assert_rows_equal(
        counts_df.selectExpr(
            "day(export_day)", "province", "n_lines", "n_invalid", "n_inactive"
        ),
        [
            (20, "Antwerpen", 2, 0, 2),
            (20, None, 1, 1, 0),
            (1, "Brussel", 2, 0, 0),
            (1, None, 1, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("known", "expected"), [(["PICKUP"], [("DRONE", 2)]), (["PICKUP", "DRONE"], [])]
)
def test_unseen_labels_stream_is_idempotent(
    spark, output, run_with_crashes, known, expected
):
    job = UnseenLabelsStream(spark, output, table(spark, "label string", zip(known)))
    assert_rows_equal(run_with_crashes(job).select("label", "n_lines"), expected)


@pytest.mark.parametrize("job", [IngestStream, LatestPlacesStream, DailyCountsStream])
def test_handles_hundreds_of_overlapping_province_ranges(spark, tmp_path, output, job):
    ranges = [(n, f"P{n}", 1000 + 10 * n, 1025 + 10 * n) for n in range(300)]
    schema = "range_no int, province string, lo int, hi int"
    province_lookup = build_province_lookup(table(spark, schema, ranges))
    expected = {"999": None, "1025": "P0", "1026": "P1", "2500": "P148", "4015": "P299"}
    input_df = lines(
        spark, *(line(n, record(n, code)) for n, code in enumerate(expected))
    )
    result_df = job(spark, output, province_lookup).replay(
        input_df, str(tmp_path / "inbox"), n_waves=1
    )
    assert_rows_equal(column(result_df, "province"), expected.values())


def test_batch_can_span_any_number_of_export_days(spark, output):
    job = DedupStream(spark, output)
    for day in ("1969-12-31", "1980-01-01"):
        Path(job.table_path, f"export_day={day}").mkdir(parents=True)
    batch_df = spark.range(10_001).selectExpr(
        "date_from_unix_date(int(id)) AS export_day"
    )
    assert job._stored_days(batch_df) == [f"{job.table_path}/export_day=1980-01-01"]
