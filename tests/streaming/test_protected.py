"""Tests for the batch reads and writes of ProtectedStream.

All records, keys and malformed lines are synthetic.
"""

import pytest

from placevault.operators.encryption import decrypt_fields
from placevault.places.schema import PLACE_ID, PROTECTED_FIELDS, STREET
from placevault.sources.key_store import KeyStore
from placevault.streaming.loading import ProtectedStream
from tests.support.execution import records_moved, read_stored_text
from tests.support.places import STREET_NAME, make_keys_df, line, lines, record
from tests.support.rows import assert_rows_equal, column


@pytest.fixture
def store(spark):
    return KeyStore.scratch_copy(make_keys_df(spark, 1, unusable=(2,)))


@pytest.fixture
def job(spark, tmp_path, store):
    return ProtectedStream(spark, str(tmp_path / "output"), store)


def test_parsed_batch_is_cached_before_key_lookup(spark, tmp_path, job, monkeypatch):
    original_keys_for = KeyStore.keys_for
    rows_read = []

    def keys_for_spy(store, batch_df):
        with records_moved(spark) as metrics:
            batch_df.count()
        rows_read.append(metrics["read"])
        return original_keys_for(store, batch_df)

    monkeypatch.setattr(KeyStore, "keys_for", keys_for_spy)
    input_df = lines(spark, *(line(n, record(n)) for n in range(1000)))
    assert job.replay(input_df, str(tmp_path / "inbox"), n_waves=1).count() == 1000
    # Spark counts a whole block of cached rows as one record.
    assert len(rows_read) == 1 and rows_read[0] < 500


def test_writes_each_edge_case_and_duplicate_line_once(
    spark, tmp_path, job, store, any_size
):
    payloads = [
        record(1),
        record(1),
        record(2),
        record(3),
        record(3, address=None),
        record(None),
        None,
    ]
    batch_df = lines(spark, *map(line, range(7), payloads), line(0, record(1)))
    published_df = job.replay(batch_df, str(tmp_path / "inbox"), n_waves=1)
    decrypted_df = decrypt_fields(
        published_df, store.read(), PLACE_ID, PROTECTED_FIELDS
    )
    expected = [*((n, STREET_NAME) for n in (0, 0, 1, 3)), (2, None), (4, None)]
    assert_rows_equal(decrypted_df.select("line_id", STREET), expected)
    assert_rows_equal(
        job.quarantine().select("line_id", "reason"), [(5, "no_id"), (6, "empty")]
    )
    assert_rows_equal(column(store.read(), PLACE_ID), [1, 2, 3])
    assert STREET_NAME not in read_stored_text(job.table_path)


def test_empty_batch_adds_no_rows_or_keys(spark, tmp_path, job, store):
    for batch_rows in ([line(1, record(1))], []):
        published_df = job.replay(
            lines(spark, *batch_rows), str(tmp_path / "inbox"), n_waves=1
        )
    assert column(published_df, "line_id") == [1]
    assert_rows_equal(store.read(), make_keys_df(spark, 1, unusable=(2,)))
