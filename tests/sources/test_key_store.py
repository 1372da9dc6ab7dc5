"""Check that the key store never accidentally loses or modifies a key. All keys are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from placevault.sources import files
from placevault.sources.key_store import KeyStore
from tests.support.ciphers import key_bytes, make_test_key
from tests.support.execution import records_moved, snapshot_files, read_stored_text
from tests.support.places import make_keys_df
from tests.support.rows import assert_rows_equal, table


@pytest.fixture
def store(spark, tmp_path):
    return KeyStore(spark, str(tmp_path / "keys"))


def make_places_df(spark, *place_ids):
    return table(spark, "placeid bigint", zip(place_ids))


def test_ensure_adds_only_missing_keys(spark, store):
    store.replace(make_keys_df(spark, 1, 9, unusable=(2,)))
    assert store.ensure(make_places_df(spark, 1, 2, 3, 3, None)) == 1
    stored_df = store.read()
    assert_rows_equal(
        stored_df.filter("placeid != 3"), make_keys_df(spark, 1, 9, unusable=(2,))
    )
    assert stored_df.count() == 4
    assert key_bytes(dict(stored_df.collect())[3])

    snapshot = snapshot_files(store.path)
    assert store.ensure(make_places_df(spark, 1, 2, 3)) == 0
    assert snapshot_files(store.path) == snapshot


def test_empty_store_is_readable(spark, store):
    assert not store.exists()
    assert store.ensure(make_places_df(spark, None)) == 0
    assert store.read().isEmpty()


def test_renew_deletes_old_keys_and_stores_each_new_key_once(spark, store, tmp_path):
    store.replace(make_keys_df(spark, 1, 2))
    store.renew(make_places_df(spark, 1, 1))
    [(place_id, key)] = store.read().collect()
    assert place_id == 1
    assert make_test_key(1) not in read_stored_text(tmp_path)
    assert read_stored_text(tmp_path).count(key) == 1


def test_adopt_is_idempotent_and_preserves_existing_keys(spark, store):
    store.replace(make_keys_df(spark, 1))
    for _ in range(2):
        store.adopt(make_keys_df(spark, 2, unusable=(1,)))
    assert_rows_equal(store.read(), make_keys_df(spark, 1, 2))


@pytest.mark.parametrize(
    ("failing", "survivors"), [("keys.standby", (1, 2)), ("keys", (2,))]
)
def test_failed_rewrite_is_rolled_back_or_completed(
    spark, store, monkeypatch, failing, survivors
):
    store.replace(make_keys_df(spark, 1, 2))
    original_write_csv = files.write_csv

    def write_or_fail(df, path):
        failing_predicate = raise_error("executor lost").isNull()
        original_write_csv(
            df.filter(failing_predicate) if Path(path).name == failing else df, path
        )

    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(files, "write_csv", write_or_fail)
        store.remove(make_places_df(spark, 1))
    snapshot_after_failure = snapshot_files(Path(store.path).parent)
    assert_rows_equal(store.read(), make_keys_df(spark, *survivors))
    assert snapshot_files(Path(store.path).parent) == snapshot_after_failure

    assert store.ensure(make_places_df(spark, 2, 3)) == 1
    assert_rows_equal(
        store.read().filter("placeid != 3"), make_keys_df(spark, *survivors)
    )


def test_manually_restored_key_files_are_not_treated_as_failed_rewrite(spark, store):
    for _ in range(2):
        store.replace(make_keys_df(spark, 1))
    Path(store.path, "_SUCCESS").unlink()
    assert store.ensure(make_places_df(spark, 1)) == 0
    assert_rows_equal(store.read(), make_keys_df(spark, 1))


def test_ensure_rejects_multiple_keys_for_one_id(spark, store):
    store.replace(make_keys_df(spark, 1, unusable=(1,)))
    with pytest.raises(ValueError, match="several keys for one placeid"):
        store.ensure(make_places_df(spark, 2))


def test_string_ids_preserve_leading_zeros(spark, tmp_path):
    store = KeyStore(spark, str(tmp_path), "branch", "string")
    assert store.ensure(table(spark, "branch string", [("007",), ("7",)])) == 2
    assert_rows_equal(store.read().select("branch"), [("007",), ("7",)])


def test_keys_for_scans_store_once_and_shuffles_only_batch_ids(
    spark, store, nothing_is_small
):
    store.ensure(spark.range(20_000).toDF("placeid"))
    with records_moved(spark) as metrics, store.keys_for(
        make_places_df(spark, 1, 2, -3, None)
    ) as keys_df:
        returned_keys = keys_df.collect()
    assert 20_000 <= metrics["read"] < 20_100 and metrics["shuffled"] < 30
    assert_rows_equal(returned_keys, store.read().filter("placeid IN (1, 2, -3)"))


def test_keys_for_compacts_batch_directories_without_changing_keys(spark, store):
    returned_keys = set()
    for place_id in range(7):
        with store.keys_for(
            make_places_df(spark, 0, place_id), merge_after=2
        ) as keys_df:
            returned_keys.update(keys_df.collect())
        assert len(list(Path(store.path).glob("*/"))) <= 2
    assert len(returned_keys) == 7
    assert_rows_equal(store.read(), returned_keys)
