"""Tests for key rotation, key erasure and token format migration. Records and keys are synthetic."""

import pytest

from placevault.jobs import access, customers, key_lifecycle
from placevault.operators.encryption import TokenFormat, decrypt_fields, encrypt_fields
from placevault.places.schema import PLACE_ID, PROTECTED_FIELDS, STREET
from placevault.runtime.scratch import materialise
from placevault.sources.catalog import save_table, create_scratch_database
from placevault.sources.key_store import KeyStore
from placevault.sources.quarantine import get_accepted_path
from tests.support.ciphers import make_test_key, seal
from tests.support.execution import snapshot_files, read_stored_text
from tests.support.places import STREET_NAME, make_feed_df, make_keys_df, record
from tests.support.rows import assert_rows_equal, column, table


def make_branded_feed(spark, *place_ids):
    return make_feed_df(spark, *map(record, place_ids)).selectExpr("*", "'A' AS brand")


@pytest.fixture(scope="module")
def published(spark):
    keys_df = make_keys_df(spark, 1, 2, 3)
    return materialise(
        encrypt_fields(
            make_branded_feed(spark, 1, 2, 3), keys_df, PLACE_ID, PROTECTED_FIELDS
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a key store with no key for place 3 and a key for the unpublished place 9."""
    key_store = KeyStore(spark, str(tmp_path / "keys"))
    key_store.replace(make_keys_df(spark, 1, 2, 9))
    return key_store


def test_rows_without_a_usable_key_are_counted(spark):
    keys_df = make_keys_df(spark, 1, unusable=(2,))
    result = key_lifecycle.encrypt_with_existing_keys(
        make_branded_feed(spark, 1, 2, 3, 3, None), keys_df
    )
    assert result.counts == {"rows_left_out": 4}
    assert column(result.table, PLACE_ID) == [1]


def test_key_rotation_is_idempotent_and_preserves_old_keys(
    spark, published, store, tmp_path
):
    new_store = KeyStore(spark, str(tmp_path / "new-keys"))
    output = str(tmp_path / "rotated")
    old_files = snapshot_files(store.path)
    key_lifecycle.rotate_keys(published, store, new_store, output)
    new_keys = new_store.read().collect()
    rotated = key_lifecycle.rotate_keys(published, store, new_store, output)

    assert snapshot_files(store.path) == old_files
    assert_rows_equal(new_store.read(), new_keys)
    assert_rows_equal(new_store.read().intersect(store.read()), make_keys_df(spark, 9))
    decrypted_df = access.read_in_clear(
        spark, get_accepted_path(output), new_store.path
    )
    assert_rows_equal(
        decrypted_df.select(PLACE_ID, STREET),
        [(1, STREET_NAME), (2, STREET_NAME), (3, None)],
    )
    assert_rows_equal(
        rotated.quarantined.select(published.columns), published.filter("placeid = 3")
    )
    assert STREET_NAME not in read_stored_text(tmp_path)


def test_erased_keys_are_purged_from_storage_and_logged_once(spark, store, tmp_path):
    log_path = str(tmp_path / "erased")
    for n_erased in (2, 0):
        result = key_lifecycle.erase_keys(
            store, make_branded_feed(spark, 1, 1, None), log_path
        )
        assert result.counts == {"keys_erased": n_erased}
    assert sorted(column(result.table, PLACE_ID)) == [2, 9]
    assert_rows_equal(store.read(), make_keys_df(spark, 1))
    assert make_test_key(2) not in read_stored_text(tmp_path)


def test_tokens_that_fail_migration_are_quarantined_unchanged(
    published, store, tmp_path
):
    output = str(tmp_path / "migrated")
    migrated = key_lifecycle.migrate_to_gcm(
        published, store.read(), PLACE_ID, STREET, output
    )
    decrypted_df = decrypt_fields(
        migrated.accepted,
        store.read(),
        PLACE_ID,
        [STREET],
        token_format=TokenFormat.GCM,
    )
    assert column(decrypted_df, STREET) == [STREET_NAME] * 2
    assert_rows_equal(
        migrated.quarantined,
        published.filter("placeid = 3").selectExpr("*", "'no_key'"),
    )
    assert STREET_NAME not in read_stored_text(output)


def test_pseudonymized_export_contains_no_address_key_or_salt(
    published, store, tmp_path
):
    export_df = access.export_pseudonymized(
        published, store.read(), "pepper", str(tmp_path / "copy")
    )
    assert_rows_equal(export_df.groupBy(STREET).count().select("count"), [(2,), (1,)])
    stored_text = read_stored_text(tmp_path / "copy")
    assert not any(
        secret in stored_text
        for secret in (STREET_NAME, make_test_key(1), "pepper", "gAAAA")
    )


def test_email_encryption_round_trips_through_catalog_tables(spark):
    database = create_scratch_database(spark)
    keys_df = save_table(
        make_keys_df(spark, 1).toDF("id", "encryption_key"), f"{database}.keys"
    )
    contacts_df = table(
        spark, "id bigint, email string", [(1, "a@mail.example"), (1, None), (2, "b")]
    )
    result = customers.encrypt_emails(contacts_df, keys_df, f"{database}.contacts")
    assert result.counts == {"rows_written": 2, "rows_left_out": 1}
    assert result.table.columns == contacts_df.columns
    assert "a@mail.example" not in column(result.table, "email")
    decrypted_df = customers.decrypt_emails(
        spark, f"{database}.contacts", f"{database}.keys"
    )
    assert_rows_equal(decrypted_df, [(1, "a@mail.example", "ok"), (1, None, "null")])


def test_reads_table_and_keys_from_another_fernet_implementation(spark, tmp_path):
    key = make_test_key(1)
    (tmp_path / "keys.csv").write_text(f"placeId,encryption_key\n1,{key}\n")
    address = tuple(seal(text, key, bytes(16)) for text in ("7", STREET_NAME))
    schema = "placeId bigint, address struct<houseNumber: string, streetName: string>"
    table(spark, schema, [(1, address)]).write.parquet(f"{tmp_path}/table/brand=A")
    decrypted_df = access.read_in_clear(
        spark, f"{tmp_path}/table", f"{tmp_path}/keys.csv"
    )
    assert_rows_equal(decrypted_df, [(1, ("7", STREET_NAME), "A", 0)])
