"""Tests for repairing a published table. All addresses, keys and corrupt tokens are synthetic."""

from placevault.jobs.publish import encrypt_addresses
from placevault.jobs.repair import repair_tokens
from placevault.sources import files
from placevault.sources.key_store import KeyStore
from tests.support.ciphers import make_test_key, unseal
from tests.support.execution import snapshot_files, read_stored_text
from tests.support.places import STREET_NAME, make_keys_df
from tests.support.rows import assert_rows_equal, table

SCHEMA = (
    "n int, placeid bigint, brand string,"
    " address struct<streetname: string, housenumber: string, postalcode: string>"
)
TRUNCATED_TOKEN = "gAAAAAcut"


def rows(spark, *values):
    return table(
        spark,
        SCHEMA,
        [
            (n, place_id, "A", (street, None, postcode))
            for n, place_id, street, postcode in values
        ],
    )


def test_repair_encrypts_restores_or_quarantines_values_idempotently(
    spark, tmp_path, any_size
):
    store = KeyStore(spark, f"{tmp_path}/keys")
    store.replace(make_keys_df(spark, 1, 2))
    valid_df = rows(
        spark, (0, 1, STREET_NAME, None), (1, 2, "Old", "1000"), (2, 2, "New", "1000")
    )
    invalid_df = rows(
        spark,
        (3, 1, TRUNCATED_TOKEN, None),
        (4, 1, "", None),
        (5, 1, TRUNCATED_TOKEN, "2000"),
        (6, 2, TRUNCATED_TOKEN, "1000"),
        (7, 3, "Keyless", None),
    )
    published_df = encrypt_addresses(valid_df, store.read()).union(invalid_df)
    files.write_partitioned(published_df, f"{tmp_path}/0", "brand")
    key_files_before = snapshot_files(store.path)

    def run_repair(run: int):
        paths = (
            f"{tmp_path}/{run - 1}",
            store.path,
            f"{tmp_path}/{run}",
            f"{tmp_path}/lost{run}",
        )
        return repair_tokens(spark, *paths)

    first_result = run_repair(1)
    assert first_result.counts == {"rows_changed": 5, "rows_quarantined": 3}
    outcomes = [
        (row.street_status, unseal(row.address.streetname, make_test_key(row.placeid)))
        for row in sorted(first_result.table.collect())
    ]
    assert outcomes == [
        *(("intact", street) for street in (STREET_NAME, "Old", "New")),
        ("restored", STREET_NAME),
        ("sealed", ""),
        *[("lost", None)] * 3,
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/lost1").select(*invalid_df.columns)
    assert_rows_equal(quarantined_df, invalid_df.filter("n >= 5"))
    assert STREET_NAME not in read_stored_text(tmp_path)
    assert snapshot_files(store.path) == key_files_before
    assert_rows_equal(
        run_repair(2).table["n", "address"], first_result.table["n", "address"]
    )
