"""Key management and token maintenance queries. Results never contain key material."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from placevault.analysis import keys
from placevault.jobs.key_lifecycle import erase_keys, migrate_to_gcm, rotate_keys
from placevault.jobs.repair import repair_tokens
from placevault.operators.encryption import decrypt_fields
from placevault.places.schema import (
    BRAND,
    CUSTOMER_ID,
    CUSTOMER_TAG,
    EMAIL,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
    STREET,
)
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.key_store import KeyStore


def key_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the keys to CSV, read them back and return each key's length and fingerprint."""
    return keys.key_fingerprints(
        KeyStore.scratch_copy(Dataset(spark, folder).place_keys).read()
    )


def key_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a key for each place that lacks one, and return the key fingerprints by origin."""
    dataset = Dataset(spark, folder)
    store = KeyStore.scratch_copy(dataset.place_keys)
    records = dataset.feed_rows()
    store.ensure(records)
    return keys.audit_refresh(dataset.place_keys, store.read(), records)


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count published rows and places per brand and key state (usable, unusable or missing)."""
    dataset = Dataset(spark, folder)
    return keys.count_key_states(dataset.published, dataset.place_keys)


def token_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored values that decrypt, and the failures by reason, per place and field."""
    dataset = Dataset(spark, folder)
    return keys.count_token_states(dataset.published, dataset.place_keys)


def key_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encrypt the published table with new keys, and return it decrypted with those keys."""
    dataset = Dataset(spark, folder)
    scratch = ScratchDir(spark)
    old_store = KeyStore.scratch_copy(dataset.place_keys)
    new_store = KeyStore(spark, scratch.path("keys"))
    result = rotate_keys(dataset.published, old_store, new_store, scratch.path("table"))
    rotated_df = result.accepted.withColumn("street_token", col(STREET))
    return decrypt_fields(
        rotated_df, new_store.read(), PLACE_ID, PROTECTED_FIELDS
    ).select(
        PLACE_ID,
        BRAND,
        SERVICES,
        *PROTECTED_FIELDS,
        "n_rotated",
        "n_lost",
        "street_token"
    )


def key_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the keys of places no longer in any feed, and report what decrypts before and after."""
    dataset = Dataset(spark, folder)
    store = KeyStore.scratch_copy(dataset.place_keys)
    erase_keys(store, dataset.feed_rows(), ScratchDir(spark).path("erased"))
    return keys.audit_erasure(dataset.published, dataset.place_keys, store.read())


def token_format_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the stored email tokens to the shorter GCM format, and return each row's status."""
    dataset = Dataset(spark, folder)
    output_path = ScratchDir(spark).path("contacts")
    result = migrate_to_gcm(
        dataset.sealed_contacts, dataset.customer_keys, CUSTOMER_ID, EMAIL, output_path
    )
    new_token = when(col("status") == "migrated", col(EMAIL))
    return result.rows.select(
        CUSTOMER_ID,
        CUSTOMER_TAG,
        "status",
        new_token.alias("new_token"),
        length(new_token).alias("new_token_length"),
    )


def published_token_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt published plaintext values, repair corrupt tokens and return the table decrypted."""
    dataset = Dataset(spark, folder)
    table_path, output_path, quarantine_path = map(
        ScratchDir(spark).path, ("table", "repaired", "quarantine")
    )
    files.write_partitioned(dataset.published, table_path, BRAND)
    store = KeyStore.scratch_copy(dataset.place_keys)
    repaired_df = repair_tokens(
        spark, table_path, store.path, output_path, quarantine_path
    ).table
    with_token_df = repaired_df.withColumn("street_token", col(STREET))
    status_columns = ("street_status", "house_status")
    return decrypt_fields(
        with_token_df, store.read(), PLACE_ID, PROTECTED_FIELDS
    ).select(
        PLACE_ID,
        BRAND,
        POSTAL_CODE,
        SERVICES,
        *status_columns,
        *PROTECTED_FIELDS,
        "street_token"
    )
