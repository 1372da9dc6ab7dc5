"""Queries that encrypt personal data and serve decrypted, brand-scoped or masked views of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length

from placevault.jobs import access
from placevault.jobs.customers import encrypt_emails, decrypt_emails
from placevault.jobs.key_lifecycle import encrypt_with_existing_keys
from placevault.operators.encryption import (
    TokenFormat,
    decrypt_fields,
    dedup_encrypted,
    encrypt_fields,
)
from placevault.places.feeds import filter_with_place_id
from placevault.places.schema import (
    BRAND,
    CITY,
    CLOSURES,
    CUSTOMER_ID,
    CUSTOMER_TAG,
    EMAIL,
    HOURS,
    HOUSE_NUMBER,
    PARTNERS,
    PLACE,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
    STREET,
)
from placevault.places.views import brand_scoped_view, masked_view
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.threads import run_concurrently
from placevault.sources import files
from placevault.sources.catalog import save_table, create_scratch_database
from placevault.sources.key_store import KeyStore


def encrypt_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that have a usable key, with street and house number Fernet-encrypted."""
    dataset = Dataset(spark, folder)
    encrypted_df = encrypt_with_existing_keys(
        dataset.feed_rows(), dataset.place_keys
    ).table
    return _with_token_lengths(encrypted_df).select(
        *PLACE,
        col(STREET).alias("street_token"),
        col(HOUSE_NUMBER).alias("house_token"),
        "street_token_length",
        "house_token_length",
        POSTAL_CODE,
        CITY,
    )


def address_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt addresses with new Fernet keys, then decrypt them using only the stored data."""
    return _run_round_trip(spark, folder, TokenFormat.FERNET)


def gcm_address_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Run the address encryption round trip with the shorter AES-256-GCM tokens."""
    return _run_round_trip(spark, folder, TokenFormat.GCM)


def authorised_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published table with addresses decrypted, as a user with key file access would."""
    dataset = Dataset(spark, folder)
    table_path, keys_path = map(ScratchDir(spark).path, ("table", "keys"))
    run_concurrently(
        spark,
        lambda: files.write_partitioned(dataset.published, table_path, BRAND),
        lambda: KeyStore(spark, keys_path).replace(dataset.place_keys),
    )
    return access.read_in_clear(spark, table_path, keys_path).select(
        PLACE_ID,
        BRAND,
        *PROTECTED_FIELDS,
        "n_unopened",
        POSTAL_CODE,
        CITY,
        SERVICES,
        PARTNERS,
        f"{HOURS}_date",
    )


def brand_scoped_read(
    spark: SparkSession, folder: str, brands: tuple[str, ...] = ("AVREL", "DORSK")
) -> DataFrame:
    """Return all published rows, with addresses decrypted only for the given brands."""
    dataset = Dataset(spark, folder)
    view = brand_scoped_view(dataset.published, dataset.place_keys, brands)
    return view.select(
        PLACE_ID, BRAND, "authorised", *PROTECTED_FIELDS, POSTAL_CODE, SERVICES
    )


def masked_address_view(spark: SparkSession, folder: str) -> DataFrame:
    """Mask the address, exact coordinates and route destination for unauthorised feed readers."""
    return masked_view(Dataset(spark, folder).feed_rows()).select(
        *PLACE,
        isnotnull("address").alias("has_address"),
        *PROTECTED_FIELDS,
        POSTAL_CODE,
        CITY,
        "lat_cell",
        "lon_cell",
        "routeurl",
    )


def salted_address_pseudonyms(
    spark: SparkSession, folder: str, salt: str = "release-7"
) -> DataFrame:
    """Export the published table with deterministic salted pseudonyms instead of random tokens."""
    dataset = Dataset(spark, folder)
    output_path = ScratchDir(spark).path("copy")
    return access.export_pseudonymized(
        dataset.published, dataset.place_keys, salt, output_path
    ).select(
        PLACE_ID,
        BRAND,
        POSTAL_CODE,
        col(STREET).alias("pseudo_streetname"),
        col(HOUSE_NUMBER).alias("pseudo_housenumber"),
    )


def sealed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate published rows, including those that differ only in their randomised tokens."""
    dataset = Dataset(spark, folder)
    deduped_df = dedup_encrypted(
        dataset.published, dataset.place_keys, PLACE_ID, PROTECTED_FIELDS
    )
    return files.write_partitioned(
        deduped_df, ScratchDir(spark).path("table"), BRAND
    ).select(
        PLACE_ID,
        BRAND,
        SERVICES,
        PARTNERS,
        f"{CLOSURES}_from",
        f"{HOURS}_date",
        "n_copies",
        col(STREET).alias("street_token"),
    )


def customer_email_protect(spark: SparkSession, folder: str) -> DataFrame:
    """Save the contacts that have a usable key as a catalog table with encrypted emails."""
    dataset = Dataset(spark, folder)
    table_name = f"{create_scratch_database(spark)}.contacts"
    return encrypt_emails(
        dataset.contacts, dataset.customer_keys, table_name
    ).table.select(
        CUSTOMER_ID,
        CUSTOMER_TAG,
        col(EMAIL).alias("email_token"),
        length(EMAIL).alias("token_length"),
    )


def customer_email_reveal(spark: SparkSession, folder: str) -> DataFrame:
    """Save the encrypted contacts and their keys as catalog tables, then decrypt the emails."""
    dataset = Dataset(spark, folder)
    database = create_scratch_database(spark)
    save_table(dataset.sealed_contacts, f"{database}.contacts")
    save_table(dataset.customer_keys, f"{database}.keys")
    decrypted_df = decrypt_emails(spark, f"{database}.contacts", f"{database}.keys")
    return decrypted_df.select(CUSTOMER_ID, EMAIL, CUSTOMER_TAG, "status")


def _run_round_trip(
    spark: SparkSession, folder: str, token_format: TokenFormat
) -> DataFrame:
    scratch = ScratchDir(spark)
    feed_df = filter_with_place_id(Dataset(spark, folder).feed_rows()).select(
        *PLACE, "address"
    )
    store = KeyStore(spark, scratch.path("keys"))
    store.renew(feed_df)
    keys = store.read()
    encrypted_df = encrypt_fields(
        feed_df, keys, PLACE_ID, PROTECTED_FIELDS, token_format=token_format
    )
    stored_df = _with_token_lengths(scratch.materialise(encrypted_df))
    decrypted_df = decrypt_fields(
        stored_df, keys, PLACE_ID, PROTECTED_FIELDS, token_format=token_format
    )
    return decrypted_df.select(
        *PLACE, "street_token_length", "house_token_length", *PROTECTED_FIELDS, CITY
    )


def _with_token_lengths(encrypted_df: DataFrame) -> DataFrame:
    return encrypted_df.withColumns(
        {
            "street_token_length": length(STREET),
            "house_token_length": length(HOUSE_NUMBER),
        }
    )
