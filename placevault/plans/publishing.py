"""Queries that run the publish jobs end to end, then read back and decrypt their output."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placevault.analysis.keys import decrypt_with_key_origin
from placevault.jobs import access, publish
from placevault.jobs.report import JobResult
from placevault.operators.encoding import indicator_columns
from placevault.operators.encryption import decrypt_fields
from placevault.places import long_table
from placevault.places.feed_files import write_json_feeds
from placevault.places.schema import (
    BRAND,
    PARTNERS,
    PLACE,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
)
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.key_store import KeyStore

_Job = Callable[..., JobResult]

_LONG_TABLE_VIEW_COLUMNS = (
    *PLACE,
    "commercialname",
    *PROTECTED_FIELDS,
    "postalcode",
    "province",
    "latitude",
    "longitude",
    SERVICES,
    PARTNERS,
    *long_table.ENTRY_COLUMNS,
    *long_table.ENCODING_COLUMNS,
)


class _SimulatedFailure(Exception):
    """Raised to abort the first run in :func:`publish_restart`."""


def publish_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the classic long table from JSON feed files, and return it decrypted."""
    published_df, keys = _publish_from_json(
        spark, folder, publish.publish_classic_long_table
    )
    decrypted_df = decrypt_fields(
        published_df, keys, PLACE_ID, PROTECTED_FIELDS, tokens_repeat=True
    )
    return decrypted_df.select(*_LONG_TABLE_VIEW_COLUMNS)


def publish_long_table_lossless(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed long table from the delivery lines, and return it decrypted."""
    published_df, keys = _publish_from_lines(
        spark, folder, publish.publish_lossless_long_table
    )
    decrypted_df = decrypt_fields(
        published_df, keys, PLACE_ID, PROTECTED_FIELDS, tokens_repeat=True
    )
    return decrypted_df.select(*_LONG_TABLE_VIEW_COLUMNS)


def publish_place_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per place from the delivery lines, and return it decrypted."""
    return _place_table_view(
        *_publish_from_lines(spark, folder, publish.publish_places)
    )


def publish_feed_place_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per distinct record from JSON feed files, and return it decrypted."""
    return _place_table_view(
        *_publish_from_json(spark, folder, publish.publish_feed_places)
    )


def publish_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure halfway through a publish, resume it and return the table decrypted."""
    dataset = Dataset(spark, folder)
    output_path = ScratchDir(spark).path("table")
    store = KeyStore.scratch_copy(dataset.place_keys)
    middle_brand = list(dataset.feeds)[(len(dataset.feeds) - 1) // 2]

    def fail_on_middle_brand(brand: str) -> None:
        if brand == middle_brand:
            raise _SimulatedFailure

    publish_args = (
        dataset.feeds,
        output_path,
        store,
        "restart-drill",
        fail_on_middle_brand,
    )
    with suppress(_SimulatedFailure):
        publish.publish_resumably(*publish_args)
    published_df = publish.publish_resumably(*publish_args).table
    decrypted_df = decrypt_with_key_origin(
        published_df, dataset.place_keys, store.read()
    )
    return decrypted_df.select(*PLACE, "key_origin", *PROTECTED_FIELDS, POSTAL_CODE)


def publish_pseudonymised_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged feeds, and return a copy with a pseudonym added for each protected field."""
    table_path, output_path = map(ScratchDir(spark).path, ("table", "copy"))
    files.write_partitioned(Dataset(spark, folder).feed_rows(), table_path, BRAND)
    return access.copy_with_pseudonyms(spark, table_path, output_path).select(
        *PLACE,
        *PROTECTED_FIELDS,
        POSTAL_CODE,
        "address.pseudo_streetname",
        "address.pseudo_housenumber",
    )


def published_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count published rows, places and services, per brand and overall, without decrypting."""
    table_path = ScratchDir(spark).path("table")
    files.write_partitioned(Dataset(spark, folder).published, table_path, BRAND)
    return access.describe_long_table(spark, table_path)


def _publish_from_json(
    spark: SparkSession, folder: str, job: _Job
) -> tuple[DataFrame, DataFrame]:
    """Write the feeds as JSON files, run a job on them and return its table and keys."""
    dataset = Dataset(spark, folder)
    output_path, keys_path = map(ScratchDir(spark).path, ("table", "keys"))
    schemas = {brand: feed.schema for brand, feed in dataset.feeds.items()}
    with ScratchDir(spark) as landing_dir:
        source_path = landing_dir.path("feeds")
        write_json_feeds(spark, dataset.feeds, source_path)
        result = job(
            spark,
            source_path,
            output_path,
            keys_path,
            schemas=schemas,
            provinces=dataset.provinces,
        )
    return result.table, KeyStore(spark, keys_path).read()


def _publish_from_lines(
    spark: SparkSession, folder: str, job: _Job
) -> tuple[DataFrame, DataFrame]:
    """Run a job on the delivery lines, and return its table and keys."""
    dataset = Dataset(spark, folder)
    output_path, keys_path, quarantine_path = map(
        ScratchDir(spark).path, ("table", "keys", "quarantine")
    )
    result = job(
        spark,
        dataset.lines_path,
        output_path,
        keys_path,
        quarantine_path,
        provinces=dataset.provinces,
    )
    return result.table, KeyStore(spark, keys_path).read()


def _place_table_view(published_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Decrypt the place table, packing its data-dependent indicator columns into one array."""
    indicators = indicator_columns(published_df).values()
    service_flags = expr(f"array({', '.join(indicators)})").cast("array<int>")
    packed_df = published_df.withColumn("service_flags", service_flags).drop(
        *indicators
    )
    return decrypt_fields(packed_df, keys, PLACE_ID, PROTECTED_FIELDS).select(
        *PLACE,
        "commercialname",
        *PROTECTED_FIELDS,
        "postal_code",
        "province",
        "lat",
        "lon",
        PARTNERS,
        "service_flags",
    )
