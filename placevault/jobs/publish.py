"""Publish places as Parquet partitioned by brand, with street and house number encrypted.

Keys are always persisted and read back before any data that depends on them is written.
Intermediate tables contain plaintext addresses, so they are stored in scratch directories that are
deleted when the job ends.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    when,
    zeroifnull,
)

from placevault.jobs.report import JobResult, report
from placevault.operators.dedup import latest_per_key
from placevault.operators.encryption import (
    attach_keys,
    encrypt_fields,
    encrypt_with_attached_key,
)
from placevault.operators.ranges import RangeTable
from placevault.places import long_table
from placevault.places.deliveries import (
    RECENCY_ORDER,
    is_invalid,
    read_lines,
    validate_lines,
)
from placevault.places.feed_files import FeedFiles
from placevault.places.feeds import (
    CLOSURE_NOTES,
    Feeds,
    prepare_for_dedup,
    distinct_records,
    filter_with_place_id,
    merge_feeds,
)
from placevault.places.place_table import build_place_rows, with_service_indicators
from placevault.places.provinces import (
    belgian_province_lookup,
    with_classic_province,
    with_province,
)
from placevault.places.schema import (
    BRAND,
    DELIVERY_LINE_SCHEMA,
    HOURS,
    PLACE_ID,
    PLACE_KEY,
    PROTECTED_FIELDS,
    RECORD_SCHEMA,
)
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import use_concurrent_writers
from placevault.runtime.threads import run_concurrently
from placevault.sources import files
from placevault.sources.key_store import KeyStore
from placevault.sources.switchover import EncryptedTable


def publish_classic_long_table(
    spark: SparkSession,
    source: str,
    output: str,
    keys: str,
    *,
    schemas: Mapping[str, files.Schema] | None = None,
    provinces: RangeTable | None = None,
    keep_keys: bool = False,
    quarantine: str | None = None,
) -> JobResult:
    """Publish the long table from one JSON feed per brand, using the classic rules.

    An existing table and its keys are replaced only after the new table and keys are fully written.

    Args:
        source: directory containing one JSON Lines file or subdirectory per brand.
        output: path of the published table, which is overwritten.
        keys: path of the key store. Keys are regenerated unless ``keep_keys`` is set.
        schemas: schema per brand, which determines the array fields of its feed. Inferred from the
            data if omitted.
        provinces: postal code ranges. Defaults to Belgium's.
        quarantine: path that malformed lines are appended to. They may contain addresses, so it
            defaults to ``<keys>.damaged``, next to the key store.
    """
    with ScratchDir(spark) as scratch, EncryptedTable(
        spark, output, keys, BRAND
    ).replacement() as staged:
        (staging_path, store), old_store = staged, KeyStore(spark, keys)

        def store_keys() -> None:
            if keep_keys and old_store.exists():
                store.replace(old_store.read())
                store.ensure(blocks)
            else:
                store.renew(blocks)

        parsed = _parse_feeds(spark, source, output, keys, quarantine, schemas, scratch)
        blocks = long_table.build_classic_blocks(parsed.feeds, scratch)
        services, _, (rows_merged, rows_written) = run_concurrently(
            spark,
            lambda: long_table.fit_service_vocabulary(blocks),
            store_keys,
            lambda: long_table.count_rows(blocks),
        )
        encrypted = encrypt_addresses(filter_with_place_id(blocks), store.read())
        enriched = with_classic_province(
            encrypted, provinces or belgian_province_lookup(spark)
        )
        rows = long_table.expand_classic_blocks(enriched, services)
        _write_long_table(rows, staging_path)
    counts = {
        **parsed.counts(),
        "rows_merged": rows_merged,
        "rows_written": rows_written,
    }
    return report(
        "classic long table", spark.read.schema(rows.schema).parquet(output), **counts
    )


def publish_feed_places(
    spark: SparkSession,
    source: str,
    output: str,
    keys: str,
    *,
    schemas: Mapping[str, files.Schema] | None = None,
    provinces: RangeTable | None = None,
    quarantine: str | None = None,
) -> JobResult:
    """Publish the place table from one JSON feed per brand, with one row per distinct record.

    See :func:`publish_classic_long_table` for the arguments. Existing keys are always preserved.
    A record without an id cannot have a key, so its street and house number are set to null.
    """
    with ScratchDir(spark) as scratch:
        parsed = _parse_feeds(spark, source, output, keys, quarantine, schemas, scratch)
        records = scratch.materialise(distinct_records(parsed.feeds).drop(HOURS))
        return _write_places(records, output, keys, provinces, **parsed.counts())


def publish_lossless_long_table(
    spark: SparkSession,
    source: str,
    output: str,
    keys: str,
    quarantine: str,
    *,
    provinces: RangeTable | None = None,
) -> JobResult:
    """Publish the typed long table from each place's latest line, without data loss or duplicates.

    Args:
        source: path of a Parquet table of delivery lines.
        output: path of the published table, which is overwritten.
        keys: path of the key store. A key is added for each new place.
        quarantine: path of the table of invalid lines, which is overwritten.
        provinces: postal code ranges. Defaults to Belgium's.
    """
    filesystem.require_disjoint_paths(spark, source, output, keys, quarantine)
    store = _recover_key_store(spark, output, keys)
    with ScratchDir(spark) as scratch:
        records, counts = _load_latest(
            spark, source, RECORD_SCHEMA.names, quarantine, scratch
        )
        blocks = long_table.build_lossless_blocks(records)
        services, counts["keys_added"] = run_concurrently(
            spark,
            lambda: long_table.fit_service_vocabulary(blocks),
            lambda: store.ensure(records),
        )
        encrypted = encrypt_addresses(blocks, store.read())
        enriched = with_province(encrypted, provinces or belgian_province_lookup(spark))
        table = _write_long_table(
            long_table.expand_lossless_blocks(enriched, services), output
        )
    return report("lossless long table", table, **counts, rows_written=table.count())


def publish_places(
    spark: SparkSession,
    source: str,
    output: str,
    keys: str,
    quarantine: str,
    *,
    provinces: RangeTable | None = None,
) -> JobResult:
    """Publish the place table from deliveries, keeping the latest line per brand and place.

    See :func:`publish_lossless_long_table` for the arguments.
    """
    filesystem.require_disjoint_paths(spark, source, output, keys, quarantine)
    fields = [name for name in RECORD_SCHEMA.names if name != HOURS]
    with ScratchDir(spark) as scratch:
        records, counts = _load_latest(spark, source, fields, quarantine, scratch)
        return _write_places(records, output, keys, provinces, **counts)


def publish_resumably(
    feeds: Feeds,
    output: str,
    store: KeyStore,
    release: str,
    on_brand_written: Callable[[str], None] | None = None,
) -> JobResult:
    """Publish the feeds' distinct records one brand at a time, so an interrupted run can resume.

    Each completed brand partition gets a marker file named after the ``release``. A rerun skips
    marked partitions and overwrites the rest, whether partially written or from an earlier release.
    Once all are complete, partitions of brands missing from the release are truncated. Records
    without an id cannot have a key and are dropped.
    """
    if not re.fullmatch(r"[\w.-]+", release):
        raise ValueError(
            "a release name may only have letters, digits, '_', '.' and '-'"
        )
    spark = store.spark
    filesystem.require_disjoint_paths(spark, output, store.path)
    EncryptedTable(spark, output, store.path, BRAND).settle()

    def get_marker_path(brand: str) -> str:
        return f"{files.get_partition_path(output, BRAND, brand)}/_RELEASE-{release}"

    pending = {
        b: feed
        for b, feed in feeds.items()
        if not filesystem.exists(spark, get_marker_path(b))
    }
    keys_added = store.ensure(merge_feeds(pending)) if pending else 0
    for brand, feed in pending.items():
        # Join first so that deduplication can reuse the join's partitioning.
        rows = filter_with_place_id(prepare_for_dedup({brand: feed}))
        records = attach_keys(rows, store.read(), PLACE_ID, PROTECTED_FIELDS).distinct()
        encrypted = encrypt_with_attached_key(
            records.drop(CLOSURE_NOTES), PROTECTED_FIELDS
        )
        files.overwrite_partition(encrypted, output, BRAND, brand)
        filesystem.touch(spark, get_marker_path(brand))
        if on_brand_written:
            on_brand_written(brand)
    files.truncate_other_partitions(spark, output, BRAND, keep=list(feeds))
    table = files.read_partitioned(spark, output, BRAND)
    return report(
        "resumable publish", table, keys_added=keys_added, brands_written=len(pending)
    )


def encrypt_addresses(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Encrypt the protected fields, setting them to null for places without a usable key."""
    return encrypt_fields(
        records, keys, PLACE_ID, PROTECTED_FIELDS, on_missing_key="null"
    )


def _recover_key_store(spark: SparkSession, output: str, keys: str) -> KeyStore:
    """Complete any replacement left unfinished by an earlier run and return the key store."""
    EncryptedTable(spark, output, keys, BRAND).settle()
    return KeyStore(spark, keys)


def _parse_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    keys: str,
    quarantine: str | None,
    schemas: Mapping[str, files.Schema] | None,
    scratch: ScratchDir,
) -> FeedFiles:
    """Validate the paths, parse the feeds and quarantine malformed lines."""
    quarantine = quarantine or f"{keys.rstrip('/')}.damaged"
    filesystem.require_disjoint_paths(spark, source, output, keys, quarantine)
    parsed = FeedFiles(spark, source, scratch, schemas)
    if parsed.n_damaged:
        timestamped = parsed.damaged.withColumn("set_aside_at", current_timestamp())
        timestamped.write.parquet(quarantine, mode="append")
    return parsed


def _load_latest(
    spark: SparkSession,
    source: str,
    fields: Sequence[str],
    quarantine: str,
    scratch: ScratchDir,
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the lines once, quarantine invalid ones and return the latest record for each place.

    For valid lines, only ``fields`` are shuffled, not the raw payload.
    """
    lines = validate_lines(read_lines(spark, source), fields)
    # Give each invalid line its own grouping key so that it can go through the same shuffle.
    keyed = lines.withColumn("_invalid_line", when(is_invalid(), col("line_id")))
    n_lines = count("*").alias("n_lines")
    latest = latest_per_key(
        keyed, [*PLACE_KEY, "_invalid_line"], RECENCY_ORDER, n_lines
    )
    validated = scratch.materialise(latest)

    rejected = validated.filter(is_invalid()).select(
        *DELIVERY_LINE_SCHEMA.names, "reason"
    )
    rejected.write.parquet(quarantine, mode="overwrite")
    counts = validated.agg(
        zeroifnull(F.sum("n_lines")).alias("lines_read"),
        count_if(is_invalid()).alias("lines_rejected"),
    )
    return (
        validated.filter(~is_invalid()).select(*fields, BRAND),
        counts.first().asDict(),
    )


def _write_long_table(df: DataFrame, path: str) -> DataFrame:
    """Write partitioned by brand, using concurrent writers so tasks don't buffer and sort rows."""
    with use_concurrent_writers(df.sparkSession):
        return files.write_partitioned(df, path, BRAND)


def _write_places(
    records: DataFrame,
    output: str,
    keys: str,
    provinces: RangeTable | None,
    **counts: int,
) -> JobResult:
    spark = records.sparkSession
    store = _recover_key_store(spark, output, keys)
    keys_added = store.ensure(records)
    places = build_place_rows(records, provinces or belgian_province_lookup(spark))
    encrypted = with_service_indicators(
        encrypt_addresses(places, store.read()), records
    )
    table = files.write_partitioned(encrypted, output, BRAND)
    return report(
        "place table",
        table,
        **counts,
        keys_added=keys_added,
        rows_written=table.count(),
    )
