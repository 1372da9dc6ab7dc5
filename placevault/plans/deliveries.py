"""Queries that ingest raw JSON lines, track schema drift and history, and merge into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placevault.analysis import deliveries
from placevault.functions.arrays import length
from placevault.jobs.intake import ingest_lines, quarantine_lines
from placevault.jobs.refresh import PlaceSnapshot, republish_brand
from placevault.places.deliveries import split_into_arrival_batches
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    HOURS,
    LATITUDE,
    LONGITUDE,
    PARTNERS,
    PLACE,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
)
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files


def json_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all valid lines into one typed table and return their main fields and array sizes."""
    lines = Dataset(spark, folder).lines
    return ingest_lines(lines, ScratchDir(spark).path("records")).accepted.select(
        "line_id",
        *PLACE,
        "branchid",
        "commercialname",
        *PROTECTED_FIELDS,
        POSTAL_CODE,
        LATITUDE,
        LONGITUDE,
        "isactive",
        length(SERVICES).alias("n_services"),
        length(PARTNERS).alias("n_partners"),
        length(HOURS).alias("n_hours"),
        length(CLOSURES).alias("n_closures"),
    )


def json_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return each with its reason, so that the sender can fix it."""
    lines = Dataset(spark, folder).lines
    rejected_df = quarantine_lines(lines, ScratchDir(spark).path("quarantine")).table
    return rejected_df.select("line_id", BRAND, "file_name", "reason", "payload")


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List each brand's JSON paths and types, when each first appeared and how many brands use it."""
    return deliveries.detect_schema_drift(Dataset(spark, folder).lines)


def place_upsert(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Load the feeds as a snapshot, upsert the deliveries in batches and return the final table."""
    dataset = Dataset(spark, folder)
    snapshot = PlaceSnapshot(spark, ScratchDir(spark).path("places"))
    snapshot.load_snapshot(dataset.feeds)
    for batch in split_into_arrival_batches(dataset.lines, n_batches):
        snapshot.merge(batch)
    return snapshot.read().select(
        *PLACE, "action", "line_id", "commercialname", POSTAL_CODE, "isactive"
    )


def brand_partition_replace(
    spark: SparkSession, folder: str, brand: str = "CULVA"
) -> DataFrame:
    """Write the feeds partitioned by brand, then overwrite one partition from its deliveries.

    Returns the resulting table.
    """
    dataset = Dataset(spark, folder)
    table_path = ScratchDir(spark).path("places")
    feed_df = dataset.feed_rows().withColumn("line_id", lit(None).cast("bigint"))
    files.write_partitioned(feed_df, table_path, BRAND)
    places = republish_brand(dataset.lines, table_path, brand)
    return places.select(*PLACE, "line_id", "commercialname", POSTAL_CODE, "isactive")


def place_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each place's name, address and active status."""
    tracked_columns = ["commercialname", *PROTECTED_FIELDS, POSTAL_CODE, "isactive"]
    return deliveries.build_place_history(Dataset(spark, folder).lines, tracked_columns)


def delivery_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's valid and stale line counts and its maximum delivery delay."""
    return deliveries.audit_files(Dataset(spark, folder).lines)
