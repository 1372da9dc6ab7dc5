"""Plans that union, flatten, explode and aggregate place records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    explode_outer,
    get,
    isnotnull,
    when,
)
from pyspark.sql.types import StringType, StructType

from placevault.analysis.published import aggregate_by_place
from placevault.functions.arrays import distinct_entries, length
from placevault.jobs.intake import conform_feeds
from placevault.operators.dedup import REST_DIGEST, dedup_with_counts
from placevault.operators.nested import explode_array, flatten_structs
from placevault.operators.schema import add_missing_columns, union_sources
from placevault.places.feed_files import read_json_feeds, write_json_feeds
from placevault.places.feeds import (
    prepare_for_dedup,
    distinct_records,
    filter_feeds_with_lists,
    has_list,
    merge_feeds,
)
from placevault.places.provinces import with_classic_province, with_province
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    HOURS,
    PARTNERS,
    PLACE,
    POSTAL_CODE,
    SERVICES,
)
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir


def feeds_conform_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union all feeds into a common schema, filling missing array columns with nulls."""
    return _summarise_records(conform_feeds(Dataset(spark, folder).feeds).table)


def json_inferred_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feeds from JSON with schema inference and merge them into a common schema."""
    json_path = ScratchDir(spark).path("feeds")
    write_json_feeds(spark, Dataset(spark, folder).feeds, json_path)
    return _summarise_records(merge_feeds(read_json_feeds(spark, json_path)))


def flatten_place_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the address, ensign, coordinates and place type structs for flat-table tools."""
    struct_columns = ["address", "ensign", "geocoordinates", "placetype"]
    return flatten_structs(
        Dataset(spark, folder).feed_rows().select(*PLACE, *struct_columns),
        struct_columns,
    )


def explode_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record and non-blank service.

    Rows are deduplicated across records that differ only in their services array.
    """
    feeds = filter_feeds_with_lists(Dataset(spark, folder).feeds, SERVICES)
    records = prepare_for_dedup(feeds, *PLACE, "commercialname", SERVICES)
    exploded = explode_array(records, SERVICES, keep_empty=False, dedup_rows=True)
    return exploded.select(*PLACE, "commercialname", col(SERVICES).alias("service"))


def explode_partners_keep_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record and partner, with the index of the partner's first occurrence.

    A record without partners keeps one row with a null partner and index.
    """
    records = distinct_records(Dataset(spark, folder).feeds, *PLACE, PARTNERS)
    position = (array_position(PARTNERS, col("partner")) - 1).cast("int")
    exploded = explode_array(records.withColumn("partner", col(PARTNERS)), "partner")
    return exploded.select(*PLACE, "partner", position.alias("first_position"))


def explode_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per record and opening hours entry.

    Rows are deduplicated across records that differ only in their opening hours.
    """
    records = prepare_for_dedup(
        filter_feeds_with_lists(Dataset(spark, folder).feeds, HOURS), *PLACE, HOURS
    )
    return explode_array(records, HOURS, keep_empty=False, dedup_rows=True).select(
        *PLACE,
        col(f"{HOURS}.date").alias("hours_date"),
        *(
            f"{HOURS}.{field}"
            for field in ("opens", "closes", "istoday", "isopenfortheday")
        ),
    )


def explode_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record and closure, or one row with empty dates if there are none."""
    closures = distinct_records(Dataset(spark, folder).feeds, *PLACE, CLOSURES).select(
        *PLACE, explode_outer(distinct_entries(CLOSURES)).alias("closure")
    )
    has_closure = isnotnull("closure")
    date_columns = (
        when(has_closure, col("closure")[field]).otherwise("").alias(f"closure_{field}")
        for field in ("from", "till")
    )
    return closures.select(*PLACE, has_closure.alias("has_closure"), *date_columns)


def services_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per feed row and service.

    The service is null if the row has none, and ``''`` if its feed lacks the services array.
    """
    service_schema = StructType().add(SERVICES, StringType())

    def explode_feed_services(feed: DataFrame) -> DataFrame:
        exploded = explode_array(feed, SERVICES) if has_list(feed, SERVICES) else feed
        return add_missing_columns(
            exploded.drop(CLOSURES, PARTNERS, HOURS), service_schema, text_fill=""
        )

    feeds = {
        brand: explode_feed_services(feed)
        for brand, feed in Dataset(spark, folder).feeds.items()
    }
    return union_sources(feeds, BRAND).select(*PLACE, SERVICES)


def dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each feed on all fields, including nested ones, and count the occurrences."""
    output_columns = (*PLACE, "commercialname", POSTAL_CODE, SERVICES)
    return dedup_with_counts(
        prepare_for_dedup(Dataset(spark, folder).feeds, *output_columns)
    ).drop(REST_DIGEST)


def province_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each feed row's province with both the inclusive and the classic half-open rule.

    The classic rule misses the last postal code of each range.
    """
    df, provinces = Dataset(spark, folder).rows_and_provinces()
    df = with_classic_province(
        with_province(df, provinces), provinces, "province_half_open"
    )
    return df.select(*PLACE, POSTAL_CODE, "province", "province_half_open")


def collapse_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the published long-format table to one row per brand and place."""
    return aggregate_by_place(Dataset(spark, folder).published)


def _summarise_records(records: DataFrame) -> DataFrame:
    return records.select(
        *PLACE,
        "branchid",
        "commercialname",
        POSTAL_CODE,
        "isactive",
        SERVICES,
        PARTNERS,
        length(HOURS).alias("n_hours"),
        length(CLOSURES).alias("n_closures"),
        get(HOURS, 0)["opens"].alias("first_opens"),
        get(CLOSURES, 0)["from"].alias("first_closure_from"),
    )
