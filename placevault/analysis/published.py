"""Profile a published long table and reconcile it against the current records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from placevault.functions.digests import fingerprint
from placevault.functions.text import non_blank, null_if_blank
from placevault.operators.encryption import decrypt_fields
from placevault.operators.profile import build_hll_sketches
from placevault.operators.schema import union_all
from placevault.places.feeds import filter_with_place_id
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    HOURS,
    LATITUDE,
    LONGITUDE,
    PARTNERS,
    PLACE,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_table_sizes(published: DataFrame) -> DataFrame:
    """Count rows, places and services per brand, plus a grand total row with a null brand."""
    service = null_if_blank(col(SERVICES))
    aggregates = (
        count("*").alias("n_rows"),
        count_distinct(PLACE_ID).alias("n_places"),
        count(service).alias("n_service_rows"),
        count_distinct(service).alias("n_services"),
    )
    # Unlike a rollup, a separate global aggregate returns a total row even for an empty table.
    report = union_all(
        [published.groupBy(BRAND).agg(*aggregates), published.agg(*aggregates)]
    )
    return report.withColumn("rows_per_place", try_divide("n_rows", "n_places"))


def build_brand_sketches(published: DataFrame) -> DataFrame:
    """Build per-brand HyperLogLog sketches of distinct places, postal codes and positions."""
    has_coordinates = isnotnull(LATITUDE) & isnotnull(LONGITUDE)
    sketch_cols = {
        "approx_places": col(PLACE_ID),
        "approx_postal_codes": col(POSTAL_CODE),
        "approx_positions": when(has_coordinates, struct(LATITUDE, LONGITUDE)),
    }
    return build_hll_sketches(published, BRAND, sketch_cols)


def rows_per_place_percentiles(
    published: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of rows per place for each brand."""
    quantiles = [percent / 100 for percent in percents]
    place_counts = published.groupBy(*PLACE).count()
    brand_stats = place_counts.groupBy(BRAND).agg(
        count("*").alias("n_places"),
        F.max("count").alias("max_rows"),
        percentile_approx("count", quantiles, _PERCENTILE_ACCURACY).alias("estimates"),
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "estimates"))
    estimates = brand_stats.select("*", by_percent.alias("percent", "approx_rows"))
    return estimates.select(BRAND, "percent", "n_places", "max_rows", "approx_rows")


def aggregate_by_place(published: DataFrame) -> DataFrame:
    """Aggregate to one row per brand and place, with label arrays and closure and date counts.

    Partial aggregation reduces a place's rows to their distinct labels, closures and dates before
    the shuffle, which collapses the cross product regardless of its size.
    """
    service, partner, date = (
        null_if_blank(col(name)) for name in (SERVICES, PARTNERS, f"{HOURS}_date")
    )
    closure_cols = [f"{CLOSURES}_from", f"{CLOSURES}_till"]
    closure = when(
        non_blank(closure_cols[0]) | non_blank(closure_cols[1]), struct(*closure_cols)
    )
    return published.groupBy(*PLACE).agg(
        sort_array(collect_set(service)).alias("services"),
        sort_array(collect_set(partner)).alias("partners"),
        count_distinct(closure).alias("n_closures"),
        count_distinct(date).alias("n_dates"),
        count("*").alias("n_rows"),
    )


def reconcile(published: DataFrame, keys: DataFrame, records: DataFrame) -> DataFrame:
    """Compare published addresses with the current records and return each place's ``status``.

    The status is unpublished, retired, unreadable, same or changed. Both sides are unioned and
    grouped, which avoids join skew from large places. Addresses are compared by hash, which keeps
    plaintext out of the shuffle.
    """
    decrypted = decrypt_fields(
        published,
        keys,
        PLACE_ID,
        PROTECTED_FIELDS,
        on_error="null",
        count_unopened_as="n_unopened",
    )
    address_hash = fingerprint(POSTAL_CODE, *PROTECTED_FIELDS).alias("address")
    combined = union_all(
        [
            decrypted.select(
                *PLACE, address_hash, (col("n_unopened") == 0).alias("readable")
            ),
            filter_with_place_id(records).select(
                *PLACE, address_hash, lit(True).alias("in_feed")
            ),
        ]
    )
    addresses = combined.groupBy(*PLACE, "address").agg(
        bool_or("in_feed").alias("in_feed"), bool_or("readable").alias("readable")
    )
    n_feed = count("in_feed")
    n_published = count_if("readable")
    n_matched = count_if(col("in_feed") & col("readable"))
    status = (
        when(count("readable") == 0, "unpublished")
        .when(n_feed == 0, "retired")
        .when(n_published == 0, "unreadable")
        .when((n_matched == n_feed) & (n_matched == n_published), "same")
        .otherwise("changed")
    )
    return addresses.groupBy(*PLACE).agg(
        status.alias("status"),
        n_feed.alias("n_feed_addresses"),
        n_published.alias("n_published_addresses"),
    )
