"""Data quality checks on feeds: field coverage, id conflicts and rows a publish adds or drops."""

import operator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from placevault.functions.arrays import exploded_row_count, has_entries
from placevault.functions.flags import true_condition_names
from placevault.functions.text import parse_digits, is_blank, is_digits
from placevault.operators.dedup import (
    dedup_with_counts,
    count_duplicate_keys,
    split_unique_and_duplicates,
)
from placevault.operators.joins import lookup_join
from placevault.operators.profile import field_coverage
from placevault.operators.ranges import RangeTable
from placevault.operators.schema import (
    move_to_front,
    union_sources,
    pad_with_group_rows,
)
from placevault.places.feeds import (
    Feeds,
    prepare_for_dedup,
    distinct_records,
    filter_with_place_id,
)
from placevault.places.long_table import classic_list_columns, lossless_list_columns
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
    RECORD_SCHEMA,
    SERVICES,
)
from placevault.runtime.scratch import ScratchDir, materialise

_STAGE_BY_ARRAY_COLUMN = {
    CLOSURES: "closures",
    SERVICES: "services",
    PARTNERS: "partners",
    HOURS: "hours",
}


def field_coverage_by_brand(feeds: Feeds) -> DataFrame:
    """Report which record schema fields each feed has and how many rows populate them."""
    profiles = {
        brand: field_coverage(feed, RECORD_SCHEMA) for brand, feed in feeds.items()
    }
    return move_to_front(union_sources(profiles, BRAND), BRAND)


def count_rows_per_stage(feeds: Feeds) -> DataFrame:
    """Count each brand's rows as read, after deduplication and after exploding each array.

    The counts are sums of products of array lengths, so nothing is actually exploded.
    """
    fanouts = {
        _STAGE_BY_ARRAY_COLUMN[name]: exploded_row_count(array)
        for name, array in lossless_list_columns().items()
    }
    df = prepare_for_dedup(
        feeds, BRAND, *(size.alias(stage) for stage, size in fanouts.items())
    )
    cumulative_fanouts = dict(zip(fanouts, accumulate(map(col, fanouts), operator.mul)))
    rows_per_record = {
        "read": col("n_copies"),
        "distinct": lit(1),
        **cumulative_fanouts,
    }
    records = dedup_with_counts(df).withColumns(rows_per_record)

    stages = list(rows_per_record)
    by_brand = pad_with_group_rows(
        records.select(BRAND, *stages), BRAND, list(feeds)
    ).groupBy(BRAND)
    counts = by_brand.agg(*(zeroifnull(F.sum(stage)).alias(stage) for stage in stages))
    return counts.unpivot(BRAND, stages, "stage", "n_rows")


def count_long_rows_per_place(feeds: Feeds) -> DataFrame:
    """Count each place's distinct records and the long-table rows they would explode into."""
    n_rows = exploded_row_count(*lossless_list_columns().values()).alias("n_rows")
    records = filter_with_place_id(distinct_records(feeds, *PLACE, n_rows))
    return records.groupBy(*PLACE).agg(
        count("*").alias("n_records"), F.sum("n_rows").alias("n_long_rows")
    )


def find_dropped_records(feeds: Feeds) -> DataFrame:
    """Find records the classic rules drop, with the stage (``lost_at``) and ``place_survives``."""
    array_cols = classic_list_columns(feeds)
    drop_stage = coalesce(
        *(
            when(~has_entries(array), _STAGE_BY_ARRAY_COLUMN[name])
            for name, array in array_cols.items()
        ),
        when(isnull(PLACE_ID), "key"),
    ).alias("lost_at")
    records = materialise(distinct_records(feeds, *PLACE, "commercialname", drop_stage))
    retained_counts = records.filter(isnull("lost_at")).groupBy(PLACE_ID).count()
    dropped = lookup_join(
        records.filter(isnotnull("lost_at")), retained_counts, [PLACE_ID]
    )
    return dropped.select(*records.columns, isnotnull("count").alias("place_survives"))


def find_id_conflicts(feeds: Feeds) -> DataFrame:
    """Find place ids shared by multiple distinct records and summarise how those records differ."""
    df = prepare_for_dedup(feeds)
    duplicate_keys = count_duplicate_keys(
        df, col(PLACE_ID), ScratchDir(df.sparkSession)
    )
    _, duplicates = split_unique_and_duplicates(df, col(PLACE_ID), duplicate_keys)
    brands = true_condition_names(
        {brand: bool_or(col(BRAND) == brand) for brand in sorted(feeds)}
    )
    active_differs = ~F.min("isactive").eqNullSafe(F.max("isactive"))
    return (
        duplicates.distinct()
        .groupBy(PLACE_ID)
        .agg(
            count("*").alias("n_records"),
            brands.alias("brands"),
            count_distinct(struct(POSTAL_CODE, *PROTECTED_FIELDS)).alias("n_addresses"),
            count_distinct(struct(LATITUDE, LONGITUDE)).alias("n_positions"),
            active_differs.alias("active_differs"),
        )
        .filter("n_records > 1")
    )


def find_unmatched_postal_codes(records: DataFrame, provinces: RangeTable) -> DataFrame:
    """Find each brand's postal codes with no province under the classic rule, with a ``reason``."""
    postal_codes = records.select(*PLACE, POSTAL_CODE)
    numeric_code = parse_digits("postalcode")
    classic_labeled = provinces.label(
        postal_codes, numeric_code, "classic_province", include_hi=False
    )
    unmatched = provinces.label(
        classic_labeled.filter(isnull("classic_province")), numeric_code, "province"
    )
    reason = (
        when(is_blank("postalcode"), "missing")
        .when(~is_digits("postalcode"), "not_numeric")
        .when(isnull("province"), "out_of_range")
        .otherwise("range_end")
    )
    return unmatched.groupBy(BRAND, "postalcode", reason.alias("reason")).agg(
        count("*").alias("n_rows"), count_distinct(PLACE_ID).alias("n_places")
    )
