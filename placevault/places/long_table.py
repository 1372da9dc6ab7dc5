"""The long table: one row per place, closure, service, partner and opening-hours entry.

The table is about a dozen times larger than its input, so arrays are exploded as late as possible.
A *block* is a record whose four arrays represent the rows of their Cartesian product. Counting,
deduplication, lookups and encryption all operate on blocks, and the rows are only generated in the
task that writes them.

There are two sets of rules:

* **Lossless**: an array with no usable elements produces nulls, so every record is preserved.
* **Classic**, which existing consumers of the table expect: such an array drops its record, an
  array column missing from the feed produces ``''``, all derived values are strings, and a row
  with a service appears both with and without its encoding.
"""

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from placevault.functions.arrays import (
    distinct_entries,
    distinct_labels,
    exploded_row_count,
    has_entries,
    length,
)
from placevault.functions.text import non_blank
from placevault.operators.dedup import (
    unique_rows_path,
    count_duplicate_keys,
    split_unique_and_duplicates,
)
from placevault.operators.encoding import Vocabulary
from placevault.operators.nested import (
    compute_once,
    explode_combinations,
    extract_fields,
    flatten_structs,
)
from placevault.places.feeds import (
    Feeds,
    filter_feeds_with_lists,
    has_list,
    merge_feeds,
)
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    HOURS,
    LATITUDE,
    LIST_COLUMNS,
    LONGITUDE,
    PARTNERS,
    PLACE_ID,
    POSTAL_CODE,
    RECORD_SCHEMA,
    SERVICES,
)
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import disable_file_packing

_CLOSURE_FIELDS = ("from", "till")
_HOURS_FIELDS = ("date", "opens", "closes")

ENTRY_COLUMNS = (
    *(f"{CLOSURES}_{field}" for field in _CLOSURE_FIELDS),
    *(f"{HOURS}_{field}" for field in _HOURS_FIELDS),
)
ENCODING_COLUMNS = (f"{SERVICES}_numeric", f"{SERVICES}_onehot")
COLUMNS = (
    *sorted(set(RECORD_SCHEMA.names) - {CLOSURES, HOURS}),
    *ENTRY_COLUMNS,
    "postalcode",
    "province",
    "latitude",
    "longitude",
    *ENCODING_COLUMNS,
    BRAND,
)


def lossless_list_columns() -> dict[str, Column]:
    """Return each array's distinct non-blank labels or non-null elements, in explode order."""
    return {
        CLOSURES: distinct_entries(CLOSURES),
        SERVICES: distinct_labels(SERVICES),
        PARTNERS: distinct_labels(PARTNERS),
        HOURS: distinct_entries(HOURS),
    }


def build_lossless_blocks(records: DataFrame) -> DataFrame:
    """Build one block per record under the lossless rules."""
    list_exprs = lossless_list_columns()
    list_exprs[HOURS] = _distinct_fields(list_exprs[HOURS], _HOURS_FIELDS)
    return records.withColumns(list_exprs)


def classic_list_columns(feeds: Feeds) -> dict[str, Column]:
    """Return the classic-rule expression for each array of the merged feeds, in explode order."""
    default_closures, default_hours = (
        array(struct(*(lit("").alias(field) for field in fields)))
        for fields in (_CLOSURE_FIELDS, _HOURS_FIELDS)
    )
    default_labels = array(lit(""))
    closures = _distinct_fields(col(CLOSURES), _CLOSURE_FIELDS)
    hours = _distinct_fields(col(HOURS), _HOURS_FIELDS)
    exprs_with_defaults = {
        CLOSURES: (
            when(length(CLOSURES) == 0, default_closures).otherwise(closures),
            default_closures,
        ),
        SERVICES: (distinct_labels(SERVICES), default_labels),
        PARTNERS: (distinct_labels(PARTNERS), default_labels),
        HOURS: (
            hours.cast("array<struct<date: string, opens: string, closes: string>>"),
            default_hours,
        ),
    }
    return {
        name: when(_feed_has_list(feeds, name), expr).otherwise(default)
        for name, (expr, default) in exprs_with_defaults.items()
    }


def build_classic_blocks(feeds: Feeds, scratch: ScratchDir) -> DataFrame:
    """Build blocks under the classic rules and store them in ``scratch``. Scans the feeds twice.

    Rows are deduplicated, except in feeds with no array to explode. Two records can only produce
    duplicate rows if all their non-array columns match. Only those few records are shuffled,
    exploded and deduplicated, with each resulting row becoming its own block. They are identified
    by a hash; collisions cost time but cannot change the result.
    """
    dedup_brands = [
        brand
        for brand, feed in feeds.items()
        if any(has_list(feed, n) for n in LIST_COLUMNS)
    ]
    non_list_hash = xxhash64(
        BRAND, *(name for name in RECORD_SCHEMA.names if name not in LIST_COLUMNS)
    )
    dedup_key = when(col(BRAND).isin(dedup_brands), non_list_hash)
    merged_df = merge_feeds(feeds)
    duplicate_keys = count_duplicate_keys(merged_df, dedup_key, scratch)

    list_exprs = {
        f"_{name}": expr for name, expr in classic_list_columns(feeds).items()
    }
    records = (
        compute_once(merged_df, list_exprs)
        .drop(*LIST_COLUMNS)
        .withColumnsRenamed(dict(zip(list_exprs, LIST_COLUMNS)))
    )
    all_non_empty = reduce(operator.and_, map(has_entries, LIST_COLUMNS))
    spark = merged_df.sparkSession
    path = scratch.path(uuid.uuid4().hex)
    unique_df, duplicates_df = split_unique_and_duplicates(
        records.filter(all_non_empty), dedup_key, duplicate_keys, stored_at=path
    )

    deduplicated_df = explode_combinations(duplicates_df, LIST_COLUMNS).distinct()
    single_row_blocks = deduplicated_df.withColumns(
        {name: array(name) for name in LIST_COLUMNS}
    )
    with disable_file_packing(spark):
        single_row_blocks.write.parquet(unique_rows_path(path), mode="append")
    return spark.read.schema(unique_df.schema).parquet(unique_rows_path(path))


def count_rows(blocks: DataFrame) -> tuple[int, int]:
    """Return the exploded row count and the published row count of classic blocks.

    The published count excludes rows without a ``placeid`` and counts rows with a service twice.
    A classic block's services are either all blank or all non-blank, so checking the first is
    enough.
    """
    n_rows = exploded_row_count(*LIST_COLUMNS)
    n_variants = when(non_blank(get(SERVICES, 0)), 2).otherwise(1)
    n_published = when(isnotnull(PLACE_ID), n_rows * n_variants)
    merged_count, published_count = blocks.agg(
        F.sum(n_rows), F.sum(n_published)
    ).first()
    return merged_count or 0, published_count or 0


def fit_service_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Rank services by their long-table row count, without generating those rows."""
    n_rows = exploded_row_count(CLOSURES, PARTNERS, HOURS).alias("n_rows")
    services_df = blocks.select(explode(SERVICES).alias(SERVICES), n_rows)
    return Vocabulary.fit(services_df, SERVICES, weight=col("n_rows"))


def expand_lossless_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode blocks into typed, encoded rows. Requires a ``province`` column."""
    return _explode_remaining_lists(
        vocabulary.encode(explode_combinations(blocks, [SERVICES]), SERVICES)
    )


def expand_classic_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode blocks into unencoded rows, plus an encoded copy of each row that has a service.

    Requires a ``province`` column.
    """
    encoded_df = vocabulary.encode(
        explode_combinations(blocks, [SERVICES]), SERVICES, as_text=True
    )
    encoding_flags = when(isnull(ENCODING_COLUMNS[0]), lit([False])).otherwise(
        lit([False, True])
    )
    variants_df = encoded_df.withColumn(
        "_is_encoded", explode(encoding_flags)
    ).withColumns(
        {
            name: when(col("_is_encoded"), col(name)).otherwise("")
            for name in ENCODING_COLUMNS
        }
    )
    return _explode_remaining_lists(variants_df)


def _explode_remaining_lists(per_service_df: DataFrame) -> DataFrame:
    exploded_df = explode_combinations(per_service_df, [CLOSURES, PARTNERS, HOURS])
    flattened_df = flatten_structs(exploded_df, [CLOSURES, HOURS])
    return extract_fields(flattened_df, POSTAL_CODE, LATITUDE, LONGITUDE).select(
        *COLUMNS
    )


def _distinct_fields(array_col: Column, fields: tuple[str, ...]) -> Column:
    """Project an array of structs to ``fields`` and deduplicate; null elements get null fields."""
    projected = transform(
        array_col, lambda entry: struct(*(entry[f].alias(f) for f in fields))
    )
    return array_distinct(projected)


def _feed_has_list(feeds: Feeds, column: str) -> Column:
    return col(BRAND).isin(list(filter_feeds_with_lists(feeds, column)))
