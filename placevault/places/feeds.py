"""Feeds: one full snapshot of place records per brand, each with its own schema.

A feed may omit entire array columns, and may send closures as free text instead of date ranges.
These differences are always detected from the feed's schema, never from its name.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from placevault.functions import ColumnOrName
from placevault.functions.binding import literal
from placevault.operators.dedup import REST_DIGEST, select_with_digest
from placevault.operators.schema import build_conform_sql, find_field
from placevault.places.schema import BRAND, CLOSURES, PLACE_ID, RECORD_SCHEMA

Feeds = Mapping[str, DataFrame]

CLOSURE_NOTES = "closure_notes"
_RECORD_WITH_NOTES = StructType(
    [*RECORD_SCHEMA.fields, StructField(CLOSURE_NOTES, ArrayType(StringType()))]
)


def has_list(feed: DataFrame | StructType, column: str) -> bool:
    """Return whether the feed has this array column with the expected kind of element.

    Elements are only checked for being structs or not, so free-text closures do not match.
    """
    actual = _list_element_type(feed, column)
    expected = RECORD_SCHEMA[column].dataType.elementType
    return actual is not None and isinstance(actual, StructType) == isinstance(
        expected, StructType
    )


def has_text_closures(feed: DataFrame) -> bool:
    """Return whether the feed's closures are free text instead of date ranges."""
    return _list_element_type(feed, CLOSURES) == StringType()


def filter_feeds_with_lists(feeds: Feeds, *list_columns: str) -> Feeds:
    """Return the feeds that have all the given array columns."""
    return {
        brand: feed
        for brand, feed in feeds.items()
        if all(has_list(feed, name) for name in list_columns)
    }


def merge_feeds(feeds: Feeds, *, keep_notes: bool = False) -> DataFrame:
    """Conform all feeds to the record schema and union them, adding a ``brand`` column.

    Free-text closures cannot be parsed as date ranges, so they become an empty array. With
    ``keep_notes`` they are preserved in an extra ``closure_notes`` column. An incompatible type in
    any other column fails the job rather than silently losing data.
    """
    target_schema = _RECORD_WITH_NOTES if keep_notes else RECORD_SCHEMA

    def conform_feed(brand: str, feed: DataFrame) -> DataFrame:
        exprs = build_conform_sql(feed.schema, target_schema) | {BRAND: literal(brand)}
        if has_text_closures(feed):
            exprs[CLOSURE_NOTES] = CLOSURES
            exprs[CLOSURES] = build_conform_sql(
                feed.schema, RECORD_SCHEMA, on_clash="discard"
            )[CLOSURES]
        elif CLOSURE_NOTES in feed.columns:
            exprs[CLOSURES] = f"if({CLOSURE_NOTES} IS NULL, {exprs[CLOSURES]}, array())"
        return feed.selectExpr(
            *(f"{exprs[name]} AS {name}" for name in (*target_schema.names, BRAND))
        )

    return reduce(
        lambda left, right: left.union(right), starmap(conform_feed, feeds.items())
    )


def prepare_for_dedup(feeds: Feeds, *columns: ColumnOrName) -> DataFrame:
    """Merge the feeds so that rows are equal if and only if they are equal in their source feed.

    If ``columns`` are given, select them and replace all other columns with a digest.
    """
    merged_df = merge_feeds(feeds, keep_notes=True)
    return select_with_digest(merged_df, *columns) if columns else merged_df


def distinct_records(feeds: Feeds, *columns: ColumnOrName) -> DataFrame:
    """Merge the feeds and deduplicate full rows within each, optionally selecting ``columns``."""
    return (
        prepare_for_dedup(feeds, *columns).distinct().drop(CLOSURE_NOTES, REST_DIGEST)
    )


def filter_with_place_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``placeid``."""
    return df.filter(isnotnull(PLACE_ID))


def _list_element_type(feed: DataFrame | StructType, column: str) -> DataType | None:
    field = find_field(feed if isinstance(feed, StructType) else feed.schema, column)
    return (
        field.dataType.elementType
        if field and isinstance(field.dataType, ArrayType)
        else None
    )
