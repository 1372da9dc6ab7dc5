"""Read and write feeds as JSON Lines, with one file or folder per brand.

Each line is parsed independently against the shared record schema. A value of the wrong type
becomes null without affecting other fields or lines. A line that is not a JSON object is flagged
as corrupt.
"""

import logging
import re
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    exists,
    explode,
    from_json,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from placevault.functions.strict_json import parse_json_record, parse_json_value
from placevault.operators.nested import compute_once
from placevault.operators.schema import conform_to_schema, find_field, union_sources
from placevault.places.feeds import CLOSURE_NOTES, Feeds, has_list, has_text_closures
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    JSON_RECORD_SCHEMA,
    LIST_COLUMNS,
    RECORD_SCHEMA,
)
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.threads import run_concurrently
from placevault.sources import files

log = logging.getLogger(__name__)

RAW_LINE = "raw_line"
_FEED_NAME_PATTERN = re.compile(
    r"(?!_)((?P<folder>[^.]+)|(?P<file>[^.-]+).*\.jsonl?(\.\w+)?)"
)
_TEXT_CLOSURES_FIELD = StructField(
    find_field(JSON_RECORD_SCHEMA, CLOSURES).name, ArrayType(StringType())
)


class FeedFiles:
    """The feeds in a folder, parsed once and materialised in ``scratch``.

    Feeds are named ``<brand>``, ``<brand>.json`` or ``<brand>-<anything>.json``, and brand names
    are upper-cased. A feed's array columns come from its entry in ``schemas``. Without an entry,
    they are inferred from whether any of its records populates them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scratch: ScratchDir,
        schemas: Mapping[str, files.Schema] | None = None,
    ) -> None:
        self._brands = list(_find_feeds(spark, folder))
        self._schemas = schemas or {}
        self._lines = scratch.materialise(read_feed_lines(spark, folder), BRAND)

    @cached_property
    def feeds(self) -> Feeds:
        """Each brand's records, excluding the array columns missing from its feed."""
        return {brand: self._feed(brand) for brand in self._brands}

    @property
    def damaged(self) -> DataFrame:
        """The ``brand`` and ``raw_line`` of each corrupt line."""
        return self._lines.filter(is_corrupt_record()).select(BRAND, RAW_LINE)

    def counts(self) -> dict[str, int]:
        """Return ``rows_read_<brand>`` for every feed, and ``lines_damaged_<brand>`` if non-zero."""
        read_counts = {f"rows_read_{brand}": 0 for brand in self._brands}
        read_counts |= {
            f"rows_read_{brand}": row.n_records for brand, row in self._profile.items()
        }
        corrupt_counts = {
            f"lines_damaged_{brand}": row.n_damaged
            for brand, row in self._profile.items()
        }
        return read_counts | {name: n for name, n in corrupt_counts.items() if n}

    @property
    def n_damaged(self) -> int:
        """The number of corrupt lines across all feeds."""
        return sum(row.n_damaged for row in self._profile.values())

    @cached_property
    def _profile(self) -> dict[str, Row]:
        populated_checks = {name: isnotnull(name) for name in LIST_COLUMNS}
        populated_checks[CLOSURES] = exists(CLOSURES, isnotnull)
        brand_stats = self._lines.groupBy(BRAND).agg(
            count_if(~is_corrupt_record()).alias("n_records"),
            count_if(is_corrupt_record()).alias("n_damaged"),
            *(
                bool_or(is_populated).alias(name)
                for name, is_populated in populated_checks.items()
            ),
        )
        return {row[BRAND]: row for row in brand_stats.collect()}

    def _has(self, brand: str, column: str) -> bool:
        if (schema := self._schemas.get(brand)) is None:
            return brand in self._profile and bool(self._profile[brand][column])
        return has_list(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, column
        )

    def _feed(self, brand: str) -> DataFrame:
        columns = [
            name
            for name in RECORD_SCHEMA.names
            if name not in LIST_COLUMNS or self._has(brand, name)
        ]
        if CLOSURES in columns:
            columns.append(CLOSURE_NOTES)
        else:
            null_notes_sql = f"transform({CLOSURES}, closure -> string(NULL))"
            columns.append(f"coalesce({CLOSURE_NOTES}, {null_notes_sql}) AS {CLOSURES}")
        return self._lines.filter(
            (col(BRAND) == brand) & ~is_corrupt_record()
        ).selectExpr(*columns)


def read_json_feeds(
    spark: SparkSession, folder: str, schemas: Mapping[str, files.Schema] | None = None
) -> Feeds:
    """Read feeds with :class:`FeedFiles`, logging a warning if any lines are corrupt.

    The parsed data stays materialised until the application ends.
    """
    feed_files = FeedFiles(spark, folder, ScratchDir(spark), schemas)
    if feed_files.n_damaged:
        log.warning("left out %d damaged lines of %s", feed_files.n_damaged, folder)
    return feed_files.feeds


def read_feed_lines(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Parse each non-blank line into a record with its ``brand``; corrupt lines go to ``raw_line``.

    Free-text closures are null in the record and preserved in ``closure_notes``. Unless ``strict``
    is set, a line may also be a JSON array of records, and a coordinate may be ``"NaN"`` or
    ``"Infinity"``, as Spark exports them.
    """
    paths = _find_feeds(spark, folder)
    lines = union_sources(
        {brand: spark.read.text(path) for brand, path in paths.items()}, BRAND
    )
    lines = lines.filter(col("value").rlike("[^ \t]"))
    if not strict:
        is_json_array = (
            col("value").rlike(r"^[ \t]*\[") & parse_json_value("value").isNotNull()
        )
        elements = when(
            is_json_array, array_compact(from_json("value", "array<string>"))
        )
        lines = lines.withColumn("value", explode(elements.otherwise(array("value"))))

    record = parse_json_record("value", JSON_RECORD_SCHEMA, non_finite=not strict).cast(
        RECORD_SCHEMA
    )
    notes = parse_json_record("value", StructType([_TEXT_CLOSURES_FIELD]))[
        _TEXT_CLOSURES_FIELD.name
    ]
    return compute_once(lines, {"_record": record}).select(
        "_record.*",
        when(isnull(f"_record.{CLOSURES}"), notes).alias(CLOSURE_NOTES),
        when(isnull("_record"), col("value")).alias(RAW_LINE),
        BRAND,
    )


def is_corrupt_record() -> Column:
    """Return whether a feed line failed to parse as a record."""
    return isnotnull(RAW_LINE)


def with_json_keys(feed: DataFrame) -> DataFrame:
    """Select a feed's record columns under their original, case-sensitive JSON keys."""
    present_fields = (
        field for field in JSON_RECORD_SCHEMA if find_field(feed.schema, field.name)
    )
    uses_text = has_text_closures(feed)
    fields = [
        (
            _TEXT_CLOSURES_FIELD
            if uses_text and field.name == _TEXT_CLOSURES_FIELD.name
            else field
        )
        for field in present_fields
    ]
    return conform_to_schema(feed, StructType(fields))


def write_json_feeds(spark: SparkSession, feeds: Feeds, folder: str) -> None:
    """Write each feed as JSON Lines to a new subfolder named after its brand."""

    def write_feed(brand: str) -> None:
        with_json_keys(feeds[brand]).write.json(f"{folder}/{brand}")

    run_concurrently(spark, *(partial(write_feed, brand) for brand in feeds))


def _find_feeds(spark: SparkSession, folder: str) -> dict[str, str]:
    matches = list(
        filter(
            None,
            map(_FEED_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder)),
        )
    )
    paths = {
        (match["folder"] or match["file"]).upper(): f"{folder}/{match.string}"
        for match in matches
    }
    if not matches or len(paths) < len(matches):
        raise ValueError(
            f"{folder} must hold exactly one JSON file or folder per brand"
        )
    return paths
