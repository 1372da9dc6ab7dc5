"""Jobs that ingest and validate brand feeds before publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from placevault.functions.arrays import has_entries, length
from placevault.functions.flags import true_condition_names
from placevault.functions.text import is_blank, is_digits
from placevault.jobs.report import JobResult, report, report_by_group
from placevault.operators.profile import count_rows_by_stage
from placevault.places.deliveries import is_invalid, validate_lines
from placevault.places.feed_files import RAW_LINE, is_corrupt_record, read_feed_lines
from placevault.places.feeds import CLOSURE_NOTES, Feeds, merge_feeds
from placevault.places.schema import (
    BRAND,
    DELIVERY_LINE_SCHEMA,
    HOUSE_NUMBER,
    PLACE_ID,
    POSTAL_CODE,
    RECORD_SCHEMA,
    STREET,
)
from placevault.places.views import has_position
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import use_concurrent_writers
from placevault.sources import files
from placevault.sources.quarantine import (
    OUTCOME_COLUMN,
    ValidatedTable,
    with_outcome,
    write_with_quarantine,
)


def load_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    strict: bool = False
) -> JobResult:
    """Load the brands' JSON feeds as typed records and quarantine corrupt lines.

    Both tables are partitioned by brand and overwritten. The result's breakdown has ``loaded`` and
    ``damaged`` line counts per brand. With ``strict``, only plain JSON objects are loaded.

    Lines are parsed once and staged in a scratch directory partitioned by outcome, so each write
    scans only its own partition.
    """
    filesystem.require_disjoint_paths(spark, source, output, quarantine)
    with ScratchDir(spark) as scratch, use_concurrent_writers(spark):
        parsed_df = read_feed_lines(spark, source, strict=strict).drop(CLOSURE_NOTES)
        staged = ValidatedTable(
            scratch.materialise(
                with_outcome(parsed_df, is_corrupt_record()), OUTCOME_COLUMN
            )
        )
        records_df = staged.accepted.select(*RECORD_SCHEMA.names, BRAND)
        corrupt_df = staged.quarantined.select(RAW_LINE, BRAND).hint("rebalance")
        loaded_df = files.write_partitioned(records_df, output, BRAND)
        quarantined_df = files.write_partitioned(corrupt_df, quarantine, BRAND)
    counts_df = _count_per_brand({"loaded": loaded_df, "damaged": quarantined_df})
    return report_by_group("load feeds", loaded_df, counts_df)


def conform_feeds(feeds: Feeds) -> JobResult:
    """Merge the feeds into the record schema and report the number of free-text closures dropped."""
    merged_df = merge_feeds(feeds, keep_notes=True)
    n_notes = merged_df.agg(F.sum(length(CLOSURE_NOTES))).first()[0] or 0
    return report(
        "conform feeds", merged_df.drop(CLOSURE_NOTES), text_closures_discarded=n_notes
    )


def validate_feeds(feeds: Feeds, output: str) -> ValidatedTable:
    """Deduplicate, validate and write records, quarantining those with any ``problems``."""
    records_df = (
        merge_feeds(feeds, keep_notes=True)
        .distinct()
        .withColumn("problems", _failed_validation_rules())
    )
    return write_with_quarantine(records_df, has_entries("problems"), output)


def ingest_lines(lines_df: DataFrame, output: str) -> ValidatedTable:
    """Write valid lines as typed records by brand, and quarantine invalid lines with a reason."""
    return write_with_quarantine(validate_lines(lines_df), is_invalid(), output, BRAND)


def quarantine_lines(lines_df: DataFrame, quarantine: str) -> JobResult:
    """Write only the invalid lines, by brand, and report accepted and rejected counts per brand.

    Only the id is parsed from each payload, so this is much cheaper than a full load.
    """
    invalid_df = validate_lines(lines_df, fields=[]).filter(is_invalid())
    quarantined_df = files.write_partitioned(
        invalid_df.select(*DELIVERY_LINE_SCHEMA.names, "reason").hint("rebalance"),
        quarantine,
        BRAND,
    )
    per_brand_df = _count_per_brand({"read": lines_df, "rejected": quarantined_df})
    counts_df = per_brand_df.selectExpr(
        BRAND, "read - rejected AS accepted", "rejected"
    )
    return report_by_group("quarantine lines", quarantined_df, counts_df)


def _count_per_brand(dfs_by_stage: dict[str, DataFrame]) -> DataFrame:
    counts_df = count_rows_by_stage(dfs_by_stage, [BRAND])
    return (
        counts_df.groupBy(BRAND)
        .pivot("stage", list(dfs_by_stage))
        .sum("n_rows")
        .fillna(0)
    )


def _failed_validation_rules() -> Column:
    rules = {
        "no_id": isnull(PLACE_ID),
        "no_street": is_blank(STREET),
        "no_house_number": is_blank(HOUSE_NUMBER),
        "bad_postal_code": ~is_digits(POSTAL_CODE),
        "bad_position": ~has_position(),
        "text_closures": has_entries(CLOSURE_NOTES),
    }
    return true_condition_names(rules)
