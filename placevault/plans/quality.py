"""Data quality checks to run before publishing: completeness, conflicts and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from placevault.analysis import feeds
from placevault.analysis.published import reconcile
from placevault.jobs.intake import validate_feeds
from placevault.operators.nested import split_on_empty
from placevault.operators.profile import count_rows_by_stage
from placevault.operators.ranking import top_rows
from placevault.operators.schema import union_sources
from placevault.places.schema import BRAND, CLOSURES, PLACE, PLACE_ID
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each brand's rows at every stage from its feed to the long table."""
    return feeds.count_rows_per_stage(Dataset(spark, folder).feeds)


def closure_list_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count each brand's rows with and without closures, whether given as date ranges or text."""
    feeds_by_brand = Dataset(spark, folder).feeds
    splits = zip(*(split_on_empty(feed, CLOSURES) for feed in feeds_by_brand.values()))
    non_empty_df, empty_df = (
        union_sources(
            {brand: df.select() for brand, df in zip(feeds_by_brand, split_dfs)}, BRAND
        )
        for split_dfs in splits
    )
    counts = count_rows_by_stage(
        {"with_closures": non_empty_df, "without_closures": empty_df}, [BRAND]
    )
    return counts.select(BRAND, col("stage").alias("side"), "n_rows")


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields are in each brand's schema and how often they are populated."""
    return feeds.field_coverage_by_brand(Dataset(spark, folder).feeds)


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined feed records with the validation checks that each one failed."""
    result = validate_feeds(
        Dataset(spark, folder).feeds, ScratchDir(spark).path("records")
    )
    return result.quarantined.select(*PLACE, "branchid", "problems")


def dropped_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find the records that the classic publish would silently drop, and the field responsible."""
    return feeds.find_dropped_records(Dataset(spark, folder).feeds)


def largest_fanouts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Return the ``n`` places that will add the most rows to the long table."""
    row_counts = feeds.count_long_rows_per_place(Dataset(spark, folder).feeds)
    return top_rows(row_counts, [desc("n_long_rows"), PLACE_ID, BRAND], n)


def place_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the place IDs used by multiple distinct records, which would share an encryption key."""
    return feeds.find_id_conflicts(Dataset(spark, folder).feeds)


def unmatched_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which postal codes match no province and why, so sources or ranges can be fixed."""
    return feeds.find_unmatched_postal_codes(
        *Dataset(spark, folder).rows_and_provinces()
    )


def published_feed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the places that are new, removed, undecryptable or relocated since the last publish."""
    dataset = Dataset(spark, folder)
    return reconcile(dataset.published, dataset.place_keys, dataset.feed_rows())
