"""Queries that assess and mitigate disclosure risks that remain after encryption."""

from pyspark.sql import DataFrame, SparkSession

from placevault.analysis import disclosure
from placevault.plans.dataset import Dataset


def clear_text_leak_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find published places whose address is stored in plaintext or leaks via their name or URL."""
    dataset = Dataset(spark, folder)
    return disclosure.find_leaks(dataset.published, dataset.place_keys)


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published places that can be re-identified from their unencrypted fields."""
    return disclosure.count_identifiable_places(Dataset(spark, folder).published)


def location_generalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Generalise exact coordinates to the finest grid cells that satisfy k-anonymity (k = 5)."""
    return disclosure.find_k_anonymous_cells(Dataset(spark, folder).feed_rows())


def same_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group places across brands by physical site, since disclosing one discloses the others."""
    return disclosure.assign_site_ids(Dataset(spark, folder).feed_rows())


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer accounts by person so that an access or erasure request covers every key."""
    dataset = Dataset(spark, folder)
    return disclosure.assign_person_ids(
        dataset.contacts, dataset.sealed_contacts, dataset.customer_keys
    )
