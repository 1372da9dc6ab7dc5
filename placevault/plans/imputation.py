"""Queries that impute missing values in feed records."""

from pyspark.sql import DataFrame, SparkSession

from placevault.analysis.imputation import predict_provinces, predict_service
from placevault.places.feeds import distinct_records, filter_feeds_with_lists
from placevault.places.schema import PARTNERS, PLACE, SERVICES
from placevault.plans.dataset import Dataset


def province_from_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a province for each valid position, as a fallback for the postal code lookup."""
    dataset = Dataset(spark, folder)
    return predict_provinces(dataset.feed_rows(), dataset.provinces)


def missing_service_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each record offers pickup, to impute missing service lists."""
    feeds = filter_feeds_with_lists(Dataset(spark, folder).feeds, SERVICES)
    records = distinct_records(feeds, *PLACE, "ensign", "placetype", SERVICES, PARTNERS)
    return predict_service(records, "PICKUP")
