"""Queries on the coverage and opening times of places, services and partners."""

from pyspark.sql import DataFrame, SparkSession

from placevault.analysis import availability
from placevault.places.schema import CLOSURES, HOURS, PARTNERS, SERVICES
from placevault.plans.dataset import Dataset

MAIN_SERVICES = ("COUNTER", "PICKUP", "DELIVERY")


def brand_province_services(spark: SparkSession, folder: str) -> DataFrame:
    """Count places per brand and province, in total and for each main service."""
    feed_df, provinces = Dataset(spark, folder).rows_and_provinces()
    return availability.count_places_by_province(feed_df, provinces, MAIN_SERVICES)


def service_partner_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the places and provinces covered by each combination of service and partner."""
    feed_df, provinces = Dataset(spark, folder).rows_and_provinces(SERVICES, PARTNERS)
    return availability.compute_partner_coverage(feed_df, provinces)


def closure_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each place's overlapping or adjacent closures into contiguous periods."""
    return availability.merge_closure_periods(
        Dataset(spark, folder).feed_rows(CLOSURES)
    )


def daily_open_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of minutes each place is open on each day."""
    return availability.compute_daily_open_minutes(
        Dataset(spark, folder).feed_rows(HOURS)
    )


def open_during_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a place is listed as open during an announced closure."""
    return availability.find_open_days_in_closures(
        Dataset(spark, folder).feed_rows(HOURS, CLOSURES)
    )


def nearest_service_place(
    spark: SparkSession, folder: str, service: str = "PICKUP"
) -> DataFrame:
    """For each place without ``service``, find the nearest place that offers it."""
    return availability.find_nearest_with_service(
        Dataset(spark, folder).feed_rows(), service
    )
