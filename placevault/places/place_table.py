"""The place table: one row per record, with location and services as top-level columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placevault.operators.encoding import add_indicators, indicator_names, list_labels
from placevault.operators.ranges import RangeTable
from placevault.places.provinces import with_province
from placevault.places.schema import HOURS, LATITUDE, LONGITUDE, POSTAL_CODE, SERVICES


def build_place_rows(records: DataFrame, provinces: RangeTable) -> DataFrame:
    """Add ``postal_code``, ``lat``, ``lon`` and ``province``.

    Drops ``geocoordinates`` and the opening hours. Partners remain an array.
    """
    location_columns = {
        "postal_code": col(POSTAL_CODE),
        "lat": col(LATITUDE),
        "lon": col(LONGITUDE),
    }
    return with_province(records.withColumns(location_columns), provinces).drop(
        "geocoordinates", HOURS
    )


def with_service_indicators(places: DataFrame, records: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column to ``places`` for each service in their source ``records``.

    Call this last to keep the extra columns out of joins and shuffles.
    """
    column_names = indicator_names(list_labels(records, SERVICES), "service")
    return add_indicators(places, SERVICES, column_names)
