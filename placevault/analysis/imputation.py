"""Model-based imputation of missing provinces and services, with 20% of places held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    transform,
    when,
)

from placevault.functions.arrays import distinct_labels, contains_label
from placevault.models.propensity import PropensityModel, hash_feature
from placevault.models.regions import RegionModel
from placevault.operators.encoding import indicator_names
from placevault.operators.ranges import RangeTable
from placevault.places.feeds import filter_with_place_id
from placevault.places.provinces import with_province
from placevault.places.schema import (
    BRAND,
    LATITUDE,
    LONGITUDE,
    PARTNERS,
    PLACE,
    PLACE_ID,
    SERVICES,
)
from placevault.places.views import has_position
from placevault.runtime.scratch import materialise


def predict_provinces(records: DataFrame, provinces: RangeTable) -> DataFrame:
    """A ``predicted_province`` for every usable position, learnt from those with a postal code."""
    geocoded = with_province(
        filter_with_place_id(records).filter(has_position()), provinces
    )
    points = geocoded.select(PLACE_ID, LATITUDE, LONGITUDE, "province").distinct()
    points = materialise(points.withColumn("split", _split("province")))
    model = RegionModel.fit(points.filter("split = 'train'"), "province")
    return model.predict(points, "predicted_province")


def predict_service(records: DataFrame, service: str) -> DataFrame:
    """Predict each record's ``probability`` of a service from brand, ensign, type and partners."""
    label_col = indicator_names([service], "has")[service]
    partners = coalesce(distinct_labels(PARTNERS), array())
    features = concat(
        array(
            *(
                hash_feature(path, col(path))
                for path in (BRAND, "ensign.id", "placetype.id")
            )
        ),
        transform(partners, lambda partner: hash_feature("partner", partner)),
    )
    examples = filter_with_place_id(records).select(
        *PLACE,
        col("ensign.id").alias("ensign_id"),
        col("placetype.id").alias("placetype_id"),
        when(isnotnull(SERVICES), contains_label(SERVICES, service).cast("int")).alias(
            label_col
        ),
        features.alias("traits"),
    )
    examples = materialise(examples.withColumn("split", _split(label_col)))
    model = PropensityModel.fit(examples.filter("split = 'train'"), "traits", label_col)
    return examples.withColumn("probability", model.probability("traits")).drop(
        "traits"
    )


def _split(label_col: str) -> Column:
    """Assign the train/test split by place id to prevent leakage. Every row is still scored."""
    is_held_out = col(PLACE_ID) % 5 == 0
    return (
        when(isnull(label_col), "unknown").when(is_held_out, "test").otherwise("train")
    )
