"""Test that the models learn known patterns from synthetic data."""

import pytest
from pyspark.sql.functions import array, col, expr, lit

from placevault.models.propensity import PropensityModel, hash_feature
from placevault.models.regions import RegionModel
from tests.support.rows import column


@pytest.fixture
def points(spark):
    """Return points in two concentric zones, which distance to the centroid cannot separate."""
    points_df = spark.range(6000, numPartitions=4).selectExpr(
        "id", "50 + rand(1) AS latitude", "rand(200) - 0.5 AS longitude"
    )
    zone_expr = "if(hypot(latitude - 50.5, longitude) < 0.35, 'in', 'out') AS zone"
    return points_df.selectExpr("*", zone_expr)


def test_region_model_separates_concentric_regions(points):
    model = RegionModel.fit(points.filter("id % 5 != 0"), "zone")
    predictions_df = model.predict(points.filter("id % 5 = 0"), "guess")
    assert predictions_df.filter("guess = zone").count() > 0.93 * 1200


def test_point_far_from_training_data_falls_back_to_nearest_centroid(points):
    train_df = points.withColumn("zone", expr("if(longitude < 0, 'w', 'e')"))
    model = RegionModel.fit(train_df, "zone")
    far_east_df = points.withColumn("longitude", lit(120.0))
    assert set(column(model.predict(far_east_df, "guess"), "guess")) == {"e"}


def test_region_model_predicts_null_without_training_data(points):
    model = RegionModel.fit(points.limit(0), "zone")
    assert set(column(model.predict(points, "guess"), "guess")) == {None}


def predict_probabilities(spark, label_expr: str, n_rows: int = 6000) -> dict:
    df = spark.range(6000).selectExpr("id", "nullif(id % 3, 2) AS kind")
    df = df.withColumns(
        {"y": expr(label_expr), "traits": array(hash_feature("kind", col("kind")))}
    )
    model = PropensityModel.fit(df.limit(n_rows), "traits", "y")
    return dict(df.select("kind", model.probability("traits")).distinct().collect())


def test_probabilities_match_positive_rate_per_category_including_null(spark):
    label_expr = "int(id % 10 < CASE kind WHEN 0 THEN 1 WHEN 1 THEN 5 ELSE 8 END)"
    assert predict_probabilities(spark, label_expr) == pytest.approx(
        {0: 0.1, 1: 0.5, None: 0.8}, abs=0.02
    )


@pytest.mark.parametrize(
    ("outcome", "n_rows", "expected"), [("1", 9, 1), ("0", 9, 0), ("1", 0, 0.5)]
)
def test_single_class_or_empty_training_data_gives_constant_probability(
    spark, outcome, n_rows, expected
):
    assert set(predict_probabilities(spark, outcome, n_rows).values()) == {expected}


def test_region_model_supports_high_cardinality_labels(spark):
    points_df = spark.range(1001).selectExpr(
        "id / 20 latitude", "1D longitude", "string(id) zone"
    )
    predictions_df = RegionModel.fit(points_df, "zone").predict(points_df, "guess")
    assert predictions_df.filter("guess = zone").count() == 1001
