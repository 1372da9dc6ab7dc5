"""Profiling queries on the published table (previews, sizes and skew) that need no decryption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placevault.analysis.published import (
    build_brand_sketches,
    rows_per_place_percentiles,
)
from placevault.operators import profile
from placevault.operators.nested import leaf_name
from placevault.operators.ranking import top_rows
from placevault.places.schema import BRAND, CITY, PARTNERS, PLACE_ID, POSTAL_CODE
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.catalog import query_views


def single_row_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find the places with a single published row, using Spark SQL over a named view."""
    query = """
        SELECT placeid, count(*) AS n_rows
        FROM published_places
        GROUP BY placeid
        HAVING n_rows <= 1
    """
    return query_views(spark, query, published_places=Dataset(spark, folder).published)


def place_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` published places in deterministic order, without protected fields."""
    places = Dataset(spark, folder).published.select(PLACE_ID, BRAND, POSTAL_CODE, CITY)
    return top_rows(places.distinct(), places.columns, n)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct places, postal codes and positions, per brand and overall (null brand).

    The table is scanned once to store a sketch per brand; the total is computed from the sketches.
    """
    sketches = build_brand_sketches(Dataset(spark, folder).published)
    stored_sketches = files.write_partitioned(
        sketches, ScratchDir(spark).path("sketches"), BRAND
    )
    return profile.estimate_distinct_counts(stored_sketches, BRAND)


def approx_fanout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the row count per place for each brand, to guide partition sizing."""
    return rows_per_place_percentiles(Dataset(spark, folder).published, (50, 90, 99))


def frequent_values(
    spark: SparkSession, folder: str, min_percent: int = 1
) -> DataFrame:
    """Find the places, postal codes and partners frequent enough to skew joins or partitions."""
    attributes = {
        leaf_name(path): col(path) for path in (PLACE_ID, POSTAL_CODE, PARTNERS)
    }
    frequent_df = profile.frequent_values(
        Dataset(spark, folder).published, attributes, min_percent
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")
