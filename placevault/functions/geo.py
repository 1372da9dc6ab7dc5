"""Validation and square-grid indexing for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit


def is_usable_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and not the (0, 0) placeholder. Never returns null.

    Spark orders NaN above every number, so NaN also fails the range check.
    """
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def grid_cell_index(degrees: Column, cells_per_degree: int | Column) -> Column:
    """Return the grid cell index for the latitude or longitude of a valid position."""
    return floor(degrees * cells_per_degree).cast("int")
