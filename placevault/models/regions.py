"""Classifier that predicts a named region from latitude and longitude."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    hypot,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
)

from placevault.functions.geo import grid_cell_index
from placevault.operators.joins import lookup_join
from placevault.operators.nested import compute_once
from placevault.runtime.scratch import materialise
from placevault.runtime.sizing import find_hot_keys

_CELL_COLUMNS = ["_cells_per_degree", "_lat_cell", "_lon_cell"]


@dataclass(frozen=True)
class RegionModel:
    """Majority-vote classifier on nested grids, with a fallback to each region's median centre.

    A point is assigned the region of the finest enclosing cell that has a clear majority, or else
    the region with the nearest centre. Training is two aggregations and prediction is one
    equi-join per grid, so no pairwise comparison of points is needed. All inputs must have valid
    ``latitude`` and ``longitude`` values.
    """

    grids: Sequence[int]
    cells: DataFrame
    centres: DataFrame

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        region_col: str,
        *,
        grids: Sequence[int] = (64, 16, 8),
        min_votes: int = 2,
        min_share: float = 0.7,
    ) -> Self:
        """Fit the model on ``points``, which is scanned twice.

        Args:
            grids: the resolution of each grid, in cells per degree.
            min_votes: the minimum number of a cell's points labelled with the majority region.
            min_share: the minimum fraction of a cell's points labelled with the majority region.
        """
        labelled_df = points.select(
            "latitude", "longitude", col(region_col).alias("region")
        )
        exploded_df = labelled_df.withColumn("_grid", explode(lit(list(grids))))
        votes_df = (
            exploded_df.withColumns(_grid_cell_columns(col("_grid")))
            .groupBy(*_CELL_COLUMNS, "region")
            .count()
        )
        cell_stats_df = votes_df.groupBy(*_CELL_COLUMNS).agg(
            F.max(struct("count", "region")).alias("winner"),
            F.sum("count").alias("turnout"),
        )
        required_votes = greatest(col("turnout") * min_share, lit(min_votes))
        cells_df = cell_stats_df.filter(col("winner.count") >= required_votes).select(
            *_CELL_COLUMNS, "winner.region"
        )
        centres_df = labelled_df.groupBy("region").agg(
            *(
                percentile_approx(axis, 0.5).alias(axis)
                for axis in ("latitude", "longitude")
            )
        )
        sorted_grids = sorted(grids, reverse=True)
        return cls(sorted_grids, materialise(cells_df), materialise(centres_df))

    def predict(self, points: DataFrame, output_col: str) -> DataFrame:
        """Append the predicted region, which is null only if the training set was empty."""
        joined_df = points
        region_cols = [f"_region_{grid}" for grid in self.grids]
        for grid, region_col in zip(self.grids, region_cols):
            cells_df = self.cells.filter(
                col(_CELL_COLUMNS[0]) == grid
            ).withColumnRenamed("region", region_col)
            cell_exprs = _grid_cell_columns(lit(grid))
            find_hot_cells = partial(
                find_hot_keys, points.withColumns(cell_exprs), _CELL_COLUMNS
            )
            joined_df = lookup_join(
                joined_df.withColumns(cell_exprs),
                cells_df,
                _CELL_COLUMNS,
                hot_keys=find_hot_cells,
            )
        centres = self.centres.agg(collect_list(struct("*"))).scalar()
        with_centres_df = compute_once(
            joined_df, {"_centres": when(coalesce(*region_cols).isNull(), centres)}
        )
        nearest_region = array_min(transform("_centres", _distance_sort_key))["region"]
        return with_centres_df.select(
            *points.columns, coalesce(*region_cols, nearest_region).alias(output_col)
        )


def _distance_sort_key(centre: Column) -> Column:
    offsets = (col(axis) - centre[axis] for axis in ("latitude", "longitude"))
    return struct(hypot(*offsets), centre["region"].alias("region"))


def _grid_cell_columns(grid: Column) -> dict[str, Column]:
    return dict(
        zip(
            _CELL_COLUMNS,
            (
                grid,
                grid_cell_index(col("latitude"), grid),
                grid_cell_index(col("longitude"), grid),
            ),
        )
    )
