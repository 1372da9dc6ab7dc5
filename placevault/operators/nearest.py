"""Exact nearest-neighbour search on the globe, with no distance limit and no cross join.

Targets are indexed in a hierarchical grid. Each cell has a 3D bounding box and one representative
target. The search is a level-by-level branch and bound: the representatives give an upper bound on
the distance, and only cells whose bounding box is closer than that are expanded. Each level is one
equi-join on the parent cell, which returns all its children in a single row, so children pruned by
a sibling are never shuffled.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    col,
    collect_list,
    cos,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
    xxhash64,
)

from placevault.operators.joins import lookup_join
from placevault.operators.schema import union_all
from placevault.runtime.scratch import ScratchDir, materialise

EARTH_RADIUS_KM = 6371
POSITION = ["latitude", "longitude"]

_AXES = "xyz"
_COARSEST_DEGREES = 22.5
_SPLITS_PER_LEVEL = 4
# A cell with at most this many targets is split directly into one child per target.
_LEAF_SIZE = 32
# Distance on the unit sphere; about six micrometres on Earth.
_TOLERANCE = 1e-12


def find_nearest_targets(
    points: DataFrame, targets: DataFrame, target_id: str
) -> DataFrame:
    """Return the ``nearest`` target ID and ``distance_km`` for each distinct position in ``points``.

    Both inputs must have valid ``latitude`` and ``longitude`` values. Distances are great-circle
    distances. If several targets share a position, the smallest ID is returned. The result is empty
    if there are no targets.
    """
    with ScratchDir(points.sparkSession) as scratch:
        unique_targets = targets.groupBy(*POSITION).agg(
            F.min(target_id).alias("nearest")
        )
        pending_targets = scratch.materialise(
            _with_root_parent(unique_targets).withColumn("is_leaf", lit(False))
        )
        queries = scratch.materialise(
            _with_root_parent(points.select(*POSITION).distinct())
        )
        results = []
        for level in count():
            indexed_targets = pending_targets.withColumn("cell", _cell_id(level))
            cells = scratch.materialise(_summarise_cells(indexed_targets))
            search_state = scratch.materialise(_search_cells(queries, cells))
            results.append(search_state.filter("size(open) = 0").drop("open"))
            queries = search_state.select(
                *POSITION, "best", explode("open").alias("parent")
            )
            if queries.isEmpty():
                break
            cells_to_split = cells.filter("n > 1").select(
                "cell", (col("n") <= _LEAF_SIZE).alias("is_leaf")
            )
            remaining_targets = lookup_join(
                indexed_targets.drop("parent", "is_leaf"),
                cells_to_split,
                ["cell"],
                "inner",
            )
            pending_targets = scratch.materialise(
                remaining_targets.withColumnRenamed("cell", "parent")
            )

        central_angle = 2 * asin(least(col("best.chord") / 2, lit(1.0)))
        distance = (EARTH_RADIUS_KM * central_angle).alias("distance_km")
        return materialise(
            union_all(results).select(*POSITION, "best.nearest", distance)
        )


def _with_root_parent(positions: DataFrame) -> DataFrame:
    return positions.withColumn("parent", lit(0).cast("long"))


def _with_cartesian_coordinates(positions: DataFrame) -> DataFrame:
    """Add unit-sphere coordinates, which are cheaper to recompute than to shuffle."""
    latitude, longitude = map(radians, POSITION)
    return positions.withColumns(
        {
            "x": cos(latitude) * cos(longitude),
            "y": cos(latitude) * sin(longitude),
            "z": sin(latitude),
        }
    )


def _cell_id(level: int) -> Column:
    width = _COARSEST_DEGREES / _SPLITS_PER_LEVEL**level
    grid_cell_id = xxhash64("parent", *(floor(col(axis) / width) for axis in POSITION))
    return when(col("is_leaf"), xxhash64("parent", *POSITION)).otherwise(grid_cell_id)


def _summarise_cells(indexed_targets: DataFrame) -> DataFrame:
    by_cell = _with_cartesian_coordinates(indexed_targets).groupBy("parent", "cell")
    return by_cell.agg(
        F.count("*").alias("n"),
        F.min(struct("nearest", *_AXES)).alias("target"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _search_cells(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each query's ``best`` target so far and the ``open`` cells that may hold a closer one."""

    def build_norm_sql(offset: str) -> str:
        return f"sqrt({' + '.join(f'pow({offset}, 2)'.format(axis) for axis in _AXES)})"

    chord_sql = build_norm_sql("{0} - child.target.{0}")
    box_distance_sql = build_norm_sql(
        "greatest(child.low_{0} - {0}, {0} - child.high_{0}, 0)"
    )
    child = struct(*cells.drop("parent", "n").columns)
    children_by_parent = cells.groupBy("parent").agg(
        collect_list(child).alias("children")
    )
    joined = _with_cartesian_coordinates(
        lookup_join(queries, children_by_parent, ["parent"], "inner", split_by=POSITION)
    )

    candidates_sql = f"transform(children, child -> struct({chord_sql} AS chord, child.target.nearest))"
    best_candidate = array_min(expr(candidates_sql))
    with_best = joined.withColumn(
        "best",
        least(best_candidate, "best") if "best" in joined.columns else best_candidate,
    )
    open_children_sql = (
        f"filter(children, child -> {box_distance_sql} < best.chord - {_TOLERANCE})"
    )
    boxes = expr(
        f"transform({open_children_sql}, child -> struct(child.cell, {box_distance_sql} AS to_box))"
    )
    merged = (
        with_best.select(*POSITION, "best", boxes.alias("boxes"))
        .repartition(*POSITION)
        .groupBy(*POSITION)
        .agg(F.min("best").alias("best"), flatten(collect_list("boxes")).alias("boxes"))
    )
    open_boxes_sql = f"filter(boxes, box -> box.to_box < best.chord - {_TOLERANCE})"
    return merged.selectExpr(*POSITION, "best", f"{open_boxes_sql}.cell AS open")
