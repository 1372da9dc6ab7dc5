"""Measure and limit the re-identification risk of unencrypted fields using k-anonymity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from placevault.functions.geo import grid_cell_index
from placevault.operators.joins import lookup_join
from placevault.operators.schema import union_all, pad_with_group_rows
from placevault.runtime.scratch import materialise

_LEAF_COLUMNS = ["_lat_leaf", "_lon_leaf"]
_CELL_COLUMNS = ["level", "lat_cell", "lon_cell"]


def measure_reidentification_risk(
    df: DataFrame, entity_col: str, identifiers: Mapping[str, Column], crowd: int
) -> DataFrame:
    """Count the entities that violate k-anonymity (k = ``crowd``) for each named quasi-identifier.

    Each identifier is a string expression, null where it does not apply. A group is the set of
    distinct entities that share a value. Returns ``identifier``, ``n_groups``, ``n_entities``,
    ``n_alone`` (entities in any group of size one) and ``n_exposed`` (entities in any group
    smaller than ``crowd``).
    """
    identifiers_df = df.select(
        entity_col, *(value.alias(name) for name, value in identifiers.items())
    )
    unpivoted_df = identifiers_df.unpivot(
        [entity_col], list(identifiers), "identifier", "value"
    )
    members_df = materialise(unpivoted_df.filter(isnotnull("value")).distinct())

    # The first ``crowd`` members show whether a group reaches the threshold, and cover the whole
    # group if it does not. Spark applies this limit per task before the shuffle, avoiding skew.
    group_window = Window.partitionBy("identifier", "value")
    ranked_df = members_df.withColumn(
        "seat", row_number().over(group_window.orderBy(entity_col))
    )
    capped_df = ranked_df.filter(col("seat") <= crowd).withColumn(
        "size", count("*").over(group_window)
    )

    combined_df = union_all([members_df.drop("value"), capped_df.drop("value")])
    entity_stats_df = combined_df.groupBy("identifier", entity_col).agg(
        count_if(col("seat") == 1).alias("n_groups_led"),
        F.min("size").alias("smallest"),
    )
    return (
        pad_with_group_rows(entity_stats_df, "identifier", list(identifiers))
        .groupBy("identifier")
        .agg(
            zeroifnull(F.sum("n_groups_led")).alias("n_groups"),
            count(entity_col).alias("n_entities"),
            count_if(col("smallest") == 1).alias("n_alone"),
            count_if(col("smallest") < crowd).alias("n_exposed"),
        )
    )


def generalise_positions(
    points: DataFrame, entity_col: str, *, crowd: int, finest_level: int
) -> DataFrame:
    """Generalise ``latitude`` and ``longitude`` to the finest cell with ``crowd`` or more entities.

    Cells at level L are ``2**-L`` degrees wide. Returns distinct rows of ``entity_col``, ``level``,
    ``lat_cell``, ``lon_cell`` and ``cell_size``. The last four are null if even the point's level-0
    cell has fewer than ``crowd`` entities.
    """
    leaf_indices = (
        grid_cell_index(col(axis), 2**finest_level)
        for axis in ("latitude", "longitude")
    )
    entity_leaves_df = materialise(
        points.select(entity_col, *leaf_indices)
        .toDF(entity_col, *_LEAF_COLUMNS)
        .distinct()
    )
    leaf_counts_df = materialise(
        entity_leaves_df.groupBy(*_LEAF_COLUMNS).agg(count("*").alias("cell_size"))
    )
    cell_counts_df = _count_entities_per_cell(
        entity_leaves_df, leaf_counts_df, entity_col, finest_level
    )
    eligible_cells_df = materialise(cell_counts_df.filter(col("cell_size") >= crowd))

    enclosing_cells_df = _explode_cell_levels(
        leaf_counts_df.drop("cell_size"), finest_level
    )
    # Cells are nested, so a leaf's finest eligible cell also has the fewest entities.
    finest_cells_df = (
        lookup_join(enclosing_cells_df, eligible_cells_df, _CELL_COLUMNS, "inner")
        .groupBy(*_LEAF_COLUMNS)
        .agg(F.max("level").alias("level"), F.min("cell_size").alias("cell_size"))
    )
    generalised_df = lookup_join(
        entity_leaves_df, finest_cells_df, _LEAF_COLUMNS
    ).withColumns(_cell_at_level(finest_level))
    return generalised_df.select(entity_col, *_CELL_COLUMNS, "cell_size").distinct()


def _count_entities_per_cell(
    entity_leaves_df: DataFrame,
    leaf_counts_df: DataFrame,
    entity_col: str,
    finest_level: int,
) -> DataFrame:
    """Count the distinct entities in each cell at every level.

    Summing leaf counts overcounts entities that appear in several leaf cells. Only those few
    entities are exploded across the levels, to subtract the overcount.
    """
    multi_leaf_ids_df = (
        entity_leaves_df.groupBy(entity_col).count().filter("count > 1").drop("count")
    )
    multi_leaf_df = lookup_join(
        entity_leaves_df, multi_leaf_ids_df, [entity_col], "left_semi"
    )
    corrections_df = (
        _explode_cell_levels(multi_leaf_df, finest_level)
        .groupBy(*_CELL_COLUMNS, entity_col)
        .agg((1 - count("*")).alias("cell_size"))
    )
    partial_counts_df = union_all(
        [_explode_cell_levels(leaf_counts_df, finest_level), corrections_df]
    )
    return partial_counts_df.groupBy(*_CELL_COLUMNS).agg(
        F.sum("cell_size").alias("cell_size")
    )


def _explode_cell_levels(df: DataFrame, finest_level: int) -> DataFrame:
    levels = explode(sequence(lit(0), lit(finest_level)))
    return df.withColumn("level", levels).withColumns(_cell_at_level(finest_level))


def _cell_at_level(finest_level: int) -> dict[str, Column]:
    return {
        cell_col: expr(f"shiftright({leaf_col}, {finest_level} - level)")
        for cell_col, leaf_col in zip(_CELL_COLUMNS[1:], _LEAF_COLUMNS)
    }
