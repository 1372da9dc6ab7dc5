"""Connected components of entities that are transitively linked by shared values.

Components are found by alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the length of the longest path, and the number of edges never grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    when,
)

from placevault.operators.joins import lookup_join
from placevault.runtime.scratch import ScratchDir, materialise


def find_connected_components(
    df: DataFrame, entity_col: str, link_keys: Sequence[Column], component_col: str
) -> DataFrame:
    """Map each entity to the smallest entity in its component, stored in ``component_col``.

    Two entities are linked if any of their rows share a non-null value across ``link_keys``. The
    smallest entity of each component and isolated entities are omitted. Entities that share a value
    are linked to the smallest of them rather than pairwise, so n entities produce n - 1 edges.
    """
    scratch = ScratchDir(df.sparkSession)
    values = df.select(
        col(entity_col).alias("high"), explode(array(*link_keys)).alias("value")
    )
    entity_values = scratch.materialise(values.dropna())
    id_bounds = entity_values.groupBy("value").agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    links = lookup_join(
        entity_values,
        id_bounds.filter("low < last"),
        ["value"],
        "inner",
        split_by=["high"],
    )
    edges = scratch.materialise(
        links.filter("low < high").select("high", "low").distinct()
    )

    while True:
        prev_scratch = scratch
        scratch = ScratchDir(df.sparkSession)
        with prev_scratch:
            edges = scratch.materialise(
                _small_star(prev_scratch.materialise(_large_star(edges)))
            )
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias(entity_col), col("low").alias(component_col)
            )


def with_component_aggregates(
    members: DataFrame, components: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per entity in ``members``, with its component and that component's aggregates.

    ``components`` is the output of :func:`find_connected_components`. An entity missing from it
    uses its own ID as the component ID.
    """
    entity_col, component_col = components.columns
    labelled = lookup_join(members, components, [entity_col]).withColumn(
        component_col, coalesce(component_col, entity_col)
    )
    labelled = materialise(labelled)
    per_component = labelled.groupBy(component_col).agg(*aggregates)
    entities = labelled.select(entity_col, component_col).distinct()
    with_aggregates = lookup_join(
        entities, per_component, [component_col], split_by=[entity_col]
    )
    return with_aggregates.select(entity_col, *per_component.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with its own smallest neighbour, if that is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, ["low"], split_by=["high"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_rewiring = col("low") != col("smallest")
    rewired = lookup_join(
        edges, min_neighbours, ["high"], "inner", split_by=["low"]
    ).select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
