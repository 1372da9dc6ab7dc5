"""Schema drift, change history and file-level audits derived from delivery lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, inline, when

from placevault.functions.json_shape import json_shape, shape_paths
from placevault.operators.dedup import latest_per_key
from placevault.operators.joins import lookup_join
from placevault.operators.nested import leaf_name
from placevault.operators.schema import move_to_front
from placevault.operators.timelines import (
    RunningAggregate,
    build_version_history,
    with_running_aggregates,
)
from placevault.places.deliveries import with_place_id, is_invalid, parse_valid_lines
from placevault.places.schema import BRAND, PLACE, PLACE_ID, PLACE_KEY
from placevault.runtime.scratch import materialise
from placevault.runtime.sizing import repartition_small_input

_EXPORT_KEY = (*PLACE_KEY, "exported_at")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the line count and first export time per brand, JSON ``path`` and ``json_type``.

    Lines are pre-aggregated by JSON shape, so paths are exploded once per shape, not per line.
    """
    by_shape = repartition_small_input(lines).groupBy(
        BRAND, json_shape("payload").alias("shape")
    )
    path_stats = (
        by_shape.agg(count("*").alias("n_lines"), F.min("exported_at").alias("since"))
        .select("*", inline(shape_paths("shape")))
        .groupBy(BRAND, "path", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"), F.min("since").alias("first_exported_at")
        )
    )
    n_brands = count("*").over(Window.partitionBy("path", "json_type"))
    return path_stats.withColumn("n_brands", n_brands.cast("int"))


def build_place_history(lines: DataFrame, tracked_fields: Sequence[str]) -> DataFrame:
    """Build each place's version history of ``tracked_fields``, using the last line per export."""
    parsed = parse_valid_lines(lines, tracked_fields).select(
        *_EXPORT_KEY, "line_id", *tracked_fields
    )
    snapshots = latest_per_key(parsed, _EXPORT_KEY, ["line_id"])
    history = build_version_history(
        snapshots, PLACE_KEY, "exported_at", list(map(leaf_name, tracked_fields))
    )
    return move_to_front(history, *PLACE)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report total, valid and stale line counts and the maximum delay for each delivered file.

    A line is stale if a later export of its place had already been received.
    """
    arrivals = (
        with_place_id(lines).groupBy(*_EXPORT_KEY, "file_name", "received_at").count()
    )
    arrivals = materialise(arrivals)

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    delay = (col("received_at") - col("exported_at")).cast("interval second")
    return (
        lookup_join(
            arrivals,
            _find_superseded_exports(arrivals.filter(~is_invalid())),
            _EXPORT_KEY,
        )
        .groupBy(BRAND, "file_name")
        .agg(
            F.sum("count").alias("n_lines"),
            count_lines_where(~is_invalid()).alias("n_valid"),
            count_distinct(PLACE_ID).alias("n_places"),
            count_lines_where(col("overtaken_at") < col("received_at")).alias(
                "n_stale"
            ),
            floor(F.max(delay).cast("decimal(19, 6)"))
            .cast("bigint")
            .alias("max_delay_seconds"),
        )
    )


def _find_superseded_exports(arrivals: DataFrame) -> DataFrame:
    """Find exports with lines received after ``overtaken_at``, when a newer export first arrived."""
    exports = arrivals.groupBy(*_EXPORT_KEY).agg(
        F.min("received_at").alias("first_in"), F.max("received_at").alias("last_in")
    )
    superseded_at = RunningAggregate("min", col("first_in"), over="later")
    annotated = with_running_aggregates(
        exports, PLACE_KEY, "exported_at", {"overtaken_at": superseded_at}
    )
    return annotated.filter("overtaken_at < last_in").select(
        *_EXPORT_KEY, "overtaken_at"
    )
