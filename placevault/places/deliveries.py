"""Deliveries: raw JSON lines, one full place record each, that may be late, duplicated or malformed.

A line is valid if its payload is exactly one JSON object whose ``placeId`` is an unquoted 64-bit
integer. The latest line for a place is chosen by ``exported_at``, with ``line_id`` as tie-breaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnull, lit, percentile_approx, when

from placevault.functions.binding import let
from placevault.functions.strict_json import parse_json_record, parse_json_value
from placevault.operators.dedup import latest_per_key
from placevault.operators.nested import compute_once
from placevault.operators.schema import lower_case_names, select_fields
from placevault.places.schema import (
    DELIVERY_LINE_SCHEMA,
    JSON_RECORD_SCHEMA,
    PLACE_ID,
    PLACE_KEY,
)
from placevault.runtime.sizing import repartition_small_input

RECENCY_ORDER = ("exported_at", "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of delivery lines."""
    return spark.read.schema(DELIVERY_LINE_SCHEMA).parquet(path)


def parse_lines(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Append the parsed record's columns. ``placeid`` is null if and only if the line is invalid.

    Pass the required ``fields`` as dotted paths to let the parser skip all others.
    """
    schema = (
        JSON_RECORD_SCHEMA
        if fields is None
        else select_fields(JSON_RECORD_SCHEMA, [PLACE_ID, *fields])
    )
    record = parse_json_record("payload", schema).cast(lower_case_names(schema))
    parsed = compute_once(
        repartition_small_input(lines.drop(PLACE_ID)), {"_record": record}
    )
    return parsed.select("*", "_record.*").drop("_record")


def with_place_id(lines: DataFrame) -> DataFrame:
    """Append only ``placeid``, which takes a third of the time of parsing the whole record."""
    return parse_lines(lines, fields=[])


def is_invalid() -> Column:
    """Return a condition that is true for parsed lines that cannot be loaded."""
    return isnull(PLACE_ID)


def validate_lines(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse lines, populating ``payload`` and a rejection ``reason`` only for invalid ones."""
    error_columns = {"reason": _rejection_reason(), "payload": col("payload")}
    return parse_lines(lines, fields).withColumns(
        {name: when(is_invalid(), value) for name, value in error_columns.items()}
    )


def parse_valid_lines(
    lines: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines and return the valid ones without their payload."""
    return parse_lines(lines, fields).filter(~is_invalid()).drop("payload")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each place, with only ``placeid`` parsed."""
    return latest_per_key(
        with_place_id(lines).filter(~is_invalid()), PLACE_KEY, RECENCY_ORDER
    )


def split_into_arrival_batches(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split stored lines into consecutive batches of similar size, ordered by ``received_at``."""
    fractions = [i / n_batches for i in range(1, n_batches)]
    quantiles = percentile_approx("received_at", fractions, accuracy=100).cast(
        "array<string>"
    )
    cutoffs = lines.agg(quantiles).first()[0] if fractions else None
    batches, remaining = [], lines
    for cutoff in cutoffs or ():
        in_batch = col("received_at") <= lit(cutoff).cast(
            lines.schema["received_at"].dataType
        )
        batches.append(remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    return [*batches, remaining]


def _rejection_reason() -> Column:
    def classify_error(json_value: Column) -> Column:
        place_id = from_json(json_value, "placeId string")["placeId"]
        return (
            when(json_value.isNull(), "malformed")
            .when(~json_value.startswith("{"), "not_object")
            .when(place_id.isNull(), "no_id")
            .otherwise("bad_id")
        )

    has_content = col("payload").rlike(r"[^ \t\r\n]")
    return when(
        has_content, let(parse_json_value("payload"), classify_error)
    ).otherwise("empty")
