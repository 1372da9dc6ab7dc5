"""Helpers for exploding arrays and for flattening and updating structs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    explode_outer,
    inline,
)
from pyspark.sql.types import StringType, StructType

from placevault.functions.arrays import distinct_labels, has_entries
from placevault.functions.binding import quoted
from placevault.operators.schema import field_types


def explode_array(
    df: DataFrame, column: str, *, keep_empty: bool = True, dedup_rows: bool = False
) -> DataFrame:
    """Explode an array to one row per distinct element. Skips blank strings but keeps null structs.

    Args:
        keep_empty: keep rows whose array yields no elements, with a null value; otherwise drop them.
        dedup_rows: also deduplicate output rows that come from different input rows, which requires
            a shuffle.
    """
    element_type = df.select(column).schema[0].dataType.elementType
    elements = (
        distinct_labels(column)
        if element_type == StringType()
        else array_distinct(column)
    )
    exploded = df.withColumn(
        column, explode_outer(elements) if keep_empty else explode(elements)
    )
    return exploded.distinct() if dedup_rows else exploded


def explode_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row's arrays into their Cartesian product; an empty or null array yields null."""
    for column in columns:
        df = df.withColumn(column, explode_outer(column))
    return df


def split_on_empty(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a non-empty array and rows with an empty or null array."""
    return df.filter(has_entries(column)), df.filter(~has_entries(column))


def flatten_structs(
    df: DataFrame, columns: Sequence[str], *, keep_structs: bool = False
) -> DataFrame:
    """Append every field of the struct columns as a column named ``<struct>_<field>``."""
    fields = {
        f"{struct.name}_{name}": col(struct.name)[name]
        for struct in df.select(*columns).schema
        for name in struct.dataType.names
    }
    flattened = df.withColumns(fields)
    return flattened if keep_structs else flattened.drop(*columns)


def extract_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Copy nested fields to top-level columns named after the leaf field."""
    return df.withColumns({leaf_name(path): col(path) for path in paths})


def set_fields(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Replace or add columns and nested fields by dotted path, in a single projection.

    Sibling fields are unchanged and a null struct stays null.
    """
    return df.withColumns(_build_updated_columns(updates))


def columns_with(df: DataFrame, updates: Mapping[str, Column]) -> list[Column]:
    """Return the columns :func:`set_fields` would produce, for use alongside the originals."""
    columns = {name: col(quoted(name)) for name in df.columns} | _build_updated_columns(
        updates
    )
    return [column.alias(name) for name, column in columns.items()]


def field_paths_except(df: DataFrame, paths: Sequence[str]) -> list[str]:
    """Return the dotted paths of all leaf fields except ``paths``, to allow column pruning."""
    excluded = {path.lower() for path in paths}
    return [
        path
        for path, data_type in field_types(df.schema).items()
        if path.lower() not in excluded and not isinstance(data_type, StructType)
    ]


def compute_once(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Append expensive expressions as new columns, evaluating each only once per row.

    Spark inlines a projected expression into every downstream filter that references it. Generator
    output is never inlined, and a single-row generator adds negligible overhead.
    """
    row = F.struct(*(expr.alias(name) for name, expr in expressions.items()))
    return df.select("*", inline(array(row)))


def leaf_name(path: str) -> str:
    """Return the last segment of a dotted path."""
    return path.rpartition(".")[2]


def _build_updated_columns(updates: Mapping[str, Column]) -> dict[str, Column]:
    columns: dict[str, Column] = {}
    for path, value in updates.items():
        root, _, subpath = path.partition(".")
        columns[root] = (
            columns.get(root, col(root)).withField(subpath, value) if subpath else value
        )
    return columns
