"""Helpers for handling schema drift by conforming sources to a common schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from placevault.functions.binding import literal, quoted, type_sql

OnTypeConflict = Literal["raise", "discard"]
_CONTAINER_TYPES = (StructType, ArrayType, MapType)


def conform_to_schema(
    df: DataFrame, schema: StructType, on_clash: OnTypeConflict = "raise"
) -> DataFrame:
    """Conform ``df`` to the exact columns, column order and nested types of ``schema``.

    Fields are matched by name, case-insensitively. Missing fields become null and extra fields are
    dropped. A type conflict, such as a string where a struct is expected, fails the job; with
    ``on_clash="discard"`` the value becomes null, and an array of such values becomes empty. Nulls
    and empty arrays never conflict, regardless of their inferred type.
    """
    columns = build_conform_sql(df.schema, schema, on_clash)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )


def build_conform_sql(
    source_schema: StructType,
    target_schema: StructType,
    on_clash: OnTypeConflict = "raise",
) -> dict[str, str]:
    """Return the SQL expressions used by :func:`conform_to_schema`, keyed by target column name."""
    return _conform_fields_sql("", source_schema, target_schema, "", on_clash)


def add_missing_columns(
    df: DataFrame, schema: StructType, text_fill: str | None = None
) -> DataFrame:
    """Append the ``schema`` columns missing from ``df`` as null, or ``text_fill`` for strings."""
    missing_columns = {
        field.name: lit(text_fill if field.dataType == StringType() else None).cast(
            field.dataType
        )
        for field in schema
        if _get_field_ignore_case(df.schema, field.name) is None
    }
    return df.withColumns(missing_columns)


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def move_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Reorder ``df`` so that ``columns`` come first."""
    return df.select(*columns, *df.drop(*columns).columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named sources and record each row's source name in ``source_col``."""
    return union_all(
        df.withColumn(source_col, lit(name)) for name, df in sources.items()
    )


def pad_with_group_rows(df: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Add a placeholder row of nulls per group, so that aggregations also report empty groups."""
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(groups))).alias(column)
    )
    return union_all([df, placeholders])


def find_field(schema: StructType, path: str) -> StructField | None:
    """Return the field at a dotted path (case-insensitive), or ``None`` if it does not exist."""
    name, _, subpath = path.partition(".")
    field = _get_field_ignore_case(schema, name)
    if field is None or not subpath:
        return field
    return (
        find_field(field.dataType, subpath)
        if isinstance(field.dataType, StructType)
        else None
    )


def field_types(schema: StructType) -> dict[str, DataType]:
    """Return the data type of every column and nested struct field, keyed by dotted path."""
    types = {}
    for field in schema:
        types[field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            nested_types = field_types(field.dataType)
            types |= {
                f"{field.name}.{path}": data_type
                for path, data_type in nested_types.items()
            }
    return types


def select_fields(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune a schema to the given dotted paths."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        if find_field(schema, path) is None:
            raise KeyError(f"the schema has no field {path}")
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(find_field(schema, name).name, []).append(subpath)
    return StructType(
        [
            (
                StructField(name, select_fields(schema[name].dataType, subpaths))
                if all(subpaths)
                else schema[name]
            )
            for name, subpaths in subpaths_by_field.items()
        ]
    )


def lower_case_names(data_type: DataType) -> DataType:
    """Recursively convert the field names in ``data_type`` to lower case."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name.lower(), lower_case_names(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(lower_case_names(data_type.elementType))
    return data_type


def _get_field_ignore_case(schema: StructType, name: str) -> StructField | None:
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def _conform_fields_sql(
    prefix: str,
    source_schema: StructType,
    target_schema: StructType,
    path: str,
    on_clash: OnTypeConflict,
) -> dict[str, str]:
    def conform_field(field: StructField) -> str:
        if (source_field := _get_field_ignore_case(source_schema, field.name)) is None:
            return _cast_sql("NULL", field.dataType)
        expr = prefix + quoted(source_field.name)
        return _conform_value_sql(
            expr, source_field.dataType, field.dataType, path + field.name, on_clash
        )

    return {field.name: conform_field(field) for field in target_schema}


def _conform_value_sql(
    expr: str,
    source_type: DataType,
    target_type: DataType,
    path: str,
    on_clash: OnTypeConflict,
) -> str:
    def guard_data_loss(loss_condition: str, replacement: str) -> str:
        if on_clash == "discard":
            return replacement
        message = f"{path} holds {source_type.simpleString()} instead of {target_type.simpleString()}"
        return f"if({loss_condition}, raise_error({literal(message)}), {replacement})"

    def preserve_null(replacement: str) -> str:
        return f"CASE WHEN {expr} IS NOT NULL THEN {replacement} END"

    if source_type.simpleString() == target_type.simpleString():
        return expr
    if _has_type_conflict(source_type, target_type):
        return guard_data_loss(f"{expr} IS NOT NULL", _cast_sql("NULL", target_type))
    if source_type.simpleString().lower() == target_type.simpleString().lower():
        return _cast_sql(expr, target_type)
    if isinstance(source_type, StructType):
        fields = _conform_fields_sql(
            f"{expr}.", source_type, target_type, f"{path}.", on_clash
        )
        struct_args = ", ".join(
            f"{literal(name)}, {field_sql}" for name, field_sql in fields.items()
        )
        return preserve_null(f"named_struct({struct_args})")
    if isinstance(source_type, ArrayType):
        element_types = source_type.elementType, target_type.elementType
        if _has_type_conflict(*element_types):
            return guard_data_loss(
                f"array_size({expr}) > 0",
                preserve_null(_cast_sql("array()", target_type)),
            )
        return f"transform({expr}, entry -> {_conform_value_sql('entry', *element_types, f'{path}[]', on_clash)})"
    return _cast_sql(expr, target_type)


def _cast_sql(expr: str, data_type: DataType) -> str:
    return f"CAST({expr} AS {type_sql(data_type)})"


def _has_type_conflict(source_type: DataType, target_type: DataType) -> bool:
    return any(
        isinstance(source_type, container) != isinstance(target_type, container)
        for container in _CONTAINER_TYPES
    )
