"""Helpers for creating small DataFrames and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def frozen(value: object) -> object:
    """Convert a row or value to a hashable form in which NaN equals NaN."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return "NaN" if value != value else value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(frozen, collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}\n"
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def pick(row: dict, column_names: str) -> tuple:
    """Return a row's values for the given space-separated column names."""
    return tuple(row[name] for name in column_names.split())


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column or nested field."""
    return [value for (value,) in df.select(name).collect()]


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate an expression for each input (a tuple or a single value), preserving order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    result_df = table(spark, schema, rows).select(expression.alias("result"))
    return [row["result"] for row in collect_dicts(result_df)]


def table(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame via Arrow, so its size is known and no Python workers are started."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = pa.array(list(rows), pa.struct(to_arrow_schema(struct)))
    return spark.createDataFrame(pa.Table.from_struct_array(values), struct)
