"""Data profiling: row counts, field coverage, frequent values and distinct-count sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from placevault.functions.binding import literal, quoted
from placevault.functions.text import non_blank
from placevault.operators.schema import field_types, find_field, union_sources

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14
_SKETCH_MERGE_TASKS = 256


def count_rows_by_stage(
    stages: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each named ``stage`` of a job, grouped by the ``by`` columns."""
    tagged = union_sources(
        {name: df.select(*by) for name, df in stages.items()}, "stage"
    )
    return tagged.groupBy("stage", *by).agg(count("*").alias("n_rows"))


def field_coverage(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Measure the completeness of each column and struct field of ``expected_schema`` in one pass.

    Returns ``field``, ``in_schema``, ``n_rows``, ``n_non_null`` and ``n_non_empty``. Blank strings,
    empty arrays and structs with only null fields count as non-null but empty.
    """

    def build_coverage_sql(path: str) -> str:
        field = find_field(df.schema, path)
        quoted_path = ".".join(map(quoted, path.split(".")))
        non_null_count = f"count({quoted_path})" if field else "0L"
        non_empty_count = (
            f"count_if({_non_empty_sql(quoted_path, field.dataType)})"
            if field
            else "0L"
        )
        return (
            f"struct({literal(path)} AS field, {field is not None} AS in_schema,"
            f" count(*) AS n_rows, {non_null_count} AS n_non_null, {non_empty_count} AS n_non_empty)"
        )

    fields_sql = ", ".join(map(build_coverage_sql, field_types(expected_schema)))
    return df.selectExpr(f"array({fields_sql}) AS fields").select(inline("fields"))


def frequent_values(
    df: DataFrame, attributes: Mapping[str, Column], min_percent: int
) -> DataFrame:
    """Return exact counts of the non-blank values found in at least ``min_percent`` of the rows.

    Returns ``attribute``, ``value`` as a string, ``n_rows`` and the total row count ``n_total``.
    """
    n_total = df.count()
    as_strings = df.select(
        *(value.cast("string").alias(name) for name, value in attributes.items())
    )
    values = as_strings.unpivot([], list(attributes), "attribute", "value").filter(
        non_blank("value")
    )
    counts = values.groupBy("attribute", "value").agg(count("*").alias("n_rows"))
    frequent = counts.filter(col("n_rows") * 100 >= n_total * min_percent)
    return frequent.withColumn("n_total", lit(n_total).cast("bigint"))


def build_hll_sketches(
    df: DataFrame, by: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``n_rows`` and a HyperLogLog sketch of each column's non-null values per group.

    Partial sketches are merged in two stages, so no single task has to merge them all.
    """
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    hashes = (
        when(v.isNotNull(), xxhash64(v)).alias(name) for name, v in columns.items()
    )
    merge_bucket = (spark_partition_id() % _SKETCH_MERGE_TASKS).alias("_share")
    sketches = (hll_sketch_agg(name, _SKETCH_PRECISION).alias(name) for name in columns)
    by_bucket = df.select(by, *hashes).select("*", merge_bucket).groupBy(by, "_share")
    partial_sketches = by_bucket.agg(count("*").alias("n_rows"), *sketches)
    return partial_sketches.groupBy(by).agg(*_merge_sketch_aggregates(list(columns)))


def estimate_distinct_counts(sketches: DataFrame, by: str) -> DataFrame:
    """Estimate counts per group from :func:`build_hll_sketches`, plus a total with a null key."""
    sketch_cols = [name for name in sketches.columns if name not in (by, "n_rows")]
    total = sketches.agg(*_merge_sketch_aggregates(sketch_cols))
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_cols)
    return sketches.unionByName(total, allowMissingColumns=True).select(
        by, "n_rows", *estimates
    )


def _merge_sketch_aggregates(sketch_cols: Sequence[str]) -> list[Column]:
    n_rows = zeroifnull(F.sum("n_rows")).alias("n_rows")
    return [n_rows, *(hll_union_agg(name).alias(name) for name in sketch_cols)]


def _non_empty_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"trim({expr}) != ''"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"size({expr}) > 0"
    if isinstance(data_type, StructType):
        return " OR ".join(
            f"{expr}.{quoted(name)} IS NOT NULL" for name in data_type.names
        )
    return f"{expr} IS NOT NULL"
