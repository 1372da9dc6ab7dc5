"""Readers for a directory of Parquet tables, each stored as ``<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placevault.runtime import filesystem
from placevault.runtime.threads import run_concurrently

_PARQUET_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}{_PARQUET_SUFFIX}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, prefix: str) -> dict[str, DataFrame]:
    """Read all tables whose name starts with ``prefix``, keyed by name without the prefix.

    Each read triggers a short job to fetch the schema, so the tables are read concurrently.
    """
    file_names = filesystem.list_names(spark, folder, f"{prefix}*{_PARQUET_SUFFIX}")
    if not file_names:
        raise FileNotFoundError(f"no table named {prefix}* in {folder}")
    table_names = [name.removesuffix(_PARQUET_SUFFIX) for name in file_names]
    tables = run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in table_names)
    )
    return {
        name.removeprefix(prefix): table for name, table in zip(table_names, tables)
    }
