"""Readers and writers for JSON Lines, CSV and partitioned Parquet files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from placevault.runtime import filesystem

Schema = StructType | str

# RFC 4180 without whitespace trimming, so that any string round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null by default, so set nullValue to a Unicode noncharacter.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}
# Multiline CSV files are not splittable, so limit the number of rows per file.
_CSV_ROWS_PER_FILE = 2_000_000

# Spark's directory name for a null partition value, and the characters it escapes in other values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def read_json(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines, failing on malformed records. Omitting the schema adds an inference pass."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Recursively read the CSV files under a directory. Each must have a header.

    Without a schema the types are inferred, which turns an id like ``007`` into ``7``.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS, recursiveFileLookup=True)
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, overwriting any existing output."""
    writer = df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    writer.csv(path, mode="overwrite")


def read_partitioned(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Read a partitioned Parquet table, keeping the partition column ``by`` as a string."""
    df = spark.read.parquet(path)
    if df.schema[by].dataType == StringType():
        return df
    return spark.read.schema(df.drop(by).schema.add(by, StringType())).parquet(path)


def write_partitioned(df: DataFrame, path: str, *by: str) -> DataFrame:
    """Overwrite a Parquet table, partitioned by the ``by`` columns, and read it back.

    Rows are not repartitioned first, since skewed values would overload a few write tasks.
    """
    spark = df.sparkSession
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(by))
    if not filesystem.list_names(spark, path, f"{by[0]}=*"):
        # Write one empty file so that readers can infer the schema of an empty table.
        null_partition_path = "/".join(
            [path, *(f"{column}={_NULL_PARTITION}" for column in by)]
        )
        df.drop(*by).limit(0).write.parquet(null_partition_path)
    return spark.read.schema(df.schema).parquet(path)


def get_partition_path(path: str, by: str, value: str) -> str:
    """Return the directory of the partition where ``by`` equals ``value``."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{path}/{by}={escaped or _NULL_PARTITION}"


def overwrite_partition(df: DataFrame, path: str, by: str, value: str) -> None:
    """Overwrite a single partition with ``df``, even if ``df`` is empty."""
    df.drop(by).write.parquet(get_partition_path(path, by, value), mode="overwrite")


def truncate_other_partitions(
    spark: SparkSession, path: str, by: str, keep: Sequence[str]
) -> None:
    """Truncate every partition whose value is not in ``keep``."""
    retained_paths = [get_partition_path(path, by, value) for value in keep]
    for name in filesystem.list_names(spark, path, f"{by}=*"):
        if f"{path}/{name}" not in retained_paths:
            spark.read.parquet(retained_paths[0]).limit(0).write.parquet(
                f"{path}/{name}", mode="overwrite"
            )
