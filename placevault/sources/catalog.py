"""Catalog tables and SQL queries over temporary views."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from placevault.runtime.scratch import ScratchDir


def save_table(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the data and schema of a catalog table and read it back."""
    writer = df.write.format(file_format).option("overwriteSchema", "true")
    writer.saveAsTable(name, mode="overwrite")
    return df.sparkSession.table(name)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch space and return its name."""
    name = f"placevault_{uuid.uuid4().hex}"
    location = ScratchDir(spark).path("database")
    spark.sql(f"CREATE DATABASE {name} LOCATION {{location}}", location=location)
    return name


def query_views(spark: SparkSession, sql_text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run the query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text)
