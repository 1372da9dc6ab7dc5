"""Directory listings and marker files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to the directory completed successfully."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list for a missing directory."""
    fs, glob_path = resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would destroy the other."""
    resolved = (resolve_hadoop_path(spark, path) for path in paths)
    qualified_paths = sorted(
        f"{fs.makeQualified(path).toString()}/" for fs, path in resolved
    )
    for outer, inner in zip(qualified_paths, qualified_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"locations must be apart, but {inner} lies within {outer}"
            )
