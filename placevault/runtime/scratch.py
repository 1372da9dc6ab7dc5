"""Scratch directories on shared storage, for intermediate data that must survive executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from placevault.runtime import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class ScratchDir:
    """A new, uniquely named directory under the session's checkpoint directory.

    As a context manager, it is deleted on exit. Otherwise it lasts until the application ends,
    so DataFrames that read from it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = f"{_get_scratch_root(spark)}/placevault-{uuid.uuid4().hex}"
        self._system, self._location = filesystem.resolve_hadoop_path(spark, self._root)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside this directory."""
        return f"{self._root}/{name}"

    def materialise(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to a Parquet table in this directory and read it back.

        Unlike a checkpoint, the table has size statistics and supports column pruning.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the directory, invalidating any DataFrames that read from it."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result until the application ends."""
    return ScratchDir(df.sparkSession).materialise(df)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    """Return a fallback temp directory for local mode, without changing the session's config."""
    return Path(tempfile.mkdtemp(prefix="placevault-")).as_uri()
