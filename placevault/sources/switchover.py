"""Staged replacement of a published table and its keys, so a consistent pair always exists."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from placevault.runtime import filesystem
from placevault.sources import files
from placevault.sources.key_store import KeyStore


@dataclass(frozen=True)
class EncryptedTable:
    """A table partitioned by ``by`` and the key store that decrypts it.

    A replacement is staged in ``<table>.next`` and ``<keys>.next``, then committed with a ready
    marker. Only then are the live table and keys overwritten, while readers use the staged pair.
    A run that fails before writing the marker leaves the live pair unchanged, and one that fails
    afterwards is completed by the next run.
    """

    spark: SparkSession
    table: str
    keys: str
    by: str

    def current(self) -> tuple[str, KeyStore]:
        """Return the path of the latest complete table and its matching key store."""
        return self._staged() if self._is_ready() else self._live()

    @contextmanager
    def replacement(self) -> Iterator[tuple[str, KeyStore]]:
        """Yield the table path and key store to write to. They go live if the block succeeds."""
        self.settle()
        if not self._live()[1].exists():
            yield self._live()
            return
        yield self._staged()
        filesystem.touch(self.spark, self._ready_mark)
        self.settle()

    def settle(self) -> None:
        """Promote any committed replacement. Call this before modifying the table or its keys."""
        if not self._is_ready():
            return
        staged_path, staged_store = self._staged()
        staged_df = files.read_partitioned(self.spark, staged_path, self.by)
        files.write_partitioned(staged_df, self.table, self.by)
        self._live()[1].replace(staged_store.read())

        empty_df = self.spark.range(0)
        empty_df.write.parquet(f"{self._staging}/state", mode="overwrite")
        empty_df.write.parquet(staged_path, mode="overwrite")
        files.write_csv(self._live()[1].read().limit(0), staged_store.path)

    @property
    def _staging(self) -> str:
        return f"{self.table.rstrip('/')}.next"

    @property
    def _ready_mark(self) -> str:
        return f"{self._staging}/state/_READY"

    def _is_ready(self) -> bool:
        return filesystem.exists(self.spark, self._ready_mark)

    def _live(self) -> tuple[str, KeyStore]:
        return self.table, KeyStore(self.spark, self.keys)

    def _staged(self) -> tuple[str, KeyStore]:
        return f"{self._staging}/table", KeyStore(
            self.spark, f"{self.keys.rstrip('/')}.next"
        )
