"""Per-entity encryption keys, stored separately from the data as CSV files with a header."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from placevault.functions.keys import KEY_COLUMN, generate_key
from placevault.operators.joins import bloom_semi_join
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.sizing import repartition_small_input
from placevault.sources import files

_ADDED_KEYS_PREFIX = "added-"


@dataclass(frozen=True)
class KeyStore:
    """Encryption keys stored under ``path``. Supports only one writer at a time.

    Losing a key makes its data unrecoverable, so every write is crash-safe. New keys are written
    to their own subdirectory. A rewrite is staged in a standby copy at ``<path>.standby``. If it is
    interrupted, readers fall back to that copy and the next write completes it. The standby
    location needs the same protection as the store itself.
    """

    spark: SparkSession
    path: str
    id_column: str = "placeid"
    id_type: str = "bigint"

    @classmethod
    def scratch_copy(cls, keys: DataFrame, id_column: str = "placeid") -> Self:
        """Create a store in scratch space, seeded with ``keys``, for trial runs."""
        spark = keys.sparkSession
        id_type = keys.schema[id_column].dataType.simpleString()
        store = cls(spark, ScratchDir(spark).path("keys"), id_column, id_type)
        store.replace(keys)
        return store

    def exists(self) -> bool:
        """Return whether the store has been initialised."""
        return (
            bool(filesystem.list_names(self.spark, self.path, "[^_.]*"))
            or self._is_cut_short()
        )

    def read(self) -> DataFrame:
        """Return the stored ids and keys. The result does not include keys added later."""
        return self._read(self._standby if self._is_cut_short() else self.path)

    def ensure(self, entities: DataFrame) -> int:
        """Generate keys for ids that have none and return the count. Existing keys are unchanged.

        Raises:
            ValueError: an id has multiple keys, which would duplicate its rows in every join.
        """
        self._finish_rewrite()
        return self._add_missing(entities, self.read() if self.exists() else None)

    @contextmanager
    def keys_for(self, batch: DataFrame, merge_after: int = 32) -> Iterator[DataFrame]:
        """Yield the keys for one batch, generating missing ones as :meth:`ensure` does.

        The store is scanned once. Only the batch's ids are shuffled and checked for duplicate keys.
        Once ``merge_after`` batches have each added a subdirectory, the store is compacted first.
        """
        self._finish_rewrite()
        if not self.exists():
            self.ensure(batch)
        if len(self._added()) >= merge_after:
            self.replace(self.read())
        existing_keys = bloom_semi_join(self.read(), batch, [self.id_column]).persist()
        try:
            n_added = self._add_missing(batch, existing_keys)
            yield (
                existing_keys.union(self._read(f"{self.path}/{self._added()[-1]}"))
                if n_added
                else existing_keys
            )
        finally:
            existing_keys.unpersist()

    def adopt(self, keys: DataFrame) -> None:
        """Import keys from another store, skipping ids that already have a key."""
        self._finish_rewrite()
        keys = keys.select(self.id_column, KEY_COLUMN).dropna()
        self._append(
            keys.join(self.read(), self.id_column, "left_anti")
            if self.exists()
            else keys
        )

    def renew(self, entities: DataFrame) -> None:
        """Overwrite the store with a new key for each id, making earlier output undecryptable."""
        self.replace(
            self._with_fresh_keys(entities.select(self.id_column).dropna().distinct())
        )

    def remove(self, ids: DataFrame) -> None:
        """Rewrite the store to purge the keys of ``ids``, and keys with a null id, from all files."""
        self._finish_rewrite()
        self.replace(
            self.read().dropna(subset=self.id_column).join(ids, self.id_column, "anti")
        )

    def replace(self, keys: DataFrame) -> None:
        """Overwrite the store with ``keys``. Passing its own keys compacts its subdirectories."""
        self._finish_rewrite()
        keys = keys.select(self.id_column, KEY_COLUMN)
        if self.exists():
            files.write_csv(keys, self._standby)
            self._take_over_standby()
        else:
            files.write_csv(keys, self.path)

    @property
    def _standby(self) -> str:
        return f"{self.path.rstrip('/')}.standby"

    def _add_missing(self, entities: DataFrame, existing_keys: DataFrame | None) -> int:
        ids = entities.select(self.id_column, lit(0).alias("n_keys"))
        if existing_keys is not None:
            ids = ids.union(existing_keys.select(self.id_column, lit(1)))
        key_counts = (
            ids.dropna().groupBy(self.id_column).agg(F.sum("n_keys").alias("n_keys"))
        )

        with ScratchDir(self.spark) as scratch:
            missing_or_duplicate = scratch.materialise(key_counts.filter("n_keys != 1"))
            n_ids, max_keys_per_id = missing_or_duplicate.agg(
                count("*"), F.max("n_keys")
            ).first()
            if max_keys_per_id:
                raise ValueError(
                    f"{self.path} holds several keys for one {self.id_column}"
                )
            if n_ids or existing_keys is None:
                self._append(self._with_fresh_keys(missing_or_duplicate))
        return n_ids

    def _added(self) -> list[str]:
        return filesystem.list_names(self.spark, self.path, f"{_ADDED_KEYS_PREFIX}*")

    def _with_fresh_keys(self, ids: DataFrame) -> DataFrame:
        return repartition_small_input(ids.select(self.id_column)).withColumn(
            KEY_COLUMN, generate_key()
        )

    def _append(self, keys: DataFrame) -> None:
        """Write to a new subdirectory, as append mode would commit a crashed job's leftover files."""
        next_index = (
            max(
                (int(name.removeprefix(_ADDED_KEYS_PREFIX)) for name in self._added()),
                default=0,
            )
            + 1
        )
        files.write_csv(keys, f"{self.path}/{_ADDED_KEYS_PREFIX}{next_index:08d}")

    def _read(self, path: str) -> DataFrame:
        schema = f"{self.id_column} {self.id_type}, {KEY_COLUMN} string"
        return files.read_csv(self.spark, path, schema)

    def _is_cut_short(self) -> bool:
        return (
            filesystem.has_success_marker(self.spark, self._standby)
            and not filesystem.has_success_marker(self.spark, self.path)
            and not self._read(self._standby).isEmpty()
        )

    def _finish_rewrite(self) -> None:
        if self._is_cut_short():
            self._take_over_standby()

    def _take_over_standby(self) -> None:
        files.write_csv(self._read(self._standby), self.path)
        files.write_csv(self._read(self.path).limit(0), self._standby)
