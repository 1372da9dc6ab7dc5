"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from placevault.operators.dedup import latest_per_key
from placevault.operators.joins import lookup_join
from placevault.runtime import filesystem
from placevault.runtime.sizing import estimate_size_bytes

_SNAPSHOT_DIR = "full"
_CHANGES_DIR = "changes"
_VERSION_COLUMN = "upsert_step"
# Marks a compacted change set, which supersedes all earlier change sets.
_COMPACTED_MARKER = "_FOLDED"


@dataclass(frozen=True)
class UpsertTable:
    """A snapshot and its subsequent change sets, each in a versioned directory under ``path``.

    An upsert writes only its own rows. Every ``compact_after`` change sets are compacted into
    one, and the snapshot is only rewritten once the changes reach half its size, so the cost of
    compaction is proportional to the volume of changes.

    A version is visible only once its write completes, so readers never see partial writes.
    Nothing is ever deleted: :meth:`superseded` lists what a retention job may remove.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether a complete snapshot exists, even an empty one."""
        return self._base() > 0

    def read(self) -> DataFrame:
        """Return the current rows by merging the changes into the snapshot."""
        snapshot, changes = self._parts()
        if changes is None:
            return snapshot
        # Struct equality is null-safe on fields, so rows with null keys can be upserted too.
        join_key = struct(*self.keys).alias("_key")
        unchanged = lookup_join(
            snapshot.select("*", join_key),
            changes.select(join_key),
            ["_key"],
            "left_anti",
        )
        latest_changes = latest_per_key(changes, self.keys, [_VERSION_COLUMN])
        return unchanged.drop("_key").unionByName(latest_changes.drop(_VERSION_COLUMN))

    def read_versions(self) -> DataFrame:
        """Return current and some superseded rows. Unlike :meth:`read`, this is a plain scan."""
        snapshot, changes = self._parts()
        return (
            snapshot
            if changes is None
            else snapshot.unionByName(changes.drop(_VERSION_COLUMN))
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Its keys need not be unique."""
        self._write(df, _SNAPSHOT_DIR)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows with the same key. Its keys must be unique.

        Repeating the last upsert is idempotent, so a batch can be retried after a failure.
        """
        base_version = self._base()
        self._write(df, _CHANGES_DIR if base_version else _SNAPSHOT_DIR)
        if len(self._changes_after(base_version)) >= self.compact_after:
            self._compact()

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by a newer snapshot or compacted change set."""
        base_version = self._base()
        min_versions = {
            _SNAPSHOT_DIR: base_version,
            _CHANGES_DIR: min(self._changes_after(base_version), default=base_version),
        }
        versions = (
            (subdir, version)
            for subdir in min_versions
            for version in self._steps(subdir)
        )
        return [
            self._folder(subdir, version)
            for subdir, version in versions
            if version < min_versions[subdir]
        ]

    def _compact(self) -> None:
        snapshot, changes = self._parts()
        if 2 * estimate_size_bytes(changes) >= estimate_size_bytes(snapshot):
            self.replace(self.read())
        else:
            compacted_path = self._write(
                latest_per_key(changes, self.keys, [_VERSION_COLUMN]).drop(
                    _VERSION_COLUMN
                ),
                _CHANGES_DIR,
            )
            filesystem.touch(self.spark, f"{compacted_path}/{_COMPACTED_MARKER}")

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        base_version = self._base()
        if not base_version:
            raise FileNotFoundError(f"no table at {self.path}")
        snapshot = self.spark.read.parquet(self._folder(_SNAPSHOT_DIR, base_version))
        change_paths = [
            self._folder(_CHANGES_DIR, version)
            for version in self._changes_after(base_version)
        ]
        reader = self.spark.read.schema(snapshot.schema).option(
            "basePath", f"{self.path}/{_CHANGES_DIR}"
        )
        return snapshot, reader.parquet(*change_paths) if change_paths else None

    def _base(self) -> int:
        """Return the version of the latest complete snapshot, or 0 if there is none."""
        versions_desc = reversed(self._steps(_SNAPSHOT_DIR))
        return next(
            (
                version
                for version in versions_desc
                if self._is_complete(_SNAPSHOT_DIR, version)
            ),
            0,
        )

    def _changes_after(self, base_version: int) -> list[int]:
        """Return the versions of the complete change sets that readers need, newest first."""
        active_versions = []
        for version in reversed(self._steps(_CHANGES_DIR)):
            if version > base_version and self._is_complete(_CHANGES_DIR, version):
                active_versions.append(version)
                if filesystem.exists(
                    self.spark,
                    f"{self._folder(_CHANGES_DIR, version)}/{_COMPACTED_MARKER}",
                ):
                    break
        return active_versions

    def _write(self, df: DataFrame, subdir: str) -> str:
        latest_version = max(
            self._steps(_SNAPSHOT_DIR) + self._steps(_CHANGES_DIR), default=0
        )
        output_path = self._folder(subdir, latest_version + 1)
        df.write.parquet(output_path)
        return output_path

    def _steps(self, subdir: str) -> list[int]:
        names = filesystem.list_names(
            self.spark, f"{self.path}/{subdir}", f"{_VERSION_COLUMN}=*"
        )
        return sorted(int(name.partition("=")[2]) for name in names)

    def _is_complete(self, subdir: str, version: int) -> bool:
        return filesystem.has_success_marker(self.spark, self._folder(subdir, version))

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/{_VERSION_COLUMN}={version}"
