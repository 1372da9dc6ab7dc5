"""Streaming jobs that append parsed, deduplicated or encrypted lines to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from placevault.functions.digests import sha256_hex
from placevault.jobs.publish import encrypt_addresses
from placevault.operators.nested import extract_fields
from placevault.operators.ranges import RangeTable
from placevault.operators.schema import union_all
from placevault.places.deliveries import is_invalid, validate_lines
from placevault.places.provinces import with_province
from placevault.places.schema import (
    BRAND,
    DELIVERY_LINE_SCHEMA,
    LATITUDE,
    LONGITUDE,
    RECORD_SCHEMA,
)
from placevault.runtime import filesystem
from placevault.sources import files
from placevault.sources.key_store import KeyStore
from placevault.sources.quarantine import OUTCOME_COLUMN, ValidatedTable, with_outcome
from placevault.streaming.base import BATCH_COLUMN, LineStream, write_batch


def _read_stored_lines(
    spark: SparkSession, table_path: str, extra_ddl: str, *partition_paths: str
) -> DataFrame:
    """Read stored lines with the ``extra_ddl`` columns; the explicit schema allows an empty table."""
    schema = f"{DELIVERY_LINE_SCHEMA.toDDL()}, {extra_ddl}"
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_paths or [table_path])
    )


class IngestStream(LineStream):
    """Appends typed records with province and coordinates, and quarantines invalid lines.

    Spark's file sink commits a micro-batch's valid and invalid rows together, exactly once.
    """

    def __init__(self, spark: SparkSession, output: str, provinces: RangeTable) -> None:
        super().__init__(spark, output)
        self._provinces = provinces

    def table(self) -> DataFrame:
        return self._screened().accepted.drop("payload", "reason")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their rejection ``reason``."""
        return self._screened().quarantined.select(
            *DELIVERY_LINE_SCHEMA.names, "reason"
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        enriched_df = with_province(validate_lines(lines_df), self._provinces)
        output_df = with_outcome(
            extract_fields(enriched_df, LATITUDE, LONGITUDE), is_invalid()
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            OUTCOME_COLUMN, BRAND
        )
        return writer.option("path", self.table_path)

    def _screened(self) -> ValidatedTable:
        location_ddl = "province string, latitude double, longitude double"
        extra_ddl = f"{RECORD_SCHEMA.toDDL()}, {location_ddl}, reason string, {OUTCOME_COLUMN} string"
        return ValidatedTable(
            _read_stored_lines(self.spark, self.table_path, extra_ddl)
        )


class DedupStream(LineStream):
    """Deduplicates delivery lines by brand, export time and payload.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Each
    micro-batch is anti-joined against the output table instead. The table is partitioned by export
    day, so only the payload hashes in the batch's date range are read. Lines with a null payload
    are skipped.
    """

    _DELIVERY = ("payload_sha256", BRAND, "exported_at")

    def table(self) -> DataFrame:
        return self._read().drop(BATCH_COLUMN)

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        hashed_df = lines_df.filter(isnotnull("payload")).withColumns(
            {
                "payload_sha256": sha256_hex("payload"),
                "export_day": to_date("exported_at"),
            }
        )
        return hashed_df.writeStream.foreachBatch(self._append_unseen)

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_paths = self._stored_days(batch_df)
        new_df = batch_df.dropDuplicates(list(self._DELIVERY))
        if partition_paths:
            existing_df = self._read(*partition_paths).filter(
                col(BATCH_COLUMN) != batch_id
            )
            new_df = new_df.join(existing_df, list(self._DELIVERY), "left_anti")
        write_batch(new_df, self.table_path, batch_id, "export_day")

    def _stored_days(self, batch_df: DataFrame) -> list[str]:
        """List existing partition paths in the batch's export day range, plus any null partition."""
        export_day = col("export_day").cast("string")
        min_path, max_path, null_path = (
            files.get_partition_path(self.table_path, "export_day", value or "")
            for value in (
                *batch_df.agg(F.min(export_day), F.max(export_day)).first(),
                None,
            )
        )
        partition_names = filesystem.list_names(
            self.spark, self.table_path, "export_day=*"
        )
        partition_paths = (f"{self.table_path}/{name}" for name in partition_names)
        return [
            path
            for path in partition_paths
            if min_path <= path <= max_path or path == null_path
        ]

    def _read(self, *partition_paths: str) -> DataFrame:
        extra_ddl = f"payload_sha256 string, export_day date, {BATCH_COLUMN} bigint"
        return _read_stored_lines(
            self.spark, self.table_path, extra_ddl, *partition_paths
        )


class ProtectedStream(LineStream):
    """Appends records with encrypted addresses, storing keys for new places before their data.

    Invalid lines retain only their ID, source metadata and rejection reason, since the payload may
    contain an address.
    """

    def __init__(self, spark: SparkSession, output: str, key_store: KeyStore) -> None:
        filesystem.require_disjoint_paths(spark, output, key_store.path)
        super().__init__(spark, output)
        self._store = key_store

    def table(self) -> DataFrame:
        return self._screened().accepted.drop("reason")

    def quarantine(self) -> DataFrame:
        """Return the ``line_id``, source metadata and ``reason`` of each invalid line."""
        return self._screened().quarantined.drop(*RECORD_SCHEMA.names)

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self._append_sealed)

    def _append_sealed(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(batch_df).drop("payload").persist()
        try:
            # Materialise the cache first. The key lookup reads the batch in two concurrent jobs,
            # and each would parse every uncached partition.
            validated_df.select("line_id").write.format("noop").save(mode="overwrite")
            with self._store.keys_for(validated_df) as keys:
                encrypted_df = encrypt_addresses(
                    validated_df.filter(~is_invalid()), keys
                )
                rejected_df = validated_df.filter(is_invalid()).drop(
                    *RECORD_SCHEMA.names
                )
                output_df = with_outcome(
                    union_all([encrypted_df, rejected_df]), is_invalid()
                )
                write_batch(output_df, self.table_path, batch_id, OUTCOME_COLUMN, BRAND)
        finally:
            validated_df.unpersist()

    def _screened(self) -> ValidatedTable:
        extra_ddl = f"{RECORD_SCHEMA.toDDL()}, reason string, {OUTCOME_COLUMN} string, {BATCH_COLUMN} bigint"
        return ValidatedTable(
            _read_stored_lines(self.spark, self.table_path, extra_ddl).drop(
                "payload", BATCH_COLUMN
            )
        )
