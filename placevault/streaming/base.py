"""Shared source, checkpoint handling and idempotent writers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placevault.places.deliveries import split_into_arrival_batches
from placevault.places.schema import DELIVERY_LINE_SCHEMA
from placevault.runtime.settings import session_setting
from placevault.runtime.sizing import repartition_small_input
from placevault.sources.upsert_table import UpsertTable

BATCH_COLUMN = "batch"
# Lines compress well but are expensive to parse, so use small row groups to split files across tasks.
_INBOX_ROW_GROUP_BYTES = 2**22


def read_inbox(
    spark: SparkSession, inbox_path: str, max_batch_bytes: int = 2**38
) -> DataFrame:
    """Stream delivery lines from the Parquet files that arrive in ``inbox_path``."""
    reader = spark.readStream.schema(DELIVERY_LINE_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(inbox_path)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_cols: str) -> None:
    """Write a micro-batch to its own partitions, so that a retry overwrites its earlier output."""
    writer = df.withColumn(BATCH_COLUMN, lit(batch_id)).write.partitionBy(
        *partition_cols, BATCH_COLUMN
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


class LineStream(ABC):
    """Base class for jobs that write a stream of delivery lines to a table.

    The table and checkpoint are only valid together, so both are stored under ``output``. A job
    restarted with the same ``output`` resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.table_path = f"{output}/table"
        self.checkpoint_path = f"{output}/checkpoint"

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(lines_df).option(
            "checkpointLocation", self.checkpoint_path
        )
        return writer.trigger(**trigger).start()

    def replay(
        self, archive_df: DataFrame, inbox_path: str, n_waves: int = 2
    ) -> DataFrame:
        """Backfill from archived lines and return the output table.

        The lines are written to ``inbox_path`` in ``n_waves`` batches, in arrival order. After each
        batch, the job runs until it has processed all available data.
        """
        for batch_df in split_into_arrival_batches(archive_df, n_waves):
            writer = repartition_small_input(batch_df).write.option(
                "parquet.block.size", _INBOX_ROW_GROUP_BYTES
            )
            writer.parquet(inbox_path, mode="append")
            self.start(read_inbox(self.spark, inbox_path)).awaitTermination()
        return self.table()


class AggregateStream(LineStream):
    """Base class for jobs that run a stateful aggregation and upsert the updated keys.

    Each micro-batch emits totals rather than increments, so writes are idempotent.
    """

    keys: ClassVar[Sequence[str]]

    def start(
        self,
        lines_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int = 4,
    ) -> StreamingQuery:
        """Start the query. ``state_partitions`` cannot be changed after the first run.

        Intended for low-cardinality keys, such as days or labels. Every state partition, even an
        empty one, commits files in every micro-batch, so a batch job's shuffle partition count
        would be far too high.
        """
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", state_partitions
        ):
            return super().start(lines_df, trigger_interval)

    def table(self) -> DataFrame:
        return self._stored().read()

    @abstractmethod
    def _aggregate(self, lines_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation, grouped by :attr:`keys`."""

    def _finish(self, updates_df: DataFrame) -> DataFrame:
        """Apply stateless post-processing to a micro-batch's updated totals."""
        return updates_df

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
            self._stored().upsert(self._finish(updates_df))

        return (
            self._aggregate(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def _stored(self) -> UpsertTable:
        return UpsertTable(self.spark, self.table_path, self.keys)
