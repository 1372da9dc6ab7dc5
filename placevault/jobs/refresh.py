"""Incrementally update a stored table of places from later deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from placevault.operators.joins import bloom_semi_join
from placevault.operators.schema import (
    add_missing_columns,
    conform_to_schema,
    select_fields,
)
from placevault.places.deliveries import (
    RECENCY_ORDER,
    get_latest_lines,
    parse_valid_lines,
)
from placevault.places.feeds import Feeds, distinct_records
from placevault.places.schema import BRAND, DELIVERY_LINE_SCHEMA, PLACE_KEY
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.upsert_table import UpsertTable


class PlaceSnapshot:
    """A snapshot of the feeds stored at ``path``, into which deliveries can be merged in any order.

    Each row holds the record, the ``line_id`` and ``exported_at`` of its source line, and an
    ``action``: ``kept`` if unchanged from the snapshot, ``updated`` if replaced by a line, or
    ``inserted`` if the place was not in its feed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, PLACE_KEY)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._table.read()

    def load_snapshot(self, feeds: Feeds) -> None:
        """Overwrite the table with the distinct records of the feeds."""
        records = add_missing_columns(
            distinct_records(feeds), select_fields(DELIVERY_LINE_SCHEMA, RECENCY_ORDER)
        )
        self._table.replace(records.withColumn("action", lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert each place's latest valid line, replacing all its stored rows if it is newer.

        Late-arriving older lines are ignored, and merging a batch is idempotent. The table is
        filtered to the batch's places during the scan, so only those rows are shuffled.
        """
        with ScratchDir(lines.sparkSession) as scratch:
            latest = scratch.materialise(
                get_latest_lines(lines.select(BRAND, *RECENCY_ORDER, "payload"))
            )
            joined = latest.join(self._stored_state(latest), list(PLACE_KEY), "left")
            newer = joined.filter(
                isnull("_stored") | (struct(*RECENCY_ORDER) > col("_stored"))
            )
            action = (
                when(col("_in_snapshot"), "updated")
                .otherwise("inserted")
                .alias("action")
            )
            self._table.upsert(parse_valid_lines(newer.select(*latest.columns, action)))

    def _stored_state(self, places: DataFrame) -> DataFrame:
        """Return each place's latest stored version and whether it was in the initial snapshot."""
        versions = bloom_semi_join(self._table.read_versions(), places, PLACE_KEY)
        return versions.groupBy(*PLACE_KEY).agg(
            F.max(struct(*RECENCY_ORDER)).alias("_stored"),
            bool_or(col("action") != "inserted").alias("_in_snapshot"),
        )


def republish_brand(lines: DataFrame, table_path: str, brand: str) -> DataFrame:
    """Overwrite one brand's partition with the latest line per place and return the updated table.

    The table schema is preserved, and other brands' files are not modified.
    """
    spark = lines.sparkSession
    schema = files.read_partitioned(spark, table_path, BRAND).schema
    records = parse_valid_lines(get_latest_lines(lines.filter(col(BRAND) == brand)))
    files.overwrite_partition(
        conform_to_schema(records, schema), table_path, BRAND, brand
    )
    return spark.read.schema(schema).parquet(table_path)
