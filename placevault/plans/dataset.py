"""Input tables for the queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placevault.operators.ranges import RangeTable
from placevault.places.deliveries import read_lines
from placevault.places.feeds import Feeds, filter_feeds_with_lists, merge_feeds
from placevault.places.provinces import build_province_lookup
from placevault.runtime.threads import run_concurrently
from placevault.sources.tables import read_table, read_tables, table_path


@dataclass(frozen=True)
class Dataset:
    """A folder of tables, each stored as ``<name>.parquet`` and loaded lazily on first access."""

    spark: SparkSession
    folder: str

    @cached_property
    def feeds(self) -> Feeds:
        """The snapshots in the ``feed_<brand>`` tables, keyed by upper-case brand."""
        tables = read_tables(self.spark, self.folder, "feed_")
        return {brand.upper(): feed for brand, feed in tables.items()}

    def feed_rows(self, *list_columns: str) -> DataFrame:
        """Union the feeds that have the given array columns, keeping duplicate rows."""
        return merge_feeds(filter_feeds_with_lists(self.feeds, *list_columns))

    @property
    def lines_path(self) -> str:
        """The path of the delivery lines table."""
        return table_path(self.folder, "delivery_lines")

    @cached_property
    def lines(self) -> DataFrame:
        """The raw JSON lines that the brands sent after the snapshot."""
        return read_lines(self.spark, self.lines_path)

    @cached_property
    def provinces(self) -> RangeTable:
        """The lookup from postal code ranges to provinces."""
        reader = self.spark.read.schema(
            "range_no bigint, province string, lo bigint, hi bigint"
        )
        return build_province_lookup(
            reader.parquet(table_path(self.folder, "province_ranges"))
        )

    def rows_and_provinces(self, *list_columns: str) -> tuple[DataFrame, RangeTable]:
        """Load :meth:`feed_rows` and :attr:`provinces` concurrently."""
        feed_df, provinces = run_concurrently(
            self.spark, lambda: self.feed_rows(*list_columns), lambda: self.provinces
        )
        return feed_df, provinces

    @cached_property
    def published(self) -> DataFrame:
        """The previously published long table, with encrypted addresses."""
        return self._table("sealed_places")

    @cached_property
    def place_keys(self) -> DataFrame:
        """Encryption keys, at most one per place."""
        return self._table("place_keys")

    @cached_property
    def contacts(self) -> DataFrame:
        """Newly loaded customers, with plaintext emails."""
        return self._table("customer_contacts")

    @cached_property
    def sealed_contacts(self) -> DataFrame:
        """Previously loaded customers, with encrypted emails."""
        return self._table("sealed_contacts")

    @cached_property
    def customer_keys(self) -> DataFrame:
        """Encryption keys, at most one per customer."""
        return self._table("customer_keys")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
