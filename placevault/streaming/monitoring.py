"""Streaming jobs that maintain a table of current state or running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from placevault.functions.arrays import distinct_labels
from placevault.operators.dedup import latest_per_key
from placevault.operators.joins import bloom_semi_join
from placevault.operators.ranges import RangeTable
from placevault.places.deliveries import (
    RECENCY_ORDER,
    is_invalid,
    parse_lines,
    parse_valid_lines,
)
from placevault.places.provinces import with_province
from placevault.places.schema import BRAND, PLACE_KEY, POSTAL_CODE, SERVICES
from placevault.runtime.scratch import ScratchDir, materialise
from placevault.sources.upsert_table import UpsertTable
from placevault.streaming.base import BATCH_COLUMN, AggregateStream, LineStream


class LatestPlacesStream(LineStream):
    """Maintains the latest valid record and the number of valid lines for each place.

    The output table is the only state, so none accumulates on the executors. Each row stores the ID
    of the batch that last updated it, which prevents double counting when a batch is retried.
    """

    def __init__(self, spark: SparkSession, output: str, provinces: RangeTable) -> None:
        super().__init__(spark, output)
        self._provinces = provinces
        self._stored = UpsertTable(spark, self.table_path, PLACE_KEY)

    def table(self) -> DataFrame:
        return self._stored.read().drop(BATCH_COLUMN)

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        records_df = parse_valid_lines(
            lines_df, ["commercialname", POSTAL_CODE, "isactive", SERVICES]
        )
        services = coalesce(sort_array(distinct_labels(SERVICES)), array())
        places_df = with_province(records_df, self._provinces).select(
            *PLACE_KEY,
            "line_id",
            "exported_at",
            "commercialname",
            POSTAL_CODE,
            "province",
            "isactive",
            services.alias("services"),
        )
        return places_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = latest_per_key(
            batch_df, PLACE_KEY, RECENCY_ORDER, count("*").alias("n_lines")
        )
        with ScratchDir(self.spark) as scratch:
            if self._stored.exists():
                updates_df = self._added_to_stored(
                    scratch.materialise(updates_df), batch_id
                )
            self._stored.upsert(
                updates_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
            )

    def _added_to_stored(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge updates with the stored rows, skipping places this batch was already applied to."""
        versions_df = bloom_semi_join(
            self._stored.read_versions(), updates_df, PLACE_KEY
        )
        state_cols = [
            name for name in updates_df.columns if name not in (*PLACE_KEY, "n_lines")
        ]
        latest_version = max_by(
            struct(*state_cols, "n_lines", BATCH_COLUMN), BATCH_COLUMN
        ).alias("old")
        joined_df = updates_df.join(
            versions_df.groupBy(*PLACE_KEY).agg(latest_version), list(PLACE_KEY), "left"
        )

        is_late = struct(*RECENCY_ORDER) < struct(
            *(f"old.{name}" for name in RECENCY_ORDER)
        )
        merged_cols = {
            name: when(is_late, col(f"old.{name}")).otherwise(col(name))
            for name in state_cols
        }
        n_lines = col("n_lines") + zeroifnull("old.n_lines")
        pending_df = joined_df.filter(
            isnull("old") | (col(f"old.{BATCH_COLUMN}") < batch_id)
        )
        return pending_df.withColumns({**merged_cols, "n_lines": n_lines}).drop("old")


class DailyCountsStream(AggregateStream):
    """Counts total, invalid and inactive lines per export day, brand and province."""

    keys = ("export_day", BRAND, "province")

    def __init__(self, spark: SparkSession, output: str, provinces: RangeTable) -> None:
        super().__init__(spark, output)
        self._provinces = provinces

    def _aggregate(self, lines_df: DataFrame) -> DataFrame:
        enriched_df = with_province(
            parse_lines(lines_df, [POSTAL_CODE, "isactive"]), self._provinces
        )
        keyed_df = enriched_df.withColumns(
            {
                "export_day": to_date("exported_at"),
                "province": when(~is_invalid(), col("province")),
            }
        )
        return keyed_df.groupBy(*self.keys).agg(
            count("*").alias("n_lines"),
            count_if(is_invalid()).alias("n_invalid"),
            count_if(~is_invalid() & ~col("isactive")).alias("n_inactive"),
        )


class UnseenLabelsStream(AggregateStream):
    """Tracks, per brand, the service labels missing from the ``label`` column of ``known_labels_df``.

    Known labels are filtered out after aggregation, so the anti-join processes one row per brand
    and label rather than one per line.
    """

    keys = (BRAND, "label")

    def __init__(
        self, spark: SparkSession, output: str, known_labels_df: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self._known = materialise(known_labels_df.select("label").distinct())

    def _aggregate(self, lines_df: DataFrame) -> DataFrame:
        exploded_df = parse_valid_lines(lines_df, [SERVICES]).withColumn(
            "label", explode(distinct_labels(SERVICES))
        )
        return exploded_df.groupBy(*self.keys).agg(
            count("*").alias("n_lines"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )

    def _finish(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.join(self._known, "label", "left_anti").select(
            *updates_df.columns
        )
