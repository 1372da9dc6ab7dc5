"""CLI adapters that load DataFrames from paths and pass them to the jobs."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placevault.jobs import access, intake, key_lifecycle, publish, refresh
from placevault.operators.ranges import RangeTable
from placevault.places.deliveries import read_lines
from placevault.places.feed_files import FeedFiles, read_json_feeds
from placevault.places.feeds import merge_feeds
from placevault.places.schema import BRAND, SERVICES
from placevault.plans.registry import discover_queries
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.key_store import KeyStore
from placevault.streaming import loading, monitoring
from placevault.streaming.base import LineStream, read_inbox


def publish_resumably(
    spark: SparkSession, feeds: str, output: str, keys: str, release: str
) -> None:
    """Publish feed records one brand at a time, skipping brands that are already published."""
    publish.publish_resumably(
        read_json_feeds(spark, feeds), output, KeyStore(spark, keys), release
    )


def copy_for_analysts(
    spark: SparkSession, table: str, keys: str, output: str, salt_file: str
) -> None:
    """Export a published table with its tokens replaced by salted pseudonyms."""
    published = files.read_partitioned(spark, table, BRAND)
    salt = Path(salt_file).read_text()
    access.export_pseudonymized(
        published, KeyStore(spark, keys).read(), salt.strip(), output
    )


def validate(spark: SparkSession, feeds: str, output: str) -> None:
    """Validate feed records and split them into accepted and quarantined records."""
    intake.validate_feeds(read_json_feeds(spark, feeds), output)


def ingest(spark: SparkSession, lines: str, output: str) -> None:
    """Load valid lines as typed records and quarantine invalid lines."""
    intake.ingest_lines(read_lines(spark, lines), output)


def load_snapshot(spark: SparkSession, feeds: str, table: str) -> None:
    """Initialise the snapshot table of current places from the feeds."""
    refresh.PlaceSnapshot(spark, table).load_snapshot(read_json_feeds(spark, feeds))


def merge(spark: SparkSession, lines: str, table: str) -> None:
    """Merge newer delivery lines into the snapshot table of current places."""
    refresh.PlaceSnapshot(spark, table).merge(read_lines(spark, lines))


def republish_brand(spark: SparkSession, lines: str, table: str, brand: str) -> None:
    """Overwrite one brand in a table of plaintext records with its latest lines."""
    refresh.republish_brand(read_lines(spark, lines), table, brand)


def rotate_keys(
    spark: SparkSession, table: str, keys: str, output: str, new_keys: str
) -> None:
    """Write a copy of a published table, re-encrypted with new keys."""
    published = files.read_partitioned(spark, table, BRAND)
    key_lifecycle.rotate_keys(
        published, KeyStore(spark, keys), KeyStore(spark, new_keys), output
    )


def erase_keys(
    spark: SparkSession, feeds: str, keys: str, log: str, max_share: float
) -> None:
    """Permanently delete the keys of all places that are absent from every feed."""
    with ScratchDir(spark) as scratch:
        feed_files = FeedFiles(spark, feeds, scratch)
        if feed_files.n_damaged:
            raise ValueError(
                f"refusing to erase keys: {feed_files.n_damaged} feed lines are damaged"
            )
        key_lifecycle.erase_keys(
            KeyStore(spark, keys), merge_feeds(feed_files.feeds), log, max_share
        )


def stream_ingest(
    spark: SparkSession,
    inbox: str,
    output: str,
    provinces: RangeTable,
    every: str | None,
) -> None:
    """Append incoming lines to a table of typed records."""
    _run_stream(loading.IngestStream(spark, output, provinces), inbox, every)


def stream_dedup(
    spark: SparkSession, inbox: str, output: str, every: str | None
) -> None:
    """Deduplicate incoming deliveries and append them to a table."""
    _run_stream(loading.DedupStream(spark, output), inbox, every)


def stream_publish(
    spark: SparkSession, inbox: str, output: str, keys: str, every: str | None
) -> None:
    """Append incoming lines to a table of records with encrypted addresses."""
    _run_stream(
        loading.ProtectedStream(spark, output, KeyStore(spark, keys)), inbox, every
    )


def stream_latest(
    spark: SparkSession,
    inbox: str,
    output: str,
    provinces: RangeTable,
    every: str | None,
) -> None:
    """Maintain the latest state of every place."""
    _run_stream(monitoring.LatestPlacesStream(spark, output, provinces), inbox, every)


def stream_counts(
    spark: SparkSession,
    inbox: str,
    output: str,
    provinces: RangeTable,
    every: str | None,
) -> None:
    """Maintain running line counts per export date, brand and province."""
    _run_stream(monitoring.DailyCountsStream(spark, output, provinces), inbox, every)


def stream_labels(
    spark: SparkSession, inbox: str, output: str, table: str, every: str | None
) -> None:
    """Track incoming service labels that are missing from a published long table."""
    known_labels = spark.read.parquet(table).select(SERVICES).toDF("label")
    _run_stream(
        monitoring.UnseenLabelsStream(spark, output, known_labels), inbox, every
    )


def query(spark: SparkSession, name: str, folder: str, output: str | None) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"no query named {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, folder)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _run_stream(stream: LineStream, inbox: str, every: str | None) -> None:
    stream.start(read_inbox(stream.spark, inbox), every).awaitTermination()
