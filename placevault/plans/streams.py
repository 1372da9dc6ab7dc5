"""Plans that replay stored delivery lines as files through the streaming jobs, with restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placevault.analysis.keys import decrypt_with_key_origin
from placevault.operators.schema import move_to_front
from placevault.places.schema import (
    BRAND,
    PLACE,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    SERVICES,
)
from placevault.plans.dataset import Dataset
from placevault.runtime.scratch import ScratchDir
from placevault.sources.key_store import KeyStore
from placevault.streaming.base import LineStream
from placevault.streaming.loading import DedupStream, IngestStream, ProtectedStream
from placevault.streaming.monitoring import (
    DailyCountsStream,
    LatestPlacesStream,
    UnseenLabelsStream,
)


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid line on arrival and enrich it with its province and coordinates."""
    dataset = Dataset(spark, folder)
    return _replay_stream(
        IngestStream(spark, _create_output_path(spark), dataset.provinces), dataset
    ).select(
        "line_id",
        BRAND,
        "exported_at",
        PLACE_ID,
        POSTAL_CODE,
        "province",
        "latitude",
        "longitude",
        "isactive",
    )


def stream_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries, including repeated lines and files resent days later."""
    deliveries = _replay_stream(
        DedupStream(spark, _create_output_path(spark)), Dataset(spark, folder)
    )
    return deliveries.select(BRAND, "exported_at", "payload_sha256", "line_id")


def stream_latest_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each place from deliveries that arrive out of order."""
    dataset = Dataset(spark, folder)
    places = _replay_stream(
        LatestPlacesStream(spark, _create_output_path(spark), dataset.provinces),
        dataset,
    )
    return move_to_front(places, *PLACE)


def stream_protected_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt addresses on arrival, generating missing keys, and return the decrypted table."""
    dataset = Dataset(spark, folder)
    key_store = KeyStore.scratch_copy(dataset.place_keys)
    published = _replay_stream(
        ProtectedStream(spark, _create_output_path(spark), key_store), dataset
    )
    decrypted = decrypt_with_key_origin(published, dataset.place_keys, key_store.read())
    return decrypted.select(
        "line_id", *PLACE, "key_origin", *PROTECTED_FIELDS, POSTAL_CODE
    )


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per export day, brand and province; late data counts towards its export day."""
    dataset = Dataset(spark, folder)
    return _replay_stream(
        DailyCountsStream(spark, _create_output_path(spark), dataset.provinces), dataset
    )


def stream_unseen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming service labels that are missing from the published table's encoding."""
    dataset = Dataset(spark, folder)
    known_labels = dataset.published.select(col(SERVICES).alias("label"))
    return _replay_stream(
        UnseenLabelsStream(spark, _create_output_path(spark), known_labels), dataset
    )


def _create_output_path(spark: SparkSession) -> str:
    return ScratchDir(spark).path("output")


def _replay_stream(stream: LineStream, dataset: Dataset) -> DataFrame:
    with ScratchDir(dataset.spark) as landing_dir:
        return stream.replay(dataset.lines, landing_dir.path("inbox"))
