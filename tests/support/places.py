"""Builders for small test feeds and deliveries. All names, addresses and keys are synthetic."""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placevault.places.schema import DELIVERY_LINE_SCHEMA, RECORD_SCHEMA
from tests.support.ciphers import make_test_key
from tests.support.odd_tables import lower_keys
from tests.support.rows import table

STREET_NAME = "Geheimstraat"


def record(place: int | None, postal_code: str = "1000", **changes: object) -> dict:
    """Build a valid raw feed record with no closures and one element in every other array."""
    return {
        "placeId": place,
        "address": {
            "streetName": STREET_NAME,
            "houseNumber": "7",
            "postalcode": postal_code,
        },
        "commercialName": f"Shop {place}",
        "geoCoordinates": {"latitude": 50.5, "longitude": 4.5},
        "handoverServices": ["PICKUP"],
        "sellingPartners": ["P1"],
        "placeSearchOpeningHours": [
            {"date": "2025-03-03", "opens": 800, "closes": 1800}
        ],
        "temporaryClosures": [],
    } | changes


def line(number: int, sent: dict | str | None, day: int = 1, brand: str = "A") -> tuple:
    """Build a delivery line exported and received on the given day of March 2025."""
    timestamp = datetime(2025, 3, day)
    payload = json.dumps(sent) if isinstance(sent, dict) else sent
    return number, brand, f"export-{day}", timestamp, timestamp, payload


def lines(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, DELIVERY_LINE_SCHEMA, rows)


def make_feed_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, RECORD_SCHEMA, lower_keys(list(records)))


def make_keys_df(
    spark: SparkSession, *place_ids: int, unusable: tuple[int, ...] = ()
) -> DataFrame:
    keys = [(place_id, make_test_key(place_id)) for place_id in place_ids] + [
        (n, "cut") for n in unusable
    ]
    return table(spark, "placeid bigint, encryption_key string", keys)


def write_json_lines(folder: Path, **feeds: list[dict]) -> str:
    """Write one JSON Lines file per brand and return the directory path."""
    folder.mkdir(exist_ok=True)
    for brand, records in feeds.items():
        (folder / f"{brand}.json").write_text("\n".join(map(json.dumps, records)))
    return str(folder)
