"""Generator for a small dataset in which almost every row is an edge case.

All names, addresses, emails, keys and malformed strings are synthetic. Values are sampled from
short lists, so rows often share an id, an address or coordinates, or are exact duplicates.
"""

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from placevault.places.schema import DELIVERY_LINE_SCHEMA, LIST_COLUMNS, RECORD_SCHEMA
from tests.support import ciphers

MISSING_FIELDS_BY_BRAND = {
    "AVREL": [],
    "BRIMO": [],
    "CULVA": [],
    "DORSK": ["handoverServices", "sellingPartners"],
    "ELVUN": ["handoverServices", "sellingPartners", "placeSearchOpeningHours"],
}
TEXT_CLOSURE_BRANDS = ("BRIMO", "ELVUN")

IDS = [*range(-2, 90), *[777] * 30, 2**63 - 1, -(2**63), None, None]
TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "Éénhoornlaan",
    " éénhoornLAAN ",
    'a,"b"\r\n\\c',
    "🙂" * 70,
    "true",
]
STREETS = [*TEXTS, "Rue A+B", "ΟΔΟΣ", *(f"Straat {n}" for n in range(12))]
NAMES = [*TEXTS, "Shop (RUE A B)", "Bij straat 1", "[1] Éénhoornlaan", "οδος"]
LINKS = [
    None,
    "",
    "?",
    "https://maps.example/?to=rue+a+b?x",
    "https://maps.example/Straat+11",
]
POSTAL_CODES = [
    *(
        None,
        "",
        " ",
        "0999",
        "1000",
        "1299",
        "1300",
        " 2750 ",
        "02750",
        "2750\n",
        "2750",
        "2750",
    ),
    *("B-2750", "+2750", "２７５０", "2500", "2600", "9999", "7" * 45),
]
LABELS = [
    None,
    "",
    " ",
    "\t",
    "pickup",
    " PICKUP",
    "CAFÉ",
    "a.b`c",
    "Ｚ",
    "🙂",
    "LOCKER",
]
LABELS += ["COUNTER", "PICKUP", "DELIVERY"] * 3
DAYS = [
    None,
    "",
    "2025-02-30",
    "03/03/2025",
    "2025-3-4",
    " 2025-03-04",
    "0000-01-01",
    "0001-01-01",
]
DAYS += ["9999-12-31", *(f"2025-03-{day:02d}" for day in range(1, 20))]
TIMES = [None, -100, 0, 200, 800, 875, 1200, 1230, 1800, 2200, 2400, 2401, 2**62]
COORDINATES = [
    (None, 4.0),
    (0.0, 0.0),
    (-0.0, 3.0),
    (0.0, 3.0),
    (91.0, 4.0),
    (-90.0, 180.0),
]
COORDINATES += [(float("nan"), 1.0), (1e300, 2.0), (-33.865, -70.01)]
POSTAL_CODE_RANGES = [
    (3, "Wide", 2000, 2999),
    (1, "Low", 1000, 1299),
    (2, "Inside", 2500, 2600),
    (4, "Hidden", 2700, 2800),
    (5, "Low", 9000, 9999),
    (6, "Backwards", 1400, 1300),
]
EMAILS = [None, "", " ", "none@none.example", " NONE@none.example", "Zoë@mail.example"]
EMAILS += [" zoË@MAIL.example ", "tag-1", *(f"user{n}@mail.example" for n in range(70))]
TAGS = [*[None] * 30, "", " ", *(f"tag-{n}" for n in range(70))]


class Maker:
    """Generates random records, keys and tokens from a fixed seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, value: object) -> object:
        return value if self.random.random() < 0.9 else None

    def some(self, make_entry) -> list | None:
        entries = [
            self.mostly(make_entry()) for _ in range(self.pick([0, 1, 2, 2, 3, 4]))
        ]
        return self.mostly(entries + entries[: self.pick([0, 0, 1])])

    def record(self, brand: str) -> dict:
        pick, maybe_null = self.pick, self.mostly
        clustered_point = (
            50 + self.random.random() ** 6,
            4 - self.random.random() ** 6,
        )
        latitude, longitude = pick([*COORDINATES, *[clustered_point] * 30])
        record = {
            "placeId": pick(IDS),
            "address": maybe_null(
                {
                    "cityName": pick(TEXTS),
                    "countryCode": pick(["BE", None]),
                    "countryName": None,
                    "houseNumber": pick([None, "", " ", "7", "007", "1A", "1a "]),
                    "postalcode": pick(POSTAL_CODES),
                    "streetName": pick(STREETS),
                }
            ),
            "branchId": pick([None, "0042", ""]),
            "commercialName": pick(NAMES),
            "ensign": maybe_null({"id": pick([None, 1, 2]), "name": pick(TEXTS)}),
            "geoCoordinates": maybe_null(
                {"latitude": latitude, "longitude": longitude}
            ),
            "handoverServices": self.some(lambda: pick(LABELS)),
            "isActive": pick([True, False, None]),
            "moreInfoUrl": pick(LINKS),
            "placeSearchOpeningHours": self.some(self.hours_entry),
            "placeType": maybe_null(
                {
                    "id": pick([None, 1, 2]),
                    "longName": pick(TEXTS),
                    "placeTypeDescription": None,
                }
            ),
            "routeUrl": pick(LINKS),
            "sellingPartners": self.some(lambda: pick(LABELS)),
            "sourceStatus": pick([None, " ", "OPEN"]),
            "temporaryClosures": self.some(
                lambda: pick(TEXTS) if brand in TEXT_CLOSURE_BRANDS else self.closure()
            ),
        }
        return {
            name: value
            for name, value in record.items()
            if name not in MISSING_FIELDS_BY_BRAND[brand]
        }

    def hours_entry(self) -> dict:
        return {
            "closes": self.pick(TIMES),
            "date": self.pick(DAYS),
            "isOpenForTheDay": self.pick([True, True, True, False, None]),
            "isToday": self.pick([True, False]),
            "opens": self.pick(TIMES),
        }

    def closure(self) -> dict:
        start_index = self.random.randrange(len(DAYS))
        end_day = DAYS[min(start_index + self.pick([0, 1, 2]), len(DAYS) - 1)]
        return {
            "from": DAYS[start_index],
            "till": self.pick([end_day, end_day, end_day, self.pick(DAYS), None]),
        }

    def records(self, brand: str, n: int) -> list[dict]:
        """Generate ``n`` records, plus near-duplicates differing in one column and exact duplicates."""
        records = [self.record(brand) for _ in range(n)]
        overrides = self.record(brand).items()
        near_duplicates = [
            {**self.pick(records), name: value}
            for name, value in [*overrides, *overrides]
        ]
        return (
            records
            + near_duplicates
            + self.random.choices(records + near_duplicates, k=n // 3)
        )

    def key(self) -> str:
        return base64.urlsafe_b64encode(self.random.randbytes(32)).decode()

    def stored_keys(self, keys: dict) -> list[tuple]:
        """Return (id, key) rows for most of the ids, with a few keys replaced by invalid values."""
        invalid_keys = [
            "",
            " ",
            "007",
            '-a,"b"\\',
            "a\r\nb",
            "#x",
            "encryption_key",
            f"{self.key()}\n",
        ]
        ids = [
            entity for entity in keys if entity == 777 or self.random.random() < 0.85
        ]
        ids_to_corrupt = self.random.sample(
            [entity for entity in ids if entity != 777], len(invalid_keys)
        )
        return list(
            (
                {entity: keys[entity] for entity in ids}
                | dict(zip(ids_to_corrupt, invalid_keys))
            ).items()
        )

    def token(self, plaintext: str | None, key: str) -> str | None:
        """Return a token that is usually valid.

        Otherwise it is tampered with, truncated, padded, encrypted with an unknown key, encoded
        with the wrong base64 alphabet or left as plaintext.
        """
        if plaintext is None:
            return None
        valid, wrong_key_token = (
            ciphers.seal(plaintext, k, self.random.randbytes(16))
            for k in (key, self.key())
        )
        tampered = valid[:40] + ("B" if valid[40] == "A" else "A") + valid[41:]
        invalid_tokens = [
            tampered,
            valid[:60],
            valid[:-1],
            f"{valid}\n",
            f"h{valid[1:]}",
            wrong_key_token,
            plaintext,
        ]
        return self.pick(
            [*[valid] * 30, *invalid_tokens, valid.replace("-", "+").replace("_", "/")]
        )

    def sealed_rows(self, brand: str, record: dict, key: str) -> list[dict]:
        """Generate encrypted long-format rows for a record.

        A few rows are duplicates, either exact or differing only in their tokens.
        """
        non_array_fields = {
            name: value for name, value in record.items() if name not in LIST_COLUMNS
        }
        rows = [
            {
                **non_array_fields,
                "brand": brand,
                "handoverservices": self.pick(
                    [label for label in LABELS if label != "CAFÉ"]
                ),
                "sellingpartners": self.pick([*LABELS, "GONE"]),
                "temporaryclosures_from": self.pick(DAYS[:4]),
                "temporaryclosures_till": self.pick(DAYS[:4]),
                "placesearchopeninghours_date": self.pick([*DAYS, " "]),
                "placesearchopeninghours_opens": self.pick(["", "800"]),
                "placesearchopeninghours_closes": "",
            }
            for _ in range(self.pick([1, 1, 3]))
        ]
        rows += [dict(row) for row in rows[: self.pick([0, 0, 2])]]
        for row in rows:
            if address := row["address"]:
                tokens = {
                    f: self.token(address[f], key)
                    for f in ("streetname", "housenumber")
                }
                row["address"] = address | tokens
        return rows + rows[: self.pick([0, 0, 1])]

    def payload(self, record: dict) -> str | None:
        """Serialize a record as JSON, occasionally with schema violations or as an invalid payload."""
        schema_violations = [
            {"placeId": self.pick(["12", 1.5, 2**63, True, [1]])},
            {"isActive": "true", "commercialName": {"nl": "Naam"}, "branchId": 42},
            {"address": {"postalcode": 2750, "houseNumber": 7, "streetName": False}},
            {
                "address": "Straat 1",
                "geoCoordinates": {"latitude": "50.1", "longitude": 4},
            },
            {"handoverServices": ["PICKUP", {}], "sellingPartners": "ALL"},
            {
                "handoverServices": ["NEW", 5],
                "placeSearchOpeningHours": [{"opens": "8"}, {}],
            },
            {"parking": {"spaces": [[1, 2.5], None], "free": True}, "PLACEID": 3},
        ]
        raw_record = record | self.pick([*schema_violations, *[{}] * 20])
        text = json.dumps(raw_record, ensure_ascii=self.pick([True, False])).replace(
            "NaN", "null"
        )
        invalid_payloads = [
            None,
            "",
            " \t\n",
            "null",
            "12",
            f"[{text}]",
            text[:50],
            f"{text} x",
            text * 2,
        ]
        return self.pick([*invalid_payloads, "{}", f" {text}\n", *[text] * 60])


def lower_keys(value: object) -> object:
    """Recursively lowercase the keys of a JSON value to match the table column names."""
    if isinstance(value, dict):
        return {name.lower(): lower_keys(member) for name, member in value.items()}
    return list(map(lower_keys, value)) if isinstance(value, list) else value


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table of the queries as Parquet."""
    generator = Maker(seed)
    records = {brand: generator.records(brand, 30) for brand in MISSING_FIELDS_BY_BRAND}
    place_keys = {place_id: generator.key() for place_id in [*IDS, *range(900, 910)]}
    customer_keys = {customer_id: generator.key() for customer_id in IDS}
    tables = {
        **{
            f"feed_{brand.lower()}": _feed(generator, brand, records[brand])
            for brand in records
        },
        "delivery_lines": _generate_delivery_lines(generator),
        "sealed_places": _generate_encrypted_places(generator, records, place_keys),
        "customer_contacts": _generate_contacts(generator, None),
        "sealed_contacts": _generate_contacts(generator, customer_keys),
        "place_keys": _table(
            generator.stored_keys(place_keys), "placeid", "encryption_key"
        ),
        "customer_keys": _table(
            generator.stored_keys(customer_keys), "id", "encryption_key"
        ),
        "province_ranges": _table(
            POSTAL_CODE_RANGES, "range_no", "province", "lo", "hi"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(rows: list[tuple], *column_names: str) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])


def _feed(generator: Maker, brand: str, records: list[dict]) -> pa.Table:
    rows = lower_keys(records)
    types = {
        field.name: field.type
        for field in to_arrow_schema(RECORD_SCHEMA)
        if field.name in rows[0]
    }
    if brand in TEXT_CLOSURE_BRANDS:
        types["temporaryclosures"] = pa.list_(pa.string())
    shuffled_fields = generator.random.sample(list(types.items()), len(types))
    return pa.Table.from_pylist(rows, pa.schema(shuffled_fields))


def _generate_delivery_lines(generator: Maker) -> pa.Table:
    lines = []
    for brand in MISSING_FIELDS_BY_BRAND:
        for record in generator.records(brand, 30):
            export_index = generator.random.randrange(12)
            exported_at = datetime(2025, 3, 29, 2, 30) + timedelta(
                hours=6 * export_index
            )
            delay = timedelta(
                seconds=generator.pick([-0.5, 0, 90.7, 6 * 3600, 9 * 86400])
            )
            payload = generator.payload(record)
            for attempt in range(generator.pick([1, 1, 1, 2])):
                received_at = exported_at + delay + timedelta(days=3 * attempt)
                file_name = f"export-{export_index}-{attempt}"
                lines.append((brand, file_name, exported_at, received_at, payload))
    generator.random.shuffle(lines)
    return _table(
        [(n, *line) for n, line in enumerate(lines)], *DELIVERY_LINE_SCHEMA.names
    )


def _generate_encrypted_places(
    generator: Maker, records: dict[str, list[dict]], keys: dict
) -> pa.Table:
    rows = []
    for brand, feed in records.items():
        retired_records = [
            generator.record(brand) | {"placeId": place_id}
            for place_id in range(900, 904)
        ]
        for record in lower_keys(
            [*feed[:20], *generator.records(brand, 1)[:4], *retired_records]
        ):
            if record["placeid"] is not None:
                rows += generator.sealed_rows(brand, record, keys[record["placeid"]])
    schema = to_arrow_schema(RECORD_SCHEMA)
    non_array_fields = [field for field in schema if field.name not in LIST_COLUMNS]
    string_fields = [
        (name, pa.string())
        for name in rows[0]
        if name in LIST_COLUMNS or name not in schema.names
    ]
    return pa.Table.from_pylist(rows, pa.schema([*non_array_fields, *string_fields]))


def _generate_contacts(generator: Maker, keys: dict | None) -> pa.Table:
    rows = [
        (
            generator.pick(IDS[:96] + IDS[-4:]),
            generator.pick(EMAILS),
            generator.pick(TAGS),
        )
        for _ in IDS
    ]
    rows = rows[:55]
    if keys:
        rows = [
            (n, generator.token(email, keys[n]), pseudo_id)
            for n, email, pseudo_id in rows
            if n is not None
        ]
    return _table(rows + rows[:8], "id", "email", "customer_pseudo_id")
