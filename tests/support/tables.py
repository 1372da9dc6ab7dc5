"""Helpers for reading a directory of Parquet tables without Spark."""

import os
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import ciphers
from tests.support.rows import pick


def get_data_dir(name: str) -> Path:
    """Return the path of a dataset under ``TEST_DATA_DIR``, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name


class ReferenceTables:
    """Exposes a directory's Parquet tables as lists of dictionaries and as DuckDB views."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._paths = {path.stem: path for path in folder.glob("*.parquet")}

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self._paths[name]).to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name, path in self._paths.items():
                connection.read_parquet(str(path)).create_view(name)
            return connection.sql(query).to_arrow_table()

    @cached_property
    def feed_rows(self) -> list[dict]:
        """The rows of all feeds, with their brand and flattened address fields."""
        feed_names = (name for name in self._paths if name.startswith("feed_"))
        return [
            _flatten_address(row) | {"brand": name.removeprefix("feed_").upper()}
            for name in feed_names
            for row in self[name]
        ]

    @cached_property
    def place_keys(self) -> dict[int, str]:
        return _keys(self["place_keys"], "placeid")

    @cached_property
    def customer_keys(self) -> dict[int, str]:
        return _keys(self["customer_keys"], "id")

    @cached_property
    def published(self) -> list[dict]:
        """The published rows, with flattened address fields and their decryption results."""
        rows = list(map(_flatten_address, self["sealed_places"]))
        for row in rows:
            key = self.place_keys.get(row["placeid"])
            row["clear_street"] = ciphers.unseal(row["streetname"], key)
            row["clear_house"] = ciphers.unseal(row["housenumber"], key)
            row["n_opened"] = 2 - (row["clear_street"], row["clear_house"]).count(None)
            n_non_null = 2 - pick(row, "streetname housenumber").count(None)
            row["n_unopened"] = n_non_null - row["n_opened"]
        return rows


def _flatten_address(row: dict) -> dict:
    address_fields = ("streetname", "housenumber", "postalcode", "cityname")
    return row | {name: (row["address"] or {}).get(name) for name in address_fields}


def _keys(rows: list[dict], id_column: str) -> dict[int, str]:
    return {
        row[id_column]: row["encryption_key"]
        for row in rows
        if row[id_column] is not None
    }
