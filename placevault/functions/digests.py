"""SHA-256 digests."""

import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex

from placevault.functions import ColumnOrName

# By default, to_json truncates timestamps to millisecond precision.
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sha256_hex(value: ColumnOrName) -> Column:
    """Return the SHA-256 digest of binary or UTF-8 input as 64 lowercase hex digits."""
    return sha2(value, 256)


def sha256_bytes(value: ColumnOrName) -> Column:
    """Return the SHA-256 digest of binary or UTF-8 input as 32 bytes."""
    return unhex(sha256_hex(value))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash named columns of any type to 32 bytes, for values that must not be stored or shuffled.

    Unlike concatenation, this preserves value boundaries, column names and nulls.
    """
    return sha256_bytes(to_json(struct(*columns), _FULL_PRECISION_OPTIONS))


def secret_salt(spark: SparkSession, salt: str | None = None) -> Column:
    """Return the given salt as a column, defaulting to a random salt that is never persisted.

    Uses a scalar subquery on a one-row table, because a literal would be exposed in query plans.
    """
    salt_value = secrets.token_hex() if salt is None else salt
    return spark.createDataFrame(pa.table({"salt": [salt_value]})).scalar()
