"""Encryption keys: 32 random bytes, stored as 44 characters of padded URL-safe base64."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, reflect, rlike, struct, when

from placevault.functions import ColumnOrName, base64, hmac
from placevault.functions.digests import sha256_bytes

KEY_COLUMN = "encryption_key"
_USABLE_KEY_PATTERN = r"\A[\w-]{43}=\z"


def generate_key() -> Column:
    """Generate a new cryptographically random key for each row on every evaluation.

    Spark's ``rand`` and ``uuid`` are seeded, so anyone who knows the seed can reproduce them.
    Java's ``randomUUID`` takes 122 bits from ``SecureRandom``; three UUIDs are hashed to 256 bits.
    Write the keys to storage and read them back before use, as a retried task generates new ones.
    """
    uuids = [reflect(lit("java.util.UUID"), lit("randomUUID")) for _ in range(3)]
    return base64.url_encode(sha256_bytes(concat(*uuids)))


def is_usable_key(key: ColumnOrName) -> Column:
    """Check whether a stored key has the expected format."""
    return rlike(key, lit(_USABLE_KEY_PATTERN))


def decode_key(key: ColumnOrName) -> Column:
    """Decode a stored key to 32 bytes, returning null if it is malformed."""
    return when(is_usable_key(key), base64.url_decode_unchecked(key))


def key_material(secret: Column) -> Column:
    """Build the cipher key struct: ``secret``, and ``signing`` (HMAC keys from its first half)."""
    return struct(secret.alias("secret"), hmac.padded_keys(secret).alias("signing"))
