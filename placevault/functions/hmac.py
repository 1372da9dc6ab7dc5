"""HMAC-SHA256 (RFC 2104) for 16-byte keys, built on Spark's ``sha2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, lpad, substring, unhex

from placevault.functions.digests import sha256_bytes

_KEY_BYTES = 16
_BLOCK_BYTES = 64
_INNER_PAD = b"\x36"
_OUTER_PAD = b"\x5c"


def padded_keys(key: Column) -> Column:
    """Return ``key XOR ipad`` concatenated with ``key XOR opad`` (32 bytes)."""
    words = [
        conv(F.hex(substring(key, start, 8)), 16, -10).cast("bigint")
        for start in range(1, _KEY_BYTES, 8)
    ]
    xored_words = [
        lpad(F.hex(word.bitwiseXOR(int.from_bytes(pad * 8, "big"))), 16, "0")
        for pad in (_INNER_PAD, _OUTER_PAD)
        for word in words
    ]
    return unhex(concat(*xored_words))


def sign(message: Column, signing_keys: Column) -> Column:
    """Compute the 32-byte HMAC of ``message`` using ``signing_keys`` from :func:`padded_keys`."""

    def build_key_block(start: int, pad: bytes) -> Column:
        padding = lit(pad * (_BLOCK_BYTES - _KEY_BYTES))
        return concat(substring(signing_keys, start, _KEY_BYTES), padding)

    inner_hash = sha256_bytes(concat(build_key_block(1, _INNER_PAD), message))
    return sha256_bytes(concat(build_key_block(1 + _KEY_BYTES, _OUTER_PAD), inner_hash))
