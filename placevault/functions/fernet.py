"""Fernet encryption using built-in Spark expressions, compatible with any Fernet implementation.

A token is the padded URL-safe base64 encoding of::

    0x80 | timestamp (8 bytes) | IV (16) | AES-128-CBC ciphertext (16 per block) | HMAC-SHA256 (32)

The first half of the key is the signing key and the second half is the encryption key. Tokens never
expire. Every ``key`` argument must come from :func:`placevault.functions.keys.key_material`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    current_timestamp,
    length,
    lit,
    lpad,
    startswith,
    substring,
    try_aes_decrypt,
    unhex,
    unix_seconds,
    when,
)

from placevault.functions import base64, hmac
from placevault.functions.binding import let

# Every token starts with the encoded version byte and the leading zeros of the timestamp.
TOKEN_PREFIX = "gAAAAA"
TOKEN_STATES = ("null", "malformed", "no_key", "bad_signature", "ok")

_VERSION = b"\x80"
_HEADER_BYTES = 9
_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_OVERHEAD_BYTES = _HEADER_BYTES + _BLOCK_BYTES + _SIGNATURE_BYTES


def seal(plaintext: Column, key: Column) -> Column:
    """Encrypt with a random IV and sign, returning null if the plaintext or key is null."""
    timestamp = unhex(lpad(F.hex(unix_seconds(current_timestamp())), 16, "0"))
    iv_and_ciphertext = aes_encrypt(
        plaintext, _cipher_key(key), lit("CBC"), lit("PKCS")
    )
    token_bytes = let(
        concat(lit(_VERSION), timestamp, iv_and_ciphertext),
        lambda payload: concat(payload, hmac.sign(payload, key["signing"])),
    )
    return base64.url_encode(token_bytes)


def unseal(token: Column, key: Column) -> Column:
    """Decrypt a token, returning null if it is malformed or its signature is invalid."""

    def verify_and_decrypt(raw: Column) -> Column:
        size = length(raw) - (_HEADER_BYTES + _SIGNATURE_BYTES)
        iv_and_ciphertext = substring(raw, _HEADER_BYTES + 1, size)
        plaintext = try_aes_decrypt(
            iv_and_ciphertext, _cipher_key(key), lit("CBC"), lit("PKCS")
        )
        return when(
            _is_well_formed(raw) & _has_valid_signature(raw, key),
            plaintext.cast("string"),
        )

    return let(base64.url_decode(token), verify_and_decrypt)


def token_state(token: Column, key: Column) -> Column:
    """Return the first of :data:`TOKEN_STATES` that matches the token, without decrypting it."""

    def classify(raw: Column) -> Column:
        return (
            when(token.isNull(), "null")
            .when(raw.isNull() | ~_is_well_formed(raw), "malformed")
            .when(key["secret"].isNull(), "no_key")
            .when(~_has_valid_signature(raw, key), "bad_signature")
            .otherwise("ok")
        )

    return let(base64.url_decode(token), classify)


def _cipher_key(key: Column) -> Column:
    return substring(key["secret"], 17, 16)


def _is_well_formed(raw: Column) -> Column:
    ciphertext_length = length(raw) - _OVERHEAD_BYTES
    is_block_aligned = (ciphertext_length > 0) & (ciphertext_length % _BLOCK_BYTES == 0)
    return is_block_aligned & startswith(raw, lit(_VERSION))


def _has_valid_signature(raw: Column, key: Column) -> Column:
    payload = substring(raw, 1, length(raw) - _SIGNATURE_BYTES)
    signature = substring(raw, -_SIGNATURE_BYTES, _SIGNATURE_BYTES)
    return hmac.sign(payload, key["signing"]) == signature
