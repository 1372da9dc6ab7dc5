"""AES-256-GCM tokens: standard base64 of a 12-byte nonce, the ciphertext and a 16-byte tag.

These are shorter than Fernet tokens and use the field name as additional authenticated data (AAD),
so a token copied into another field fails to decrypt. Every ``key`` argument must come from
:func:`placevault.functions.keys.key_material`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aes_encrypt, lit, try_aes_decrypt

from placevault.functions import base64


def seal(plaintext: Column, key: Column, field: str) -> Column:
    """Encrypt and authenticate with a random nonce. Returns null for a null plaintext or key."""
    return base64.encode(
        aes_encrypt(plaintext, key["secret"], lit("GCM"), aad=lit(field))
    )


def unseal(token: Column, key: Column, field: str) -> Column:
    """Decrypt a token, returning null unless it was encrypted for this key and field."""
    plaintext = try_aes_decrypt(
        base64.decode(token), key["secret"], lit("GCM"), aad=lit(field)
    )
    return plaintext.cast("string")
