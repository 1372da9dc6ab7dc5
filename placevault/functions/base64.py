"""Padded, single-line base64 encoding and decoding, standard and URL-safe (RFC 4648)."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import base64, lit, octet_length, replace, unbase64, when

from placevault.functions import ColumnOrName

# Listed explicitly: Java's regex engine matches a character list three times as fast as ranges.
_ALPHANUMERIC = string.ascii_letters + string.digits


def encode(data: Column) -> Column:
    """Encode as standard base64, removing the line breaks Spark inserts every 76 characters."""
    return replace(base64(data), lit("\r\n"))


def decode(text: Column) -> Column:
    """Decode padded standard base64 to bytes, returning null for invalid input."""
    return when(_is_padded(text, "+/"), unbase64(text))


def url_encode(data: Column) -> Column:
    """Encode as URL-safe base64."""
    return _replace_chars(encode(data), "+/", "-_")


def url_decode(text: Column) -> Column:
    """Decode padded URL-safe base64 to bytes, returning null for invalid input."""
    return when(_is_padded(text, "_-"), url_decode_unchecked(text))


def url_decode_unchecked(text: ColumnOrName) -> Column:
    """Decode URL-safe base64 to bytes without validation. The input must be known to be valid."""
    return unbase64(_replace_chars(text, "-_", "+/"))


def _is_padded(text: Column, extra_chars: str) -> Column:
    in_alphabet = text.rlike(rf"\A[{_ALPHANUMERIC}{extra_chars}]*+={{0,2}}\z")
    return (octet_length(text) % 4 == 0) & in_alphabet


def _replace_chars(text: ColumnOrName, old_chars: str, new_chars: str) -> Column:
    """Replace characters like ``translate``, whose per-character lookup is several times slower."""
    for old_char, new_char in zip(old_chars, new_chars):
        text = replace(text, lit(old_char), lit(new_char))
    return text
