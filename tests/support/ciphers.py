"""Slow, pure-Python reference AES (FIPS 197), Fernet and GCM for verifying the Spark expressions."""

import base64
import hmac
import re
from functools import cache, reduce
from hashlib import sha256
from operator import xor


@cache
def _gf_multiply(a: int, b: int) -> int:
    """Multiply two bytes in the AES finite field GF(2^8)."""
    if b == 0:
        return 0
    doubled = (a << 1) ^ (0x11B if a & 0x80 else 0)
    return (a if b & 1 else 0) ^ _gf_multiply(doubled, b >> 1)


def _compute_sbox_entry(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(
        xor, ((inverse << n | inverse >> 8 - n) & 0xFF for n in range(5)), 0x63
    )


_SBOX = bytes(map(_compute_sbox_entry, range(256)))
_INVERSE_SBOX = bytes(map(_SBOX.index, range(256)))


def _xor(left: bytes, right: bytes) -> bytes:
    return bytes(map(xor, left, right))


def _chunks(data: bytes, size: int = 16) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


@cache
def _expand_key(key: bytes) -> list[bytes]:
    words = _chunks(key, 4)
    n_key_words = len(key) // 4
    round_constant = 1
    while len(words) < 4 * (n_key_words + 7):
        word = words[-1]
        if len(words) % n_key_words == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX), bytes([round_constant, 0, 0, 0])
            )
            round_constant = _gf_multiply(round_constant, 2)
        elif n_key_words == 8 and len(words) % n_key_words == 4:
            word = word.translate(_SBOX)
        words.append(_xor(words[-n_key_words], word))
    return _chunks(b"".join(words))


def _mix_columns(state: bytes, coefficients: tuple[int, ...]) -> bytes:
    return bytes(
        reduce(
            xor,
            (_gf_multiply(column[(row + n) % 4], coefficients[n]) for n in range(4)),
        )
        for column in _chunks(state, 4)
        for row in range(4)
    )


def encrypt_block(key: bytes, block: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor(block, first_key)
    for round_key in [*middle_keys, last_key]:
        state = bytes(_SBOX[state[n * 5 % 16]] for n in range(16))
        state = _xor(
            state if round_key is last_key else _mix_columns(state, (2, 3, 1, 1)),
            round_key,
        )
    return state


def decrypt_block(key: bytes, block: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor(block, last_key)
    for round_key in [*reversed(middle_keys), first_key]:
        state = _xor(
            bytes(_INVERSE_SBOX[state[n * 13 % 16]] for n in range(16)), round_key
        )
        state = (
            state if round_key is first_key else _mix_columns(state, (14, 11, 13, 9))
        )
    return state


def key_bytes(key: str | None) -> bytes | None:
    """Decode a key to raw bytes, or return ``None`` if it is missing or invalid."""
    is_valid = key is not None and re.fullmatch(r"[A-Za-z0-9_-]{43}=", key)
    return base64.urlsafe_b64decode(key) if is_valid else None


def seal(plaintext: str, key: str, iv: bytes, time: int = 1_700_000_000) -> str:
    """Encrypt the plaintext as a Fernet token."""
    secret, data = key_bytes(key), plaintext.encode()
    padding = 16 - len(data) % 16
    blocks = [iv]
    for block in _chunks(data + bytes([padding]) * padding):
        blocks.append(encrypt_block(secret[16:], _xor(block, blocks[-1])))
    body = b"\x80" + time.to_bytes(8) + b"".join(blocks)
    return base64.urlsafe_b64encode(
        body + hmac.digest(secret[:16], body, "sha256")
    ).decode()


def get_token_status(token: str | None, key: str | None) -> str:
    """Return ``ok``, or the reason the Fernet token cannot be decrypted."""
    if token is None:
        return "null"
    is_base64 = len(token) % 4 == 0 and re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", token)
    raw = base64.urlsafe_b64decode(token) if is_base64 else b""
    if len(raw) < 73 or (len(raw) - 57) % 16 or raw[0] != 0x80:
        return "malformed"
    if key_bytes(key) is None:
        return "no_key"
    has_valid_signature = (
        hmac.digest(key_bytes(key)[:16], raw[:-32], "sha256") == raw[-32:]
    )
    return "ok" if has_valid_signature else "bad_signature"


@cache
def unseal(token: str | None, key: str | None) -> str | None:
    """Decrypt a Fernet token, or return ``None`` if it cannot be decrypted."""
    if get_token_status(token, key) != "ok":
        return None
    blocks = _chunks(base64.urlsafe_b64decode(token)[9:-32])
    data = b"".join(
        _xor(previous_block, decrypt_block(key_bytes(key)[16:], block))
        for previous_block, block in zip(blocks, blocks[1:])
    )
    return data[: -data[-1]].decode()


def decrypt_gcm(token: str, key: str, field: str) -> str | None:
    """Decrypt an AES-256-GCM token (NIST SP 800-38D), or return ``None`` if its tag is invalid."""
    secret = key_bytes(key)
    raw = base64.b64decode(token, validate=True)
    aad = field.encode()
    nonce = raw[:12]
    ciphertext = raw[12:-16]
    tag = raw[-16:]

    def keystream(counter: int) -> bytes:
        return encrypt_block(secret, nonce + counter.to_bytes(4))

    ghash = 0
    lengths = (8 * len(aad)).to_bytes(8) + (8 * len(ciphertext)).to_bytes(8)
    for block in [*_chunks(aad), *_chunks(ciphertext), lengths]:
        factor = ghash ^ int.from_bytes(block.ljust(16, b"\0"))
        ghash = 0
        shifted_subkey = int.from_bytes(encrypt_block(secret, bytes(16)))
        for bit in f"{factor:0128b}":
            ghash ^= shifted_subkey * int(bit)
            shifted_subkey = shifted_subkey >> 1 ^ (0xE1 << 120) * (shifted_subkey & 1)
    if _xor(ghash.to_bytes(16), keystream(1)) != tag:
        return None
    return b"".join(
        _xor(b, keystream(n)) for n, b in enumerate(_chunks(ciphertext), start=2)
    ).decode()


def make_test_key(seed: int) -> str:
    """Return a valid, deterministic key for tests only; it protects no real data."""
    return base64.urlsafe_b64encode(
        hmac.digest(b"test", str(seed).encode(), "sha256")
    ).decode()


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of a string."""
    return sha256(text.encode()).hexdigest()
