"""Tests for encryption tokens and keys against published test vectors and Python reference ciphers."""

import base64
import time

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from placevault.functions import fernet, gcm
from placevault.functions.keys import (
    generate_key,
    is_usable_key,
    key_material,
    decode_key,
)
from tests.support import ciphers
from tests.support.rows import column, evaluate_expression

# Public test vector from the Fernet specification; not a real secret.
EXAMPLE_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
EXAMPLE_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF"
    "_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
)
KEY = ciphers.make_test_key(1)
VALUE_KEY_SCHEMA = "value string, key string"

key_strategy = st.binary(min_size=32, max_size=32).map(
    lambda b: base64.urlsafe_b64encode(b).decode()
)
text_key_pairs_strategy = st.lists(
    st.tuples(st.text(), key_strategy), min_size=30, max_size=30
)
EDGE_CASE_TEXTS = [
    (text, KEY) for text in ("", "hé", "x" * 15, "x" * 16, "a\r\nb\0", "🙂" * 500)
]


def key() -> Column:
    return key_material(decode_key("key"))


def test_reference_cipher_reproduces_spec_vector():
    assert (
        ciphers.seal("hello", EXAMPLE_KEY, bytes(range(16)), time=499162800)
        == EXAMPLE_TOKEN
    )


def test_fernet_decrypts_spec_vector(spark):
    decrypted = fernet.unseal(col("value"), key())
    assert evaluate_expression(
        spark, decrypted, VALUE_KEY_SCHEMA, [(EXAMPLE_TOKEN, EXAMPLE_KEY)]
    ) == ["hello"]


@given(pairs=text_key_pairs_strategy)
@example(pairs=EDGE_CASE_TEXTS)
def test_fernet_interoperates_with_reference_implementation(spark, pairs):
    plaintexts, keys = map(list, zip(*pairs))
    spark_tokens = evaluate_expression(
        spark, fernet.seal(col("value"), key()), VALUE_KEY_SCHEMA, pairs
    )
    assert list(map(ciphers.unseal, spark_tokens, keys)) == plaintexts
    reference_rows = [(ciphers.seal(text, key, bytes(16)), key) for text, key in pairs]
    assert (
        evaluate_expression(
            spark, fernet.unseal(col("value"), key()), VALUE_KEY_SCHEMA, reference_rows
        )
        == plaintexts
    )


def test_fernet_tokens_contain_current_timestamp(spark):
    [token] = evaluate_expression(
        spark, fernet.seal(col("value"), key()), VALUE_KEY_SCHEMA, [("x", KEY)]
    )
    assert abs(int.from_bytes(base64.urlsafe_b64decode(token)[1:9]) - time.time()) < 600


def test_tampered_fernet_tokens_decrypt_to_null(spark):
    raw = base64.urlsafe_b64decode(EXAMPLE_TOKEN)
    tampered_tokens = (
        raw[:i] + bytes([raw[i] ^ 1]) + raw[i + 1 :] for i in range(len(raw))
    )
    rows = [
        (base64.urlsafe_b64encode(token).decode(), EXAMPLE_KEY)
        for token in tampered_tokens
    ]
    assert set(
        evaluate_expression(
            spark, fernet.unseal(col("value"), key()), VALUE_KEY_SCHEMA, rows
        )
    ) == {None}


def test_token_state_reports_first_failed_check(spark):
    cases = {
        (EXAMPLE_TOKEN, EXAMPLE_KEY): "ok",
        (EXAMPLE_TOKEN, KEY): "bad_signature",
        (EXAMPLE_TOKEN, EXAMPLE_KEY[:-2]): "no_key",
        (EXAMPLE_TOKEN, None): "no_key",
        (EXAMPLE_TOKEN.rstrip("="), EXAMPLE_KEY): "malformed",
        (EXAMPLE_TOKEN.replace("_", "/"), EXAMPLE_KEY): "malformed",
        (EXAMPLE_TOKEN + "\r\n\r\n", EXAMPLE_KEY): "malformed",
        (EXAMPLE_TOKEN[:76], EXAMPLE_KEY): "malformed",
        ("", None): "malformed",
        ("A===", None): "malformed",
        (None, None): "null",
    }
    states = evaluate_expression(
        spark, fernet.token_state(col("value"), key()), VALUE_KEY_SCHEMA, cases
    )
    assert states == list(cases.values())


@given(pairs=text_key_pairs_strategy)
@example(pairs=EDGE_CASE_TEXTS)
def test_gcm_tokens_decrypt_only_with_matching_field_name(spark, pairs):
    plaintexts, keys = map(list, zip(*pairs))
    tokens = evaluate_expression(
        spark, gcm.seal(col("value"), key(), "email"), VALUE_KEY_SCHEMA, pairs
    )
    assert [
        ciphers.decrypt_gcm(*pair, "email") for pair in zip(tokens, keys)
    ] == plaintexts
    decrypted = array(
        *(gcm.unseal(col("value"), key(), field) for field in ("email", "phone"))
    )
    assert evaluate_expression(
        spark, decrypted, VALUE_KEY_SCHEMA, zip(tokens, keys)
    ) == [[t, None] for t in plaintexts]


def test_malformed_gcm_tokens_decrypt_to_null(spark):
    rows = [
        (token, KEY) for token in (None, "", "AAAA", "A" * 24, "A" * 64, "not base64")
    ]
    decrypted = gcm.unseal(col("value"), key(), "email")
    assert set(evaluate_expression(spark, decrypted, VALUE_KEY_SCHEMA, rows)) == {None}


def test_generated_keys_are_valid_and_unique_across_rows_and_runs(spark):
    keys_df = spark.range(500).select(generate_key().alias("key"))
    keys = column(keys_df, "key") + column(keys_df, "key")
    assert len(set(keys)) == 1000
    assert all(map(ciphers.key_bytes, keys))


def test_is_usable_key_requires_exact_format(spark):
    keys = [KEY, KEY[:-1], f"{KEY}\n", f" {KEY}", f"+{KEY[1:]}", f"é{KEY[1:]}", ""]
    assert (
        evaluate_expression(spark, is_usable_key("key"), "key string", keys)
        == [True] + [False] * 6
    )
