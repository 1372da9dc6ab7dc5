"""Field-level encryption and decryption with one key per entity.

Fields are dotted paths to top-level columns or nested struct fields. ``keys`` is a DataFrame with
the id column ``on`` and ``encryption_key``, at most one row per id. Keys are joined in as columns
and never appear in a query plan. Encryption is non-deterministic and yields new tokens on every
evaluation, so write out an encrypted DataFrame before using it downstream.
"""

from collections.abc import Callable, Sequence
from enum import Enum
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from placevault.functions import fernet, gcm
from placevault.functions.digests import sha256_hex
from placevault.functions.flags import count_true
from placevault.functions.keys import (
    KEY_COLUMN,
    is_usable_key,
    key_material,
    decode_key,
)
from placevault.operators.dedup import (
    MATCH_KEY,
    count_duplicate_keys,
    dedup_by_key,
    split_unique_and_duplicates,
)
from placevault.operators.joins import lookup_join, prefilter_lookup
from placevault.operators.nested import (
    columns_with,
    compute_once,
    field_paths_except,
    set_fields,
)
from placevault.runtime.scratch import ScratchDir, materialise
from placevault.runtime.sizing import (
    HotKeys,
    hot_keys_by_count,
    repartition_small_input,
)

KEY = "_key"
SECOND_KEY = "_second_key"

_JoinType = Literal["left", "inner"]
_TOKENS = "_tokens"
_PLAINTEXTS = "_texts"


class TokenFormat(Enum):
    """Storage format of an encrypted value."""

    FERNET = "fernet"
    GCM = "gcm"

    def seal(self, plaintext: Column, field: str) -> Column:
        """Encrypt ``plaintext`` for ``field`` with the key added by :func:`attach_keys`."""
        if self is TokenFormat.GCM:
            return gcm.seal(plaintext, col(KEY), field)
        return fernet.seal(plaintext, col(KEY))

    def unseal(self, token: Column, field: str) -> Column:
        """Decrypt a ``token`` from ``field``, returning null if decryption fails."""
        if self is TokenFormat.GCM:
            return gcm.unseal(token, col(KEY), field)
        return fernet.unseal(token, col(KEY))


def encrypt_fields(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    fields: Sequence[str],
    *,
    on_missing_key: Literal["raise", "drop", "null"] = "raise",
    token_format: TokenFormat = TokenFormat.FERNET,
) -> DataFrame:
    """Encrypt each field to a randomised token with its entity's key. Nulls are preserved.

    Depending on ``on_missing_key``, a row without a usable key fails the job, is dropped or has
    its fields set to null. It is never emitted as plaintext.
    """
    _check_choice("on_missing_key", on_missing_key, "raise", "drop", "null")
    usable_keys = keys.filter(is_usable_key(KEY_COLUMN))
    keyed_df = attach_keys(
        df, usable_keys, on, fields, "inner" if on_missing_key == "drop" else "left"
    )
    if on_missing_key == "raise":
        keyed_df = keyed_df.withColumn(
            KEY, coalesce(KEY, _raise_entity_error("no usable key", on))
        )
    return encrypt_with_attached_key(keyed_df, fields, token_format)


def decrypt_fields(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    fields: Sequence[str],
    *,
    on_missing_key: Literal["null", "drop"] = "null",
    on_error: Literal["raise", "null"] = "raise",
    count_unopened_as: str | None = None,
    tokens_repeat: bool = False,
    token_format: TokenFormat = TokenFormat.FERNET,
) -> DataFrame:
    """Verify each token's signature and replace it with its plaintext. Nulls are preserved.

    Args:
        on_missing_key: whether a row whose id is not in ``keys`` gets null fields or is dropped.
        on_error: whether a value that its stored key cannot decrypt fails the job or becomes null.
        count_unopened_as: name of an added column counting the row's values that failed to decrypt.
        tokens_repeat: decrypt each distinct token once and join the plaintext back to its rows.
            This is much faster for a table that was exploded after encryption, but it shuffles
            plaintext.
    """
    _check_choice("on_missing_key", on_missing_key, "null", "drop")
    _check_choice("on_error", on_error, "raise", "null")
    how = "inner" if on_missing_key == "drop" else "left"
    if tokens_repeat:
        decrypted_df = _decrypt_distinct_tokens(df, keys, on, fields, how, token_format)
    else:
        tokens = {field: col(field) for field in fields}
        decrypted_df = _decrypt_tokens(
            attach_keys(df, keys, on, fields, how), tokens, token_format
        )

    values = _array_to_field_columns(_PLAINTEXTS, fields)
    decrypt_failed = {
        field: isnotnull(field) & plaintext.isNull()
        for field, plaintext in values.items()
    }
    if on_error == "raise":
        for field, plaintext in values.items():
            error = _raise_entity_error(f"{field} does not open", on)
            values[field] = when(
                decrypt_failed[field] & isnotnull(_PLAINTEXTS), error
            ).otherwise(plaintext)
    if count_unopened_as:
        values[count_unopened_as] = count_true(decrypt_failed.values())
    return set_fields(decrypted_df, values).drop(_PLAINTEXTS)


def dedup_encrypted(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    fields: Sequence[str],
    token_format: TokenFormat = TokenFormat.FERNET,
) -> DataFrame:
    """Deduplicate rows that differ only in their randomised tokens, adding an ``n_copies`` count.

    Values are compared by plaintext if they decrypt, otherwise as stored. Only rows that match
    another row on everything except ``fields`` are decrypted. Plaintexts are shuffled only as keyed
    digests, so they cannot be guessed. The input is scanned more than once.
    """

    def get_comparison_value(field: str) -> Column:
        digest = keyed_digest(token_format.unseal(col(field), field))
        return coalesce(digest, concat(lit("stored:"), field))

    def find_hot_ids() -> HotKeys:
        return hot_keys_by_count(duplicate_keys, [f"{MATCH_KEY}.{on}"], "count")

    match_key = struct(on, xxhash64(*field_paths_except(df, fields)).alias("_rest"))
    duplicate_keys = count_duplicate_keys(df, match_key, ScratchDir(df.sparkSession))
    unique_df, candidates_df = split_unique_and_duplicates(
        df, match_key, duplicate_keys
    )
    dedup_key = struct(
        *columns_with(df, {field: get_comparison_value(field) for field in fields})
    )
    keyed_df = attach_keys(candidates_df, keys, on, fields, hot_ids=find_hot_ids)
    comparable_df = keyed_df.withColumn("_content", dedup_key).drop(KEY)
    return dedup_by_key(comparable_df, "_content").unionByName(
        unique_df.withColumn("n_copies", lit(1))
    )


def attach_keys(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    fields: Sequence[str],
    how: _JoinType = "left",
    hot_ids: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Append each row's key as :data:`KEY`, null if none is stored. Drop it before any output.

    Rows of skewed entities are distributed across tasks by their ``fields``. Pass ``hot_ids`` to
    skip the scan that detects those entities.
    """
    stored_keys = _select_key_as(KEY, prefilter_lookup(keys, df, [on]), on)
    keyed_df = lookup_join(
        repartition_small_input(df),
        stored_keys,
        [on],
        how,
        split_by=fields,
        hot_keys=hot_ids,
    )
    return _decode_key(keyed_df.select(*df.columns, KEY), KEY)


def attach_two_keys(
    df: DataFrame,
    keys: DataFrame,
    second_keys: DataFrame,
    on: str,
    fields: Sequence[str],
) -> DataFrame:
    """Append :data:`KEY` and :data:`SECOND_KEY`, pairing them first so that ``df`` joins once."""
    key_pairs = _select_key_as(KEY, keys, on).join(
        _select_key_as(SECOND_KEY, second_keys, on), on, "full"
    )
    keyed_df = lookup_join(df, key_pairs, [on], split_by=fields).select(
        *df.columns, KEY, SECOND_KEY
    )
    return _decode_key(_decode_key(keyed_df, KEY), SECOND_KEY)


def encrypt_with_attached_key(
    keyed_df: DataFrame,
    fields: Sequence[str],
    token_format: TokenFormat = TokenFormat.FERNET,
) -> DataFrame:
    """Encrypt the fields with the attached key, then drop it. Unusable keys yield null fields."""
    tokens = array(*(token_format.seal(col(field), field) for field in fields))
    encrypted_df = compute_once(keyed_df, {_TOKENS: tokens})
    return set_fields(encrypted_df, _array_to_field_columns(_TOKENS, fields)).drop(
        KEY, _TOKENS
    )


def has_usable_key(key_col: str = KEY) -> Column:
    """Return whether the row's attached key is usable."""
    return isnotnull(f"{key_col}.secret")


def keyed_digest(plaintext: Column) -> Column:
    """Return a digest that is deterministic per entity and unguessable without the attached key."""
    return sha256_hex(concat(F.hex(f"{KEY}.secret"), plaintext))


def _decrypt_tokens(
    keyed_df: DataFrame, tokens: dict[str, Column], token_format: TokenFormat
) -> DataFrame:
    """Replace the key column with an array of plaintexts, which is null if no key is stored."""
    plaintexts = array(
        *(token_format.unseal(token, field) for field, token in tokens.items())
    )
    return compute_once(keyed_df, {_PLAINTEXTS: when(isnotnull(KEY), plaintexts)}).drop(
        KEY
    )


def _decrypt_distinct_tokens(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    fields: Sequence[str],
    how: _JoinType,
    token_format: TokenFormat,
) -> DataFrame:
    tokens = array(*fields).alias(_TOKENS)
    token_counts_df = materialise(
        df.groupBy(on, tokens).agg(count("*").alias("_n_rows"))
    )
    keyed_df = attach_keys(token_counts_df.drop("_n_rows"), keys, on, [_TOKENS], how)
    plaintexts_df = _decrypt_tokens(
        keyed_df, _array_to_field_columns(_TOKENS, fields), token_format
    )
    find_hot_tokens = partial(
        hot_keys_by_count, token_counts_df, [on, _TOKENS], "_n_rows"
    )
    decrypted_df = lookup_join(
        df.select("*", tokens),
        plaintexts_df,
        [on, _TOKENS],
        how,
        hot_keys=find_hot_tokens,
        stream_rows=True,
    )
    return decrypted_df.select(*df.columns, _PLAINTEXTS)


def _array_to_field_columns(array_col: str, fields: Sequence[str]) -> dict[str, Column]:
    return {field: get(array_col, position) for position, field in enumerate(fields)}


def _select_key_as(alias: str, keys: DataFrame, on: str) -> DataFrame:
    return keys.select(on, col(KEY_COLUMN).alias(alias))


def _decode_key(df: DataFrame, key_col: str) -> DataFrame:
    """Decode a key column after the join, as a store usually has far more keys than a job needs."""
    material = when(isnotnull(key_col), key_material(col("_secret")))
    return (
        df.withColumn("_secret", decode_key(key_col))
        .withColumn(key_col, material)
        .drop("_secret")
    )


def _raise_entity_error(message: str, on: str) -> Column:
    return raise_error(format_string("%s for %s %s", lit(message), lit(on), on))


def _check_choice(name: str, value: str, *allowed: str) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")
