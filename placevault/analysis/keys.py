"""Audits of per-place encryption keys and their tokens. Results never contain key material."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from placevault.functions import fernet
from placevault.functions.digests import sha256_hex
from placevault.functions.flags import count_true
from placevault.functions.keys import KEY_COLUMN, is_usable_key
from placevault.operators.encryption import (
    KEY,
    SECOND_KEY,
    attach_keys,
    attach_two_keys,
    has_usable_key,
)
from placevault.operators.nested import compute_once, leaf_name, set_fields
from placevault.operators.schema import union_all
from placevault.places.feeds import filter_with_place_id
from placevault.places.schema import BRAND, PLACE, PLACE_ID, PROTECTED_FIELDS

_TOKEN_COLUMNS = [leaf_name(field) for field in PROTECTED_FIELDS]


def key_fingerprints(keys: DataFrame) -> DataFrame:
    """Return each key's ``key_length`` and ``key_sha256``, for comparing copies of a key store."""
    return keys.select(
        PLACE_ID,
        length(KEY_COLUMN).alias("key_length"),
        sha256_hex(KEY_COLUMN).alias("key_sha256"),
    )


def count_key_states(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Count rows and places per brand and ``key_state`` (usable, unusable or missing)."""
    state = when(is_usable_key(KEY_COLUMN), "usable").otherwise("unusable")
    return (
        published.groupBy(*PLACE)
        .count()
        .join(keys.select(PLACE_ID, state.alias("key_state")), PLACE_ID, "left")
        .fillna({"key_state": "missing"})
        .groupBy(BRAND, "key_state")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_places"))
    )


def count_token_states(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Count values in each token state per place and protected ``field``, without decrypting."""
    field_states = (
        struct(
            lit(name).alias("field"),
            fernet.token_state(col(name), col(KEY)).alias("state"),
        )
        for name in _TOKEN_COLUMNS
    )
    return (
        attach_keys(
            published.select(PLACE_ID, *PROTECTED_FIELDS),
            keys,
            PLACE_ID,
            _TOKEN_COLUMNS,
        )
        .select(PLACE_ID, inline(array(*field_states)))
        .groupBy(PLACE_ID, "field")
        .agg(
            *(
                count_if(col("state") == state).alias(f"n_{state}")
                for state in fernet.TOKEN_STATES
            )
        )
    )


def audit_refresh(
    keys_before: DataFrame, keys_after: DataFrame, records: DataFrame
) -> DataFrame:
    """Report each key's ``origin`` (kept or new), use in feeds and fingerprint after a refresh."""
    dfs = [
        key_fingerprints(keys_after),
        _flag_places(keys_before, "kept"),
        _flag_places(records, "in_feeds"),
    ]
    was_kept = count("kept") > 0
    digest = F.max("key_sha256")
    return _union_and_group_by_place(dfs).agg(
        when(was_kept, "kept").otherwise("new").alias("origin"),
        (count("in_feeds") > 0).alias("in_feeds"),
        F.max("key_length").alias("key_length"),
        when(was_kept, digest).alias("kept_key_sha256"),
        when(~was_kept, digest).alias("new_key_sha256"),
    )


def audit_erasure(
    published: DataFrame, keys_before: DataFrame, keys_after: DataFrame
) -> DataFrame:
    """Report each place's erasure ``outcome`` and its decryptable value counts before and after."""

    def count_decryptable(key_col: str) -> Column:
        return count_true(
            fernet.token_state(col(name), col(key_col)) == "ok"
            for name in _TOKEN_COLUMNS
        )

    tokens = published.select(PLACE_ID, *PROTECTED_FIELDS)
    with_keys = attach_two_keys(
        tokens, keys_before, keys_after, PLACE_ID, _TOKEN_COLUMNS
    )
    is_key_unchanged = col(KEY).eqNullSafe(col(SECOND_KEY))
    count_cols = {
        "n_rows": lit(1),
        "n_open_before": col("n_open"),
        "n_open_after": when(is_key_unchanged, col("n_open")).otherwise(
            count_decryptable(SECOND_KEY)
        ),
    }
    with_counts = compute_once(
        with_keys, {"n_open": count_decryptable(KEY)}
    ).withColumns(count_cols)
    dfs = [
        with_counts.select(PLACE_ID, *count_cols),
        _flag_places(keys_before, "had"),
        _flag_places(keys_after, "has"),
    ]
    outcome = (
        when(bool_or("has"), "kept").when(bool_or("had"), "erased").otherwise("no_key")
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    return _union_and_group_by_place(dfs).agg(outcome.alias("outcome"), *totals)


def decrypt_with_key_origin(
    published: DataFrame, keys_before: DataFrame, keys_after: DataFrame
) -> DataFrame:
    """Decrypt with the post-publish keys and add ``key_origin`` (new, kept or unusable)."""
    with_keys = attach_two_keys(
        published, keys_after, keys_before, PLACE_ID, PROTECTED_FIELDS
    )
    origin = when(isnull(SECOND_KEY), "new").when(has_usable_key(SECOND_KEY), "kept")
    plaintext_cols = {
        field: fernet.unseal(col(field), col(KEY)) for field in PROTECTED_FIELDS
    }
    decrypted = set_fields(
        with_keys, {**plaintext_cols, "key_origin": origin.otherwise("unusable")}
    )
    return decrypted.drop(KEY, SECOND_KEY)


def _flag_places(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select(PLACE_ID, lit(True).alias(flag_col))


def _union_and_group_by_place(dfs: list[DataFrame]) -> GroupedData:
    """Union the DataFrames and group by place id, which needs one shuffle for any number of them."""
    return filter_with_place_id(union_all(dfs)).groupBy(PLACE_ID)
