"""Jobs for encryption with existing keys, key rotation, key erasure and token format migration.

Plaintext only ever exists within a projection and is never shuffled, cached or written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from placevault.functions import fernet
from placevault.functions.flags import count_true
from placevault.functions.keys import KEY_COLUMN, is_usable_key
from placevault.jobs.report import JobResult, report
from placevault.operators.encryption import (
    KEY,
    SECOND_KEY,
    TokenFormat,
    attach_keys,
    attach_two_keys,
    encrypt_fields,
    has_usable_key,
)
from placevault.operators.nested import compute_once, set_fields
from placevault.places.schema import BRAND, PLACE_ID, PROTECTED_FIELDS
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.sources.key_store import KeyStore
from placevault.sources.quarantine import ValidatedTable, write_with_quarantine

_QUARANTINE_FLAG = "_set_aside"


def encrypt_with_existing_keys(records_df: DataFrame, keys_df: DataFrame) -> JobResult:
    """Encrypt records whose place has a valid key, and report the number of rows dropped."""
    encrypted_df = encrypt_fields(
        records_df, keys_df, PLACE_ID, PROTECTED_FIELDS, on_missing_key="drop"
    )
    place_counts_df = records_df.groupBy(PLACE_ID).count()
    missing_key_df = place_counts_df.join(
        keys_df.filter(is_usable_key(KEY_COLUMN)), PLACE_ID, "left_anti"
    )
    n_dropped = missing_key_df.agg(F.sum("count")).first()[0] or 0
    return report("encrypt addresses", encrypted_df, rows_left_out=n_dropped)


def rotate_keys(
    published_df: DataFrame,
    old_store: KeyStore,
    new_store: KeyStore,
    output: str,
    fields: Sequence[str] = PROTECTED_FIELDS,
) -> ValidatedTable:
    """Re-encrypt a published table with a new key for each of its places.

    ``new_store`` receives the new keys plus the unchanged keys of all other places. The old store
    and table are not modified, so they remain usable until readers cut over. An interrupted run is
    safe to retry because it reuses any keys already in ``new_store``.

    The accepted output contains every row, with ``n_rotated`` and ``n_lost`` counts and nulls for
    values that failed to decrypt. Rows with such values are also written to quarantine, where the
    original stored value is preserved.
    """
    filesystem.require_disjoint_paths(
        published_df.sparkSession, old_store.path, new_store.path, output
    )
    id_column = old_store.id_column
    old_keys_df = old_store.read()
    new_store.adopt(
        old_keys_df.join(
            published_df.select(id_column).distinct(), id_column, "left_anti"
        )
    )
    new_store.ensure(published_df)

    keyed_df = attach_two_keys(
        published_df, old_keys_df, new_store.read(), id_column, fields
    )
    rotated_df = _reencrypt_rows(keyed_df, fields)
    output_columns = [*published_df.columns, "n_rotated", "n_lost"]
    return write_with_quarantine(
        rotated_df, col(_QUARANTINE_FLAG), output, BRAND, columns=output_columns
    )


def erase_keys(
    store: KeyStore, retained_df: DataFrame, erasure_log: str, max_fraction: float = 1.0
) -> JobResult:
    """Delete the key of every entity not in ``retained_df``, crypto-shredding its encrypted values.

    The ids are appended to ``erasure_log`` before deletion so that every erasure is recorded. The
    result's table is the erasure log.

    Raises:
        ValueError: more than ``max_fraction`` of the keys would be deleted, e.g. because a feed is
            missing.
    """
    spark, id_column = store.spark, store.id_column
    filesystem.require_disjoint_paths(spark, store.path, erasure_log)
    stored_ids_df = store.read().select(
        id_column, current_timestamp().alias("erased_at")
    )
    with ScratchDir(spark) as scratch:
        erased_df = scratch.materialise(
            stored_ids_df.join(
                retained_df.select(id_column).distinct(), id_column, "left_anti"
            )
        )
        n_erased = erased_df.count()
        if max_fraction < 1 and n_erased > max_fraction * stored_ids_df.count():
            raise ValueError(
                f"refusing to erase {n_erased} keys, over {max_fraction:.0%} of all"
            )
        erased_df.write.parquet(erasure_log, mode="append")
        if n_erased:
            store.remove(erased_df)
    log_df = spark.read.schema(erased_df.schema).parquet(erasure_log)
    return report("erase keys", log_df, keys_erased=n_erased)


def migrate_to_gcm(
    df: DataFrame, keys_df: DataFrame, id_column: str, field: str, output: str
) -> ValidatedTable:
    """Re-encrypt a field's Fernet tokens as GCM tokens using the same keys.

    Accepted rows have a ``status`` of ``migrated`` or ``null``. Rows with status ``no_key`` or
    ``failed`` are quarantined with their original stored value.
    """
    gcm_token = TokenFormat.GCM.seal(
        TokenFormat.FERNET.unseal(col(field), field), field
    )
    converted_df = compute_once(
        attach_keys(df, keys_df, id_column, [field]), {"_token": gcm_token}
    )
    status = (
        when(isnull(field), "null")
        .when(~has_usable_key(), "no_key")
        .when(isnull("_token"), "failed")
        .otherwise("migrated")
    )
    result_df = set_fields(
        converted_df, {field: coalesce("_token", field), "status": status}
    )
    is_quarantined = col("status").isin("no_key", "failed")
    return write_with_quarantine(
        result_df, is_quarantined, output, columns=[*df.columns, "status"]
    )


def _reencrypt_rows(keyed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Re-encrypt rows with the second key, adding a quarantine copy that keeps any failed values."""
    token_cols = {field: f"_token_{index}" for index, field in enumerate(fields)}
    plaintexts = {field: fernet.unseal(col(field), col(KEY)) for field in fields}
    new_tokens = {
        token_cols[field]: fernet.seal(plaintexts[field], col(SECOND_KEY))
        for field in fields
    }
    reencrypted_df = compute_once(keyed_df, new_tokens)

    n_lost = count_true(
        isnotnull(field) & isnull(token_cols[field]) for field in fields
    )
    counts = {
        "n_rotated": count_true(map(isnotnull, token_cols.values())),
        "n_lost": n_lost,
    }
    quarantine_flags = when(n_lost > 0, lit([False, True])).otherwise(lit([False]))
    values = {
        f: coalesce(token_cols[f], when(col(_QUARANTINE_FLAG), col(f))) for f in fields
    }
    return set_fields(
        reencrypted_df.withColumn(_QUARANTINE_FLAG, explode(quarantine_flags)),
        values | counts,
    )
