"""Jobs that read a published table to decrypt it, export a pseudonymised copy or report its size."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placevault.analysis.published import compute_table_sizes
from placevault.operators.encryption import decrypt_fields
from placevault.operators.masking import pseudonymise
from placevault.places.schema import BRAND, PLACE_ID, PROTECTED_FIELDS
from placevault.runtime import filesystem
from placevault.sources import files
from placevault.sources.switchover import EncryptedTable

log = logging.getLogger(__name__)


def read_in_clear(
    spark: SparkSession, table: str, keys: str, *, tokens_repeat: bool = False
) -> DataFrame:
    """Return the published rows for places that have a key, with their addresses decrypted.

    Values that fail to decrypt become null and are counted in ``n_unopened``. Plaintext is never
    persisted. Set ``tokens_repeat`` for a long-format table written by this library, where rows
    from the same record share tokens.
    """
    table_path, key_store = EncryptedTable(spark, table, keys, BRAND).current()
    return decrypt_fields(
        files.read_partitioned(spark, table_path, BRAND),
        key_store.read(),
        PLACE_ID,
        PROTECTED_FIELDS,
        on_missing_key="drop",
        on_error="null",
        count_unopened_as="n_unopened",
        tokens_repeat=tokens_repeat,
    )


def copy_with_pseudonyms(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Copy a table of plaintext addresses, adding an unsalted pseudonym for each protected field."""
    filesystem.require_disjoint_paths(spark, table, output)
    pseudonymised_df = pseudonymise(
        files.read_partitioned(spark, table, BRAND), PROTECTED_FIELDS
    )
    return files.write_partitioned(pseudonymised_df, output, BRAND)


def export_pseudonymized(
    published_df: DataFrame, keys: DataFrame, salt: str, output: str
) -> DataFrame:
    """Export a published table with its tokens replaced by salted pseudonyms.

    Pseudonyms are deterministic, so addresses can be grouped and joined without an encryption key.
    Values that fail to decrypt become null.
    """
    decrypted_df = decrypt_fields(
        published_df, keys, PLACE_ID, PROTECTED_FIELDS, on_error="null"
    )
    pseudonymised_df = pseudonymise(
        decrypted_df, PROTECTED_FIELDS, salt=salt, replace=True
    )
    return files.write_partitioned(pseudonymised_df, output, BRAND)


def describe_long_table(spark: SparkSession, table: str) -> DataFrame:
    """Log a published long table's schema and return its size per brand and in total (null brand)."""
    published_df = files.read_partitioned(spark, table, BRAND)
    log.info("schema of %s:\n%s", table, published_df.schema.treeString())
    return compute_table_sizes(published_df)
