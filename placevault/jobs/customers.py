"""Encrypt and decrypt customer emails in catalog tables, using one key per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from placevault.jobs.report import JobResult, report
from placevault.operators.encryption import decrypt_fields, encrypt_fields
from placevault.places.schema import CUSTOMER_ID, EMAIL
from placevault.sources.catalog import save_table


def encrypt_emails(
    contacts_df: DataFrame, keys_df: DataFrame, table_name: str
) -> JobResult:
    """Encrypt emails and overwrite the catalog table, dropping contacts without a valid key."""
    n_contacts = contacts_df.count()
    encrypted_df = encrypt_fields(
        contacts_df, keys_df, CUSTOMER_ID, [EMAIL], on_missing_key="drop"
    )
    saved_df = save_table(encrypted_df, table_name)
    n_saved = saved_df.count()
    return report(
        "protect emails",
        saved_df,
        rows_written=n_saved,
        rows_left_out=n_contacts - n_saved,
    )


def decrypt_emails(
    spark: SparkSession, contacts_table: str, keys_table: str
) -> DataFrame:
    """Decrypt emails for contacts that have a key, adding a ``status`` of ok, null or failed."""
    decrypted_df = decrypt_fields(
        spark.table(contacts_table),
        spark.table(keys_table),
        CUSTOMER_ID,
        [EMAIL],
        on_missing_key="drop",
        on_error="null",
        count_unopened_as="_n_failed",
    )
    status = (
        when(col("_n_failed") > 0, "failed").when(isnull(EMAIL), "null").otherwise("ok")
    )
    return decrypted_df.withColumn("status", status).drop("_n_failed")
