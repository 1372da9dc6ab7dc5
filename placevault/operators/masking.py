"""Irreversible pseudonymisation and masking of fields, addressed by dotted path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, isnotnull, when

from placevault.functions.digests import secret_salt, sha256_hex
from placevault.operators.nested import leaf_name, set_fields


def pseudonymise(
    df: DataFrame,
    fields: Sequence[str],
    *,
    salt: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Add a ``pseudo_<field>`` sibling for each field, or overwrite the field if ``replace`` is set.

    A pseudonym is the hex SHA-256 of the salt followed by the value. Without a secret salt, short
    values such as house numbers are easy to brute-force.
    """
    salt_prefix = [] if salt is None else [secret_salt(df.sparkSession, salt)]

    def get_output_path(field: str) -> str:
        name = leaf_name(field)
        return field if replace else f"{field.removesuffix(name)}pseudo_{name}"

    def hash_field(field: str) -> Column:
        return sha256_hex(concat(*salt_prefix, field))

    return set_fields(
        df, {get_output_path(field): hash_field(field) for field in fields}
    )


def mask_fields(df: DataFrame, fields: Sequence[str], mask: str = "***") -> DataFrame:
    """Replace every non-null value in ``fields`` with ``mask``."""
    return set_fields(df, {field: when(isnotnull(field), mask) for field in fields})
