"""Repair a published table so that every stored address value can be decrypted.

Decrypted values exist only inside a projection. Comparisons store and shuffle a digest keyed with
the place's key instead, and a corrupt value is restored from another row's token.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct, when

from placevault.functions import fernet
from placevault.jobs.report import JobResult, report
from placevault.operators.encryption import (
    KEY,
    attach_keys,
    has_usable_key,
    keyed_digest,
)
from placevault.operators.joins import lookup_join
from placevault.operators.nested import compute_once, set_fields
from placevault.places.schema import (
    BRAND,
    HOUSE_NUMBER,
    PLACE_ID,
    POSTAL_CODE,
    PROTECTED_FIELDS,
    STREET,
)
from placevault.runtime import filesystem
from placevault.runtime.scratch import ScratchDir
from placevault.sources import files
from placevault.sources.key_store import KeyStore

_ADDRESS_FIELDS = {"street": STREET, "house": HOUSE_NUMBER}
_STATUS_COLUMNS = [f"{part}_status" for part in _ADDRESS_FIELDS]
_SITE_COLUMN = "_site"


def repair_tokens(
    spark: SparkSession, table: str, keys: str, output: str, quarantine: str
) -> JobResult:
    """Write a copy of a published table in which every street and house number decrypts or is null.

    ``street_status`` and ``house_status`` record the outcome for each value: ``null`` or ``intact``
    if it is unchanged; ``sealed`` if it was plaintext and is now encrypted; ``restored`` if it was
    corrupt and all intact values for the same brand, place and postal code agree; otherwise
    ``lost``. Rows with a lost value are also written to ``quarantine`` in their original form. The
    key store is not modified.
    """
    filesystem.require_disjoint_paths(spark, table, keys, output, quarantine)
    stored = files.read_partitioned(spark, table, BRAND).drop(*_STATUS_COLUMNS)
    place_keys = KeyStore(spark, keys).read()
    with ScratchDir(spark) as scratch:
        checked = scratch.materialise(_check_tokens(stored, place_keys))
        needs_repair = _has_any_status("sealed", "damaged")
        repairs = scratch.materialise(
            _repair_rows(checked.filter(needs_repair), checked, place_keys)
        )

        lost = repairs.filter(_has_any_status("lost")).select(*stored.columns)
        quarantined = files.write_partitioned(lost, quarantine, BRAND)
        changed = set_fields(
            repairs, {field: col(f"_{part}") for part, field in _ADDRESS_FIELDS.items()}
        )
        columns = [*stored.columns, *_STATUS_COLUMNS]
        rows = (
            checked.filter(~needs_repair)
            .select(*columns)
            .union(changed.select(*columns))
        )
        repaired = files.write_partitioned(rows, output, BRAND)
        counts = {
            "rows_changed": repairs.count(),
            "rows_quarantined": quarantined.count(),
        }
    return report("repair tokens", repaired, **counts)


def _check_tokens(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each value's initial status and, if it decrypts, the keyed digest of its plaintext."""
    digests = {
        f"_{part}_digest": keyed_digest(fernet.unseal(col(field), col(KEY)))
        for part, field in _ADDRESS_FIELDS.items()
    }
    statuses = {
        f"{part}_status": when(isnull(field), "null")
        .when(isnotnull(f"_{part}_digest"), "intact")
        .when(~has_usable_key() | col(field).startswith(fernet.TOKEN_PREFIX), "damaged")
        .otherwise("sealed")
        for part, field in _ADDRESS_FIELDS.items()
    }
    keyed = attach_keys(stored, keys, PLACE_ID, PROTECTED_FIELDS)
    return compute_once(keyed, digests).withColumns(statuses).drop(KEY)


def _repair_rows(invalid: DataFrame, checked: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the invalid rows with their final statuses and the repaired values in new columns."""

    def get_consensus_token(part: str) -> Column:
        digest = f"_{part}_digest"
        token = when(
            F.min(digest) == F.max(digest), min_by(_ADDRESS_FIELDS[part], digest)
        )
        return token.alias(f"_{part}_donor")

    # Struct comparison is null-safe, so rows without a postal code still match on this join key.
    site_key = struct(PLACE_ID, BRAND, POSTAL_CODE).alias(_SITE_COLUMN)
    donors = checked.groupBy(site_key).agg(*map(get_consensus_token, _ADDRESS_FIELDS))
    joined = lookup_join(
        invalid.select("*", site_key), donors, [_SITE_COLUMN], split_by=PROTECTED_FIELDS
    )

    updates = {}
    for part, field in _ADDRESS_FIELDS.items():
        status = col(f"{part}_status")
        donor = col(f"_{part}_donor")
        plaintext = when(status == "sealed", col(field)).otherwise(
            fernet.unseal(donor, col(KEY))
        )
        is_valid = status.isin("null", "intact")
        repair_status = when(donor.isNull(), "lost").otherwise("restored")
        token = fernet.seal(plaintext, col(KEY))
        updates[f"_{part}"] = when(is_valid, col(field)).otherwise(token)
        updates[f"{part}_status"] = when(status == "damaged", repair_status).otherwise(
            status
        )
    return (
        attach_keys(joined, keys, PLACE_ID, PROTECTED_FIELDS)
        .withColumns(updates)
        .drop(KEY)
    )


def _has_any_status(*statuses: str) -> Column:
    return reduce(or_, (col(column).isin(*statuses) for column in _STATUS_COLUMNS))
