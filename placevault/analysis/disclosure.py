"""Measure and limit the disclosure risk to personal data that remains after encryption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    replace,
    to_json,
    trim,
    when,
)

from placevault.functions import fernet
from placevault.functions.digests import fingerprint, secret_salt
from placevault.functions.flags import true_condition_names
from placevault.functions.text import match_form, non_blank
from placevault.operators.anonymity import (
    generalise_positions,
    measure_reidentification_risk,
)
from placevault.operators.encryption import decrypt_fields
from placevault.operators.linking import (
    find_connected_components,
    with_component_aggregates,
)
from placevault.operators.schema import union_all
from placevault.places.feeds import filter_with_place_id
from placevault.places.schema import (
    BRAND,
    CUSTOMER_ID,
    CUSTOMER_TAG,
    EMAIL,
    HOUSE_NUMBER,
    LATITUDE,
    LONGITUDE,
    PLACE,
    PLACE_ID,
    POSTAL_CODE,
    STREET,
)
from placevault.places.views import coarse_position, has_position

# Sentinel for a missing email; it does not identify a customer.
PLACEHOLDER_EMAIL = "none@none.example"
# Default k-anonymity threshold: the minimum number of places in a group.
MIN_GROUP_SIZE = 5

_SALT_COLUMN = "_salt"


def find_leaks(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Count rows that leak an address, per place and ``finding``, without returning the address."""
    with_street_copy = published.withColumn("street", col(STREET))
    decrypted = decrypt_fields(
        with_street_copy, keys, PLACE_ID, ["street"], on_error="null"
    )

    def is_plaintext(field: str) -> Column:
        return non_blank(field) & ~col(field).startswith(fernet.TOKEN_PREFIX)

    def normalize(text: Column | str) -> Column:
        return replace(lower(text), lit("+"), lit(" "))

    def contains_street(column: str) -> Column:
        return non_blank("street") & contains(
            normalize(column), normalize(trim("street"))
        )

    checks = {
        "street_in_clear": is_plaintext(STREET),
        "house_in_clear": is_plaintext(HOUSE_NUMBER),
        "street_in_name": contains_street("commercialname"),
        "street_in_url": contains_street("routeurl"),
    }
    findings = decrypted.select(
        *PLACE, explode(true_condition_names(checks)).alias("finding")
    )
    return findings.groupBy(*PLACE, "finding").agg(count("*").alias("n_rows"))


def count_identifiable_places(
    published: DataFrame, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count places that are unique or in a group smaller than ``k``, per quasi-identifier."""
    has_postal_code = non_blank(POSTAL_CODE)
    quasi_identifiers = {
        "postalcode": when(has_postal_code, col(POSTAL_CODE)),
        "brand_postalcode": when(has_postal_code, to_json(array(BRAND, POSTAL_CODE))),
        "position": when(has_position(), _normalized_position().cast("string")),
        "cell": when(has_position(), array(*coarse_position().values()).cast("string")),
    }
    risk = measure_reidentification_risk(published, PLACE_ID, quasi_identifiers, k)
    return risk.withColumnsRenamed(
        {"n_entities": "n_places", "n_exposed": f"n_under_{k}"}
    )


def find_k_anonymous_cells(records: DataFrame, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Find each position's finest grid cell with at least ``k`` places, down to about 25 metres."""
    points = (
        filter_with_place_id(records)
        .filter(has_position())
        .select(PLACE_ID, LATITUDE, LONGITUDE)
    )
    return generalise_positions(points, PLACE_ID, crowd=k, finest_level=12)


def assign_site_ids(records: DataFrame) -> DataFrame:
    """Link places by address or exact position; ``site_id`` is the component's smallest id."""
    places = filter_with_place_id(records)
    address = array(*map(match_form, (POSTAL_CODE, STREET, HOUSE_NUMBER)))
    match_keys = [
        when(
            forall(address, isnotnull),
            fingerprint(_SALT_COLUMN, address.alias("address")),
        ),
        when(has_position(), fingerprint(_normalized_position().alias("position"))),
    ]
    components = find_connected_components(
        _with_salt(places), PLACE_ID, match_keys, "site_id"
    )
    return with_component_aggregates(
        places.select(*PLACE).distinct(),
        components,
        count_distinct(PLACE_ID).alias("n_places"),
        count_distinct(BRAND).cast("int").alias("n_brands"),
    )


def assign_person_ids(
    plaintext: DataFrame, encrypted: DataFrame, keys: DataFrame
) -> DataFrame:
    """Link customers by email or tag; ``person_id`` is the component's smallest id."""
    decrypted = decrypt_fields(encrypted, keys, CUSTOMER_ID, [EMAIL], on_error="null")
    email = match_form(EMAIL)
    match_keys = [
        when(email != PLACEHOLDER_EMAIL, fingerprint(_SALT_COLUMN, email.alias(EMAIL))),
        when(non_blank(CUSTOMER_TAG), fingerprint(CUSTOMER_TAG)),
    ]
    components = find_connected_components(
        _with_salt(union_all([plaintext, decrypted])),
        CUSTOMER_ID,
        match_keys,
        "person_id",
    )

    customer_ids = (
        union_all([plaintext, encrypted]).select(CUSTOMER_ID).dropna().distinct()
    )
    accounts = customer_ids.join(
        keys.select(CUSTOMER_ID, lit(True).alias("has_key")), CUSTOMER_ID, "left"
    )
    aggregates = count("*").alias("n_ids"), count("has_key").alias("n_keys")
    return with_component_aggregates(accounts, components, *aggregates)


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a single-use secret salt so hashes written to scratch space cannot be brute-forced."""
    return df.withColumn(_SALT_COLUMN, secret_salt(df.sparkSession))


def _normalized_position() -> Column:
    """Return ``[latitude, longitude]``. Adding zero turns -0.0 into 0.0 so both serialise alike."""
    return array(col(LATITUDE) + 0.0, col(LONGITUDE) + 0.0)
