"""Tests for pseudonymisation and masking. The addresses and the salt are fake test values."""

import pytest

from placevault.operators.masking import mask_fields, pseudonymise
from tests.support.ciphers import sha256_hex
from tests.support.execution import get_query_plan
from tests.support.rows import assert_rows_equal, table


@pytest.fixture
def homes(spark):
    rows = [(("Laan", "Gent"),), (("", None),), ((None, "Gent"),), (None,)]
    return table(spark, "home struct<street: string, city: string>", rows)


def test_pseudonymise_adds_hashed_sibling_field(homes):
    result_df = pseudonymise(homes, ["home.street"])
    assert result_df.select("home.*").columns == ["street", "city", "pseudo_street"]
    hashed_rows = [("Laan", "Gent", sha256_hex("Laan")), ("", None, sha256_hex(""))]
    expected = [*hashed_rows, (None, "Gent", None), None]
    assert_rows_equal(result_df, zip(expected))


def test_salted_pseudonym_replaces_field_without_leaking_salt_in_plan(homes):
    result_df = pseudonymise(homes, ["home.street"], salt="pepper", replace=True)
    expected = [
        (sha256_hex("pepperLaan"), "Gent"),
        (sha256_hex("pepper"), None),
        (None, "Gent"),
        None,
    ]
    assert_rows_equal(result_df, zip(expected))
    assert "pepper" not in get_query_plan(result_df, "extended")


def test_mask_fields_masks_values_and_preserves_nulls(homes):
    expected = [("***", "Gent"), ("***", None), (None, "Gent"), None]
    assert_rows_equal(mask_fields(homes, ["home.street"]), zip(expected))
