"""Tests for encryption and decryption queries against plain-Python reference implementations."""

from collections import defaultdict
from hashlib import sha256

from placevault.plans import protection, quality
from tests.support import ciphers
from tests.support.rows import assert_rows_equal, frozen, pick, collect_dicts


def length(text: str | None) -> int | None:
    return None if text is None else len(text)


def assert_unique_tokens(tokens) -> None:
    non_null_tokens = [token for token in tokens if token is not None]
    assert len(set(non_null_tokens)) == len(non_null_tokens)


def test_encrypt_addresses(spark, tables):
    keys = tables.place_keys
    result = collect_dicts(protection.encrypt_addresses(spark, tables.folder))
    decrypted_rows = [
        pick(row, "brand placeid postalcode cityname")
        + (ciphers.unseal(row["street_token"], keys[row["placeid"]]),)
        + (ciphers.unseal(row["house_token"], keys[row["placeid"]]),)
        for row in result
    ]
    expected = [
        pick(row, "brand placeid postalcode cityname streetname housenumber")
        for row in tables.feed_rows
        if ciphers.key_bytes(keys.get(row["placeid"]))
    ]
    assert_rows_equal(decrypted_rows, expected)
    assert_unique_tokens(
        token for row in result for token in pick(row, "street_token house_token")
    )
    for row in result:
        assert row["street_token_length"] == length(row["street_token"])
        assert row["house_token_length"] == length(row["house_token"])


def test_authorised_read(spark, tables):
    passthrough_cols = "postalcode cityname handoverservices sellingpartners placesearchopeninghours_date"
    expected = [
        pick(
            row, f"placeid brand clear_street clear_house n_unopened {passthrough_cols}"
        )
        for row in tables.published
        if row["placeid"] in tables.place_keys
    ]
    assert_rows_equal(protection.authorised_read(spark, tables.folder), expected)


def test_brand_scoped_read(spark, tables):
    def get_visible_fields(row: dict) -> tuple:
        if row["brand"] in ("AVREL", "DORSK"):
            return True, row["clear_street"], row["clear_house"]
        return False, None, None

    expected = [
        pick(row, "placeid brand")
        + get_visible_fields(row)
        + pick(row, "postalcode handoverservices")
        for row in tables.published
    ]
    assert_rows_equal(protection.brand_scoped_read(spark, tables.folder), expected)


def test_salted_address_pseudonyms(spark, tables):
    def pseudonymise(text: str | None) -> str | None:
        return None if text is None else sha256(f"release-7{text}".encode()).hexdigest()

    expected = [
        pick(row, "placeid brand postalcode")
        + (pseudonymise(row["clear_street"]), pseudonymise(row["clear_house"]))
        for row in tables.published
    ]
    assert_rows_equal(
        protection.salted_address_pseudonyms(spark, tables.folder), expected
    )


def test_sealed_dedup(spark, tables):
    output_cols = (
        "placeid brand handoverservices sellingpartners"
        " temporaryclosures_from placesearchopeninghours_date"
    )
    groups = defaultdict(list)
    for row in tables.published:
        undecryptable_tokens = {
            "streetname": row["streetname"] if row["clear_street"] is None else None,
            "housenumber": row["housenumber"] if row["clear_house"] is None else None,
        }
        address = row["address"] and row["address"] | undecryptable_tokens
        groups[frozen(row | undecryptable_tokens | {"address": address})].append(row)

    def try_decrypt(place_id: int, token: str | None) -> str | None:
        plaintext = ciphers.unseal(token, tables.place_keys.get(place_id))
        return token if plaintext is None else plaintext

    result = collect_dicts(protection.sealed_dedup(spark, tables.folder))
    assert_rows_equal(
        [
            (
                *pick(row, output_cols),
                row["n_copies"],
                try_decrypt(*pick(row, "placeid street_token")),
            )
            for row in result
        ],
        [
            (
                *pick(rows[0], output_cols),
                len(rows),
                try_decrypt(*pick(rows[0], "placeid streetname")),
            )
            for rows in groups.values()
        ],
    )
    published_rows = {
        pick(row, f"{output_cols} streetname") for row in tables.published
    }
    assert {
        pick(row, f"{output_cols} street_token") for row in result
    } <= published_rows


def test_customer_email_protect(spark, tables):
    keys = tables.customer_keys
    result = collect_dicts(protection.customer_email_protect(spark, tables.folder))
    decrypted_rows = [
        (
            row["id"],
            row["customer_pseudo_id"],
            ciphers.unseal(row["email_token"], keys[row["id"]]),
        )
        for row in result
    ]
    expected = [
        pick(row, "id customer_pseudo_id email")
        for row in tables["customer_contacts"]
        if ciphers.key_bytes(keys.get(row["id"]))
    ]
    assert_rows_equal(decrypted_rows, expected)
    assert_unique_tokens(row["email_token"] for row in result)
    assert all(row["token_length"] == length(row["email_token"]) for row in result)


def test_customer_email_reveal(spark, tables):
    expected = []
    for row in tables["sealed_contacts"]:
        if row["id"] in tables.customer_keys:
            email = ciphers.unseal(row["email"], tables.customer_keys[row["id"]])
            status = (
                "null" if row["email"] is None else "failed" if email is None else "ok"
            )
            expected.append((row["id"], email, row["customer_pseudo_id"], status))
    assert_rows_equal(protection.customer_email_reveal(spark, tables.folder), expected)


def test_published_feed_reconcile(spark, tables):
    feed_addresses = defaultdict(set)
    published_addresses = {}
    for row in tables.feed_rows:
        if row["placeid"] is not None:
            feed_addresses[pick(row, "brand placeid")].add(
                pick(row, "postalcode streetname housenumber")
            )
    for row in tables.published:
        decrypted_addresses = published_addresses.setdefault(
            pick(row, "brand placeid"), set()
        )
        if not row["n_unopened"]:
            decrypted_addresses.add(pick(row, "postalcode clear_street clear_house"))

    def get_status(place: tuple) -> str:
        if place not in published_addresses:
            return "unpublished"
        if place not in feed_addresses:
            return "retired"
        if not published_addresses[place]:
            return "unreadable"
        return (
            "same" if feed_addresses[place] == published_addresses[place] else "changed"
        )

    expected = [
        (
            *place,
            get_status(place),
            len(feed_addresses.get(place, ())),
            len(published_addresses.get(place, ())),
        )
        for place in {*feed_addresses, *published_addresses}
    ]
    assert_rows_equal(quality.published_feed_reconcile(spark, tables.folder), expected)
