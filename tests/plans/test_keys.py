"""Tests for key and token management queries against plain-Python reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256

from placevault.plans import keys
from tests.support import ciphers
from tests.support.rows import assert_rows_equal, pick, collect_dicts


def test_key_store_refresh(spark, tables):
    feed_place_ids = {row["placeid"] for row in tables.feed_rows} - {None}
    existing_rows = [
        (
            place_id,
            "kept",
            place_id in feed_place_ids,
            len(key),
            sha256(key.encode()).hexdigest(),
        )
        for place_id, key in tables.place_keys.items()
    ]
    new_rows = [
        (place_id, "new", True, 44, None)
        for place_id in feed_place_ids - tables.place_keys.keys()
    ]

    result = keys.key_store_refresh(spark, tables.folder)
    assert_rows_equal(result.drop("new_key_sha256"), existing_rows + new_rows)
    origin_by_fingerprint = {
        row["new_key_sha256"]: row["origin"] for row in collect_dicts(result)
    }
    assert origin_by_fingerprint.pop(None) == "kept"
    assert list(origin_by_fingerprint.values()) == ["new"] * len(new_rows)


def test_token_integrity_audit(spark, tables):
    status_counts = defaultdict(Counter)
    for row in tables.published:
        for field in ("streetname", "housenumber"):
            status = ciphers.get_token_status(
                row[field], tables.place_keys.get(row["placeid"])
            )
            status_counts[row["placeid"], field][status] += 1
    expected = [
        group_key + pick(counts, "null malformed no_key bad_signature ok")
        for group_key, counts in status_counts.items()
    ]
    assert_rows_equal(keys.token_integrity_audit(spark, tables.folder), expected)


def test_key_rotation(spark, tables):
    output_cols = (
        "placeid brand handoverservices clear_street clear_house n_opened n_unopened"
    )
    result = keys.key_rotation(spark, tables.folder)
    assert_rows_equal(
        result.drop("street_token"),
        [pick(row, output_cols) for row in tables.published],
    )
    for row in collect_dicts(result):
        status = ciphers.get_token_status(
            row["street_token"], tables.place_keys.get(row["placeid"])
        )
        assert status in (
            ["null"] if row["streetname"] is None else ["no_key", "bad_signature"]
        )


def test_key_erasure(spark, tables):
    feed_place_ids = {row["placeid"] for row in tables.feed_rows}
    n_rows, n_decrypted = Counter(), Counter()
    for row in tables.published:
        n_rows[row["placeid"]] += 1
        n_decrypted[row["placeid"]] += row["n_opened"]

    def get_outcome(place_id: int) -> str:
        if place_id not in tables.place_keys:
            return "no_key"
        return "kept" if place_id in feed_place_ids else "erased"

    expected = [
        (
            place_id,
            get_outcome(place_id),
            n_rows[place_id],
            n_decrypted[place_id],
            n_decrypted[place_id] * (place_id in feed_place_ids),
        )
        for place_id in {*n_rows, *tables.place_keys}
    ]
    assert_rows_equal(keys.key_erasure(spark, tables.folder), expected)


def test_token_format_migration(spark, tables):
    expected = []
    for row in tables["sealed_contacts"]:
        key = tables.customer_keys.get(row["id"])
        email = ciphers.unseal(row["email"], key)
        null_checks = {
            "null": row["email"],
            "no_key": ciphers.key_bytes(key),
            "failed": email,
        }
        status = next(
            (name for name, value in null_checks.items() if value is None), "migrated"
        )
        expected.append((row["id"], row["customer_pseudo_id"], status, email))

    decrypted_rows, tokens = [], []
    for row in collect_dicts(keys.token_format_migration(spark, tables.folder)):
        token = row["new_token"]
        email = token and ciphers.decrypt_gcm(
            token, tables.customer_keys[row["id"]], "email"
        )
        assert row["new_token_length"] == (token and len(token))
        decrypted_rows.append((*pick(row, "id customer_pseudo_id status"), email))
        tokens += [token] if token else []
    assert_rows_equal(decrypted_rows, expected)
    assert len(set(tokens)) == len(tokens)


def test_published_token_repair(spark, tables):
    plaintext_cols = {"streetname": "clear_street", "housenumber": "clear_house"}
    plaintexts_by_group = defaultdict(set)
    for row in tables.published:
        for field, plaintext_col in plaintext_cols.items():
            plaintexts_by_group[field, pick(row, "brand placeid postalcode")].add(
                row[plaintext_col]
            )

    def get_expected_repair(row: dict, field: str) -> tuple[str, str | None]:
        candidates = plaintexts_by_group[
            field, pick(row, "brand placeid postalcode")
        ] - {None}
        if row[field] is None or row[plaintext_cols[field]] is not None:
            return "null" if row[field] is None else "intact", row[
                plaintext_cols[field]
            ]
        if (
            ciphers.key_bytes(tables.place_keys.get(row["placeid"]))
            and row[field][:6] != "gAAAAA"
        ):
            return "sealed", row[field]
        return ("restored", *candidates) if len(candidates) == 1 else ("lost", None)

    expected = []
    for row in tables.published:
        statuses, plaintexts = zip(
            *(get_expected_repair(row, field) for field in plaintext_cols)
        )
        expected.append(
            pick(row, "placeid brand postalcode handoverservices")
            + statuses
            + plaintexts
        )
    rows = keys.published_token_repair(spark, tables.folder).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)

    intact_tokens = [
        row["streetname"] for row in tables.published if row["clear_street"] is not None
    ]
    assert_rows_equal(
        [row.street_token for row in rows if row.street_status == "intact"],
        intact_tokens,
    )
    new_tokens = [
        row.street_token for row in rows if row.street_status in ("sealed", "restored")
    ]
    assert len(set(new_tokens)) == len(new_tokens)
