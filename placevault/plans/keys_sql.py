"""DuckDB SQL for the :mod:`placevault.plans.keys` queries that need no encryption or decryption."""

KEY_FINGERPRINTS = """
SELECT placeid, length(encryption_key)::INTEGER AS key_length, sha256(encryption_key) AS key_sha256
FROM place_keys
"""

KEY_COVERAGE = """
SELECT brand,
    CASE WHEN encryption_key IS NULL THEN 'missing'
        WHEN regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}=') THEN 'usable'
        ELSE 'unusable' END AS key_state,
    count(*) AS n_rows, count(DISTINCT placeid) AS n_places
FROM sealed_places LEFT JOIN place_keys USING (placeid) GROUP BY ALL
"""
