"""Reference DuckDB SQL for the queries in :mod:`placevault.plans.deliveries`."""

from placevault.plans.common_sql import FEEDS_CTE, LINES_CTE

LOADED_LINES = f"""
WITH {LINES_CTE}
SELECT line_id, brand, placeid, branchid, commercialname, streetname, housenumber, postalcode,
    latitude, longitude, isactive,
    len(handoverservices)::INTEGER AS n_services, len(sellingpartners)::INTEGER AS n_partners,
    len(opening_hours)::INTEGER AS n_hours, len(closures)::INTEGER AS n_closures
FROM valid_lines
"""

REJECTED_LINES = rf"""
WITH {LINES_CTE}
SELECT line_id, brand, file_name,
    CASE WHEN NOT coalesce(regexp_matches(payload, '[^ \t\r\n]'), false) THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(doc, '$.placeId'), 'NULL') = 'NULL' THEN 'no_id'
        ELSE 'bad_id' END AS reason,
    payload
FROM lines WHERE placeid IS NULL
"""

JSON_PATHS_BY_BRAND = f"""
WITH {LINES_CTE},
nodes AS (
    SELECT brand, line_id, exported_at,
        replace(regexp_replace(node.fullkey[3:], '\\[[0-9]+\\]', '[]', 'g'), '"', '') AS path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(node.value::VARCHAR, '-?[0-9]+') THEN 'long'
            ELSE lower(node.type) END AS json_type
    FROM documents_sent, json_tree(doc) node
    WHERE json_type(doc) = 'OBJECT' AND node.fullkey <> '$' AND node.type <> 'NULL'
)
SELECT brand, path, json_type, count(DISTINCT line_id) AS n_lines,
    min(exported_at) AS first_exported_at,
    (count(*) OVER (PARTITION BY path, json_type))::INTEGER AS n_brands
FROM nodes GROUP BY brand, path, json_type
"""

UPSERTED_PLACES = f"""
WITH {FEEDS_CTE}, {LINES_CTE}
SELECT brand, placeid, 'kept' AS action, NULL::BIGINT AS line_id, commercialname,
    address.postalcode, isactive
FROM records ANTI JOIN latest_lines USING (brand, placeid)
UNION ALL
SELECT brand, placeid,
    CASE WHEN EXISTS (FROM records r WHERE r.brand = l.brand AND r.placeid = l.placeid)
        THEN 'updated' ELSE 'inserted' END,
    line_id, commercialname, postalcode, isactive
FROM latest_lines l
"""

PLACES_WITH_ONE_BRAND_REPLACED = f"""
WITH {FEEDS_CTE}, {LINES_CTE}
SELECT brand, placeid, NULL::BIGINT AS line_id, commercialname, address.postalcode, isactive
FROM feed_rows WHERE brand <> 'CULVA'
UNION ALL
SELECT brand, placeid, line_id, commercialname, postalcode, isactive
FROM latest_lines WHERE brand = 'CULVA'
"""

PLACE_VERSIONS = f"""
WITH {LINES_CTE},
states AS (
    SELECT *, row(commercialname, streetname, housenumber, postalcode, isactive) AS state
    FROM valid_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY brand, placeid, exported_at)
),
changes AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY brand, placeid ORDER BY exported_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT brand, placeid, (row_number() OVER timeline)::INTEGER AS version, exported_at AS valid_from,
    lead(exported_at) OVER timeline AS valid_to,
    commercialname, streetname, housenumber, postalcode, isactive
FROM changes WINDOW timeline AS (PARTITION BY brand, placeid ORDER BY exported_at)
"""

FILE_AUDIT = f"""
WITH {LINES_CTE},
judged AS (
    SELECT *, EXISTS (
        FROM valid_lines other
        WHERE other.brand = line.brand AND other.placeid = line.placeid
            AND other.exported_at > line.exported_at AND other.received_at < line.received_at
    ) AS is_stale
    FROM lines line
)
SELECT brand, file_name, count(*) AS n_lines, count(placeid) AS n_valid,
    count(DISTINCT placeid) AS n_places, count(*) FILTER (is_stale) AS n_stale,
    floor(max(epoch_us(received_at) - epoch_us(exported_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM judged GROUP BY brand, file_name
"""
