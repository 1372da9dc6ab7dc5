"""DuckDB SQL for the :mod:`placevault.plans.disclosure` queries that need no cryptography."""

from placevault.plans.common_sql import FEEDS_CTE, HAS_POSITION, non_blank

PLACE_REIDENTIFICATION_RISK = f"""
WITH coded AS (
    SELECT placeid, brand, address.postalcode FROM sealed_places
    WHERE {non_blank("address.postalcode")}
),
located AS (
    SELECT placeid, geocoordinates.latitude + 0.0 AS lat, geocoordinates.longitude + 0.0 AS lon
    FROM sealed_places WHERE {HAS_POSITION}
),
members AS (
    SELECT 'postalcode' AS identifier, [postalcode] AS value, placeid FROM coded
    UNION SELECT 'brand_postalcode', [brand, postalcode], placeid FROM coded
    UNION SELECT 'position', [lat, lon]::VARCHAR[], placeid FROM located
    UNION SELECT 'cell', [floor(lat * 100), floor(lon * 100)]::INT[]::TEXT[], placeid FROM located
),
sized AS (SELECT *, count(*) OVER (PARTITION BY identifier, value) AS size FROM members)
SELECT identifier, count(DISTINCT value) AS n_groups, count(DISTINCT placeid) AS n_places,
    count(DISTINCT placeid) FILTER (size = 1) AS n_alone,
    count(DISTINCT placeid) FILTER (size < 5) AS n_under_5
FROM (SELECT unnest(['postalcode', 'brand_postalcode', 'position', 'cell']) AS identifier)
LEFT JOIN sized USING (identifier) GROUP BY identifier
"""

GENERALISED_LOCATIONS = f"""
WITH {FEEDS_CTE},
points AS (
    SELECT DISTINCT placeid, geocoordinates.latitude, geocoordinates.longitude FROM feed_rows
    WHERE placeid IS NOT NULL AND {HAS_POSITION}
),
cells AS (
    SELECT *, floor(latitude * 2 ** level)::INTEGER AS lat_cell,
        floor(longitude * 2 ** level)::INTEGER AS lon_cell
    FROM (SELECT *, unnest(range(13))::INTEGER AS level FROM points)
),
sizes AS (
    SELECT level, lat_cell, lon_cell, count(DISTINCT placeid) AS cell_size FROM cells GROUP BY ALL
),
taken AS (
    SELECT * FROM cells JOIN sizes USING (level, lat_cell, lon_cell) WHERE cell_size >= 5
    QUALIFY level = max(level) OVER (PARTITION BY placeid, latitude, longitude)
)
SELECT DISTINCT placeid, level, lat_cell, lon_cell, cell_size
FROM points LEFT JOIN taken USING (placeid, latitude, longitude)
"""

SITES = f"""
WITH RECURSIVE {FEEDS_CTE},
places AS (
    SELECT brand, placeid,
        list_transform(
            [address.postalcode, address.streetname, address.housenumber],
            lambda part: nullif(lower(trim(part, ' ')), '')
        ) AS spelling,
        if({HAS_POSITION}, geocoordinates, NULL) AS spot
    FROM feed_rows WHERE placeid IS NOT NULL
),
links AS (
    SELECT a.placeid AS here, b.placeid AS there FROM places a JOIN places b USING (spot)
    UNION
    SELECT a.placeid, b.placeid FROM places a JOIN places b USING (spelling)
    WHERE list_count(spelling) = 3
),
reached AS (
    SELECT placeid, placeid AS other FROM places
    UNION SELECT placeid, there FROM reached JOIN links ON here = other
),
sites AS (SELECT placeid, min(other) AS site_id FROM reached GROUP BY placeid),
sizes AS (
    SELECT site_id, count(DISTINCT placeid) AS n_places, count(DISTINCT brand)::INTEGER AS n_brands
    FROM sites JOIN places USING (placeid) GROUP BY site_id
)
SELECT placeid, site_id, n_places, n_brands FROM sites JOIN sizes USING (site_id)
"""
