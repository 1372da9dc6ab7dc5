"""DuckDB reference queries for the final results of :mod:`placevault.plans.streams`."""

from placevault.plans.common_sql import LINES_CTE, distinct_labels, province
from placevault.plans.publishing_sql import KEY_ORIGIN_AND_ADDRESS_COLUMNS

GEOCODED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, brand, exported_at, placeid, postalcode, {province("postalcode")} AS province,
    latitude, longitude, isactive
FROM valid_lines
"""

LATEST_PLACES_SQL = f"""
WITH {LINES_CTE}
SELECT brand, placeid, line_id, exported_at, commercialname, postalcode,
    {province("postalcode")} AS province, isactive,
    list_sort({distinct_labels("handoverservices")}) AS services, n_lines
FROM latest_lines
"""

PROTECTED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, brand, placeid, {KEY_ORIGIN_AND_ADDRESS_COLUMNS}
FROM valid_lines LEFT JOIN place_keys USING (placeid)
"""

DAILY_COUNTS_SQL = f"""
WITH {LINES_CTE},
located AS (SELECT *, if(placeid IS NULL, NULL, {province("postalcode")}) AS province FROM lines)
SELECT exported_at::DATE AS export_day, brand, province, count(*) AS n_lines,
    count(*) FILTER (placeid IS NULL) AS n_invalid,
    count(placeid) FILTER (NOT isactive) AS n_inactive
FROM located GROUP BY ALL
"""

UNSEEN_LABELS_SQL = f"""
WITH {LINES_CTE},
listed AS (
    SELECT brand, exported_at, unnest({distinct_labels("handoverservices")}) AS label FROM valid_lines
)
SELECT listed.brand, label, count(*) AS n_lines, min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at
FROM listed ANTI JOIN sealed_places ON label = handoverservices GROUP BY ALL
"""
