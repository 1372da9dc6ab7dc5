"""DuckDB SQL for the :mod:`placevault.plans.encoding` queries."""

from placevault.plans.common_sql import (
    FEEDS_CTE,
    distinct_labels,
    non_blank,
    one_hot,
    one_hot_text,
    province,
)

_VOCABULARY_CTE = f"""
vocabulary AS (
    SELECT handoverservices AS label, count(*) AS n_rows, count(*) OVER () AS n_labels,
        row_number() OVER (ORDER BY count(*) DESC, handoverservices) - 1 AS rank
    FROM (SELECT DISTINCT * FROM sealed_places)
    WHERE {non_blank("handoverservices")} GROUP BY handoverservices
)"""

SERVICE_VOCABULARY = f"""
WITH {_VOCABULARY_CTE}
SELECT label, n_rows, rank::DOUBLE AS label_index FROM vocabulary
"""

ENCODING_LEGEND = f"""
WITH {_VOCABULARY_CTE}
SELECT label AS handoverservices, rank || '.0' AS handoverservices_numeric,
    {one_hot_text("rank", "n_labels")} AS handoverservices_onehot
FROM vocabulary
"""

ENCODED_PUBLISHED_ROWS = f"""
WITH {_VOCABULARY_CTE}
SELECT placeid, brand, handoverservices, rank::DOUBLE AS handoverservices_numeric,
    {one_hot("rank", "n_labels")} AS handoverservices_onehot
FROM sealed_places LEFT JOIN vocabulary ON label = handoverservices
"""

ENCODED_FEED_SERVICES = f"""
WITH {FEEDS_CTE}, {_VOCABULARY_CTE},
offered AS (
    SELECT DISTINCT brand, placeid, service
    FROM feed_rows, unnest({distinct_labels("handoverservices")}) s(service) WHERE placeid IS NOT NULL
)
SELECT offered.*, rank::DOUBLE AS service_index, {one_hot("rank", "n_labels")} AS service_onehot
FROM offered LEFT JOIN vocabulary ON label = service
"""

SERVICE_INDICATORS = f"""
WITH {FEEDS_CTE},
pools AS (
    SELECT brand, placeid, {distinct_labels("flatten(list(handoverservices))")} AS pool,
        count(handoverservices) > 0 AS services_known
    FROM feed_rows WHERE placeid IS NOT NULL GROUP BY brand, placeid
)
SELECT brand, placeid,
    list_contains(pool, 'COUNTER')::INTEGER AS has_counter,
    list_contains(pool, 'PICKUP')::INTEGER AS has_pickup,
    list_contains(pool, 'DELIVERY')::INTEGER AS has_delivery,
    list_contains(pool, 'LOCKER')::INTEGER AS has_locker,
    list_contains(pool, 'DRIVE_THROUGH')::INTEGER AS has_drive_through,
    list_contains(pool, 'RETURNS')::INTEGER AS has_returns,
    (len(pool) - has_counter - has_pickup - has_delivery - has_locker - has_drive_through
        - has_returns)::INTEGER AS n_other,
    services_known
FROM pools
"""

INDEX_DRIFT = f"""
WITH {FEEDS_CTE},
sightings AS (
    SELECT 'old' AS side, 'handoverservices' AS attribute, placeid, handoverservices AS label
    FROM sealed_places
    UNION ALL SELECT 'old', 'sellingpartners', placeid, sellingpartners FROM sealed_places
    UNION ALL SELECT 'new', 'handoverservices', placeid, unnest(handoverservices) FROM feed_rows
    UNION ALL SELECT 'new', 'sellingpartners', placeid, unnest(sellingpartners) FROM feed_rows
),
ranked AS (
    SELECT side, attribute, label, count(DISTINCT placeid) AS n,
        (row_number() OVER (PARTITION BY side, attribute ORDER BY n DESC, label) - 1)::INTEGER AS i
    FROM sightings WHERE placeid IS NOT NULL AND {non_blank("label")}
    GROUP BY side, attribute, label
)
SELECT attribute, label, coalesce(earlier.n, 0) AS old_places, coalesce(today.n, 0) AS new_places,
    earlier.i AS old_index, today.i AS new_index,
    CASE WHEN earlier.i IS NULL THEN 'added' WHEN today.i IS NULL THEN 'removed'
        WHEN earlier.i <> today.i THEN 'moved' ELSE 'same' END AS change
FROM (FROM ranked WHERE side = 'old') earlier
FULL JOIN (FROM ranked WHERE side = 'new') today USING (attribute, label)
"""

FEATURE_VECTORS = f"""
WITH {FEEDS_CTE},
described AS (
    SELECT brand, placeid,
        [ensign.name, placetype.longname, sourcestatus, {province("address.postalcode")}] AS traits
    FROM records
),
ranked AS (
    SELECT block, traits[block] AS label, count(*) OVER (PARTITION BY block) AS n_labels,
        row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, label) AS rank
    FROM described, unnest([1, 2, 3, 4]) b(block)
    WHERE {non_blank("traits[block]")} GROUP BY block, label
),
slots AS (
    SELECT block, label, (row_number() OVER (ORDER BY block, rank) - 1)::INTEGER AS slot
    FROM ranked WHERE rank < n_labels
)
SELECT brand, placeid, (SELECT count(*) FROM slots)::INTEGER AS vector_size,
    coalesce((SELECT list(slot ORDER BY slot) FROM slots WHERE label = traits[block]), [])
        AS active_slots
FROM described
"""
