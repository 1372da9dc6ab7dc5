"""DuckDB SQL for the :mod:`placevault.plans.publishing` queries."""

from placevault.plans.common_sql import (
    FEEDS_CTE,
    LINES_CTE,
    distinct_entries,
    distinct_labels,
    non_blank,
    one_hot,
    one_hot_text,
    or_null_entry,
    province,
)

CLASSIC_LONG_TABLE = f"""
WITH {FEEDS_CTE},
listed AS (
    SELECT * EXCLUDE (
            temporaryclosures, closure_notes, handoverservices, sellingpartners,
            placesearchopeninghours),
        CASE WHEN brand IN ('BRIMO', 'ELVUN') OR len(temporaryclosures) = 0
            THEN [{{'from': '', 'till': ''}}] ELSE temporaryclosures END AS closures,
        if(brand IN ('DORSK', 'ELVUN'), [''], {distinct_labels("handoverservices")}) AS services,
        if(brand IN ('DORSK', 'ELVUN'), [''], {distinct_labels("sellingpartners")}) AS partners,
        CASE WHEN brand = 'ELVUN' THEN [['', '', '']] ELSE list_transform(
            placesearchopeninghours, lambda h: [h.date, h.opens::VARCHAR, h.closes::VARCHAR]
        ) END AS opening_hours
    FROM feed_rows
),
crossed AS (
    SELECT listed.* EXCLUDE (closures, services, partners, opening_hours), service, partner,
        closure."from" AS closed_from, closure.till AS closed_till, shift
    FROM listed, unnest(closures) c(closure), unnest(services) s(service),
        unnest(partners) p(partner), unnest(opening_hours) h(shift)
),
merged AS (
    SELECT DISTINCT * FROM crossed WHERE brand <> 'ELVUN'
    UNION ALL SELECT * FROM crossed WHERE brand = 'ELVUN'
),
ranks AS (
    SELECT service, row_number() OVER (ORDER BY count(*) DESC, service) - 1 AS rank,
        count(*) OVER () AS n_labels
    FROM merged WHERE service <> '' GROUP BY service
),
doubled AS (
    SELECT *, '' AS numeric_text, '' AS onehot_text FROM merged
    UNION ALL
    SELECT merged.*, rank || '.0', {one_hot_text("rank", "n_labels")}
    FROM merged JOIN ranks USING (service)
)
SELECT brand, placeid, commercialname, address.streetname, address.housenumber, address.postalcode,
    coalesce({province("address.postalcode", below_hi="<")}, ' ') AS province,
    geocoordinates.latitude, geocoordinates.longitude,
    service AS handoverservices, partner AS sellingpartners,
    closed_from AS temporaryclosures_from, closed_till AS temporaryclosures_till,
    shift[1] AS placesearchopeninghours_date, shift[2] AS placesearchopeninghours_opens,
    shift[3] AS placesearchopeninghours_closes,
    numeric_text AS handoverservices_numeric, onehot_text AS handoverservices_onehot
FROM doubled WHERE placeid IS NOT NULL
"""

LOSSLESS_LONG_TABLE = f"""
WITH {LINES_CTE},
crossed AS (
    SELECT brand, placeid, commercialname, streetname, housenumber, postalcode,
        {province("postalcode")} AS province, latitude, longitude,
        service AS handoverservices, partner AS sellingpartners,
        closure."from" AS temporaryclosures_from, closure.till AS temporaryclosures_till,
        shift.date AS placesearchopeninghours_date, shift.opens AS placesearchopeninghours_opens,
        shift.closes AS placesearchopeninghours_closes
    FROM latest_lines l,
        unnest({or_null_entry(distinct_entries("l.closures"))}) c(closure),
        unnest({or_null_entry(distinct_labels("l.handoverservices"))}) s(service),
        unnest({or_null_entry(distinct_labels("l.sellingpartners"))}) p(partner),
        unnest({or_null_entry(distinct_entries("l.opening_hours"))}) h(shift)
),
ranks AS (
    SELECT handoverservices, count(*) OVER () AS n_labels,
        row_number() OVER (ORDER BY count(*) DESC, handoverservices) - 1 AS rank
    FROM crossed WHERE handoverservices IS NOT NULL GROUP BY handoverservices
)
SELECT crossed.*, rank::DOUBLE AS handoverservices_numeric,
    {one_hot("rank", "n_labels")} AS handoverservices_onehot
FROM crossed LEFT JOIN ranks USING (handoverservices)
"""

_PLACE_TABLE_CTE = f"""
vocabulary AS (
    SELECT coalesce(list(DISTINCT service ORDER BY service), []) AS services
    FROM places, unnest({distinct_labels("handoverservices")}) s(service)
)
SELECT brand, placeid, commercialname, if(placeid IS NULL, NULL, streetname) AS streetname,
    if(placeid IS NULL, NULL, housenumber) AS housenumber, postalcode AS postal_code,
    {province("postalcode")} AS province, latitude AS lat, longitude AS lon, sellingpartners,
    list_transform(
        services, lambda s: coalesce(list_contains(handoverservices, s), false)::INTEGER
    ) AS service_flags
FROM (SELECT *, (SELECT services FROM vocabulary) AS services FROM places)
"""

PLACE_TABLE_FROM_LINES_SQL = (
    f"WITH {LINES_CTE}, places AS (FROM latest_lines), {_PLACE_TABLE_CTE}"
)

PLACE_TABLE_FROM_FEEDS_SQL = f"""
WITH {FEEDS_CTE}, places AS (SELECT *, address.*, geocoordinates.* FROM records), {_PLACE_TABLE_CTE}
"""

# Expected columns after decrypting with the final keys. Rows must be joined to their original key.
KEY_ORIGIN_AND_ADDRESS_COLUMNS = """
    CASE WHEN encryption_key IS NULL THEN 'new'
        WHEN regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}=') THEN 'kept'
        ELSE 'unusable' END AS key_origin,
    if(key_origin = 'unusable', NULL, streetname) AS streetname,
    if(key_origin = 'unusable', NULL, housenumber) AS housenumber,
    postalcode"""

RESUMED_PUBLISH_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, {KEY_ORIGIN_AND_ADDRESS_COLUMNS}
FROM (SELECT brand, placeid, address.* FROM records) LEFT JOIN place_keys USING (placeid)
WHERE placeid IS NOT NULL
"""

PSEUDONYMISED_COPY_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, address.streetname, address.housenumber, address.postalcode,
    sha256(address.streetname) AS pseudo_streetname,
    sha256(address.housenumber) AS pseudo_housenumber
FROM feed_rows
"""

PUBLISHED_TABLE_SIZES_SQL = f"""
SELECT brand, count(*) AS n_rows, count(DISTINCT placeid) AS n_places,
    count(*) FILTER ({non_blank("handoverservices")}) AS n_service_rows,
    count(DISTINCT handoverservices) FILTER ({non_blank("handoverservices")}) AS n_services,
    n_rows / nullif(n_places, 0) AS rows_per_place
FROM sealed_places GROUP BY ROLLUP (brand)
"""
