"""DuckDB reference queries for the results of :mod:`placevault.plans.reshaping`."""

from placevault.plans.common_sql import (
    FEEDS_CTE,
    distinct_entries,
    distinct_labels,
    non_blank,
    or_null_entry,
    province,
)

CONFORMED_FEEDS_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, branchid, commercialname, address.postalcode, isactive,
    handoverservices, sellingpartners, len(placesearchopeninghours)::INTEGER AS n_hours,
    if(closure_notes IS NULL, len(temporaryclosures), 0)::INTEGER AS n_closures,
    placesearchopeninghours[1].opens AS first_opens,
    temporaryclosures[1]."from" AS first_closure_from
FROM feed_rows
"""

FLATTENED_PLACES_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid,
    address.cityname AS address_cityname, address.countrycode AS address_countrycode,
    address.countryname AS address_countryname, address.housenumber AS address_housenumber,
    address.postalcode AS address_postalcode, address.streetname AS address_streetname,
    ensign.id AS ensign_id, ensign.name AS ensign_name,
    geocoordinates.latitude AS geocoordinates_latitude,
    geocoordinates.longitude AS geocoordinates_longitude,
    placetype.id AS placetype_id, placetype.longname AS placetype_longname,
    placetype.placetypedescription AS placetype_placetypedescription
FROM feed_rows
"""

EXPLODED_SERVICES_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, commercialname, service FROM (
    SELECT DISTINCT * EXCLUDE (handoverservices)
    FROM feed_rows, unnest(handoverservices) s(service) WHERE {non_blank("service")}
)
"""

EXPLODED_PARTNERS_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, partner,
    if(partner IS NULL, NULL, list_position(sellingpartners, partner) - 1)::INT AS first_position
FROM records, unnest({or_null_entry(distinct_labels("sellingpartners"))}) p(partner)
"""

EXPLODED_OPENING_HOURS_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, entry.date AS hours_date, entry.opens, entry.closes, entry.istoday,
    entry.isopenfortheday
FROM (
    SELECT DISTINCT * EXCLUDE (placesearchopeninghours)
    FROM feed_rows, unnest(placesearchopeninghours) h(entry)
)
"""

EXPLODED_CLOSURES_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, closure IS NOT NULL AS has_closure,
    if(has_closure, closure."from", '') AS closure_from,
    if(has_closure, closure.till, '') AS closure_till
FROM records, unnest({or_null_entry(distinct_entries("temporaryclosures"))}) c(closure)
"""

SERVICES_WITH_DEFAULT_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, if(brand IN ('DORSK', 'ELVUN'), '', service) AS handoverservices
FROM feed_rows, unnest({or_null_entry(distinct_labels("feed_rows.handoverservices"))}) s(service)
"""

DEDUP_RECORDS_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, commercialname, address.postalcode, handoverservices, n_copies
FROM (SELECT *, count(*) AS n_copies FROM feed_rows GROUP BY ALL)
"""

PROVINCE_LOOKUP_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, address.postalcode, {province("address.postalcode")} AS province,
    coalesce({province("address.postalcode", below_hi="<")}, ' ') AS province_half_open
FROM feed_rows
"""

COLLAPSED_PLACES_SQL = f"""
SELECT brand, placeid,
    list_sort({distinct_labels("list(handoverservices)")}) AS services,
    list_sort({distinct_labels("list(sellingpartners)")}) AS partners,
    count(DISTINCT row(temporaryclosures_from, temporaryclosures_till)) FILTER (
        {non_blank("temporaryclosures_from")} OR {non_blank("temporaryclosures_till")}
    ) AS n_closures,
    len({distinct_labels("list(placesearchopeninghours_date)")}) AS n_dates,
    count(*) AS n_rows
FROM sealed_places GROUP BY brand, placeid
"""
