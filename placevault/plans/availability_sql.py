"""Reference DuckDB SQL for the queries in :mod:`placevault.plans.availability`."""

from placevault.plans.common_sql import FEEDS_CTE, distinct_labels, province


def _parse_date(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def _hhmm_to_minutes(hhmm: str) -> str:
    is_valid_time = f"{hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60"
    return f"CASE WHEN {is_valid_time} THEN {hhmm} // 100 * 60 + {hhmm} % 100 END"


_LOCATED_CTE = f"""
located AS (
    SELECT *, {province("address.postalcode")} AS province FROM feed_rows WHERE placeid IS NOT NULL
)"""

_CLOSURES_CTE = f"""
closures AS (
    SELECT DISTINCT brand, placeid, closure.till, {_parse_date('closure."from"')} AS first_day,
        {_parse_date("closure.till")} AS last_day
    FROM feed_rows, unnest(temporaryclosures) c(closure) WHERE placeid IS NOT NULL
)"""

_DATED_HOURS_CTE = f"""
dated_hours AS (
    SELECT brand, placeid, entry.date AS hours_date, {_parse_date("entry.date")} AS day, entry
    FROM feed_rows, unnest(placesearchopeninghours) h(entry)
    WHERE placeid IS NOT NULL AND day IS NOT NULL
)"""

PLACES_PER_BRAND_AND_PROVINCE = f"""
WITH {FEEDS_CTE}, {_LOCATED_CTE}
SELECT brand, province, count(DISTINCT placeid) AS n_places,
    count(DISTINCT placeid) FILTER (list_contains(handoverservices, 'COUNTER')) AS n_counter,
    count(DISTINCT placeid) FILTER (list_contains(handoverservices, 'PICKUP')) AS n_pickup,
    count(DISTINCT placeid) FILTER (list_contains(handoverservices, 'DELIVERY')) AS n_delivery
FROM located GROUP BY brand, province
"""

PARTNER_REACH = f"""
WITH {FEEDS_CTE}, {_LOCATED_CTE},
listings AS (SELECT * FROM located, unnest({distinct_labels("sellingpartners")}) p(partner)),
partners AS (SELECT partner, count(DISTINCT placeid) AS n_listing FROM listings GROUP BY partner)
SELECT service, partner, count(DISTINCT placeid) AS n_places,
    count(DISTINCT province)::INTEGER AS n_provinces, n_places / n_listing AS share_of_partner
FROM listings JOIN partners USING (partner), unnest({distinct_labels("handoverservices")}) s(service)
GROUP BY service, partner, n_listing
"""

CLOSED_PERIODS = f"""
WITH {FEEDS_CTE}, {_CLOSURES_CTE},
sound AS (FROM closures WHERE first_day <= last_day),
starts AS (
    SELECT DISTINCT brand, placeid, first_day FROM sound a WHERE NOT EXISTS (
        FROM sound b WHERE b.brand = a.brand AND b.placeid = a.placeid
            AND b.first_day < a.first_day AND a.first_day <= b.last_day + 1
    )
)
SELECT sound.brand, sound.placeid, starts.first_day::VARCHAR AS closed_from,
    max(last_day)::VARCHAR AS closed_till,
    (max(last_day) - starts.first_day + 1)::INTEGER AS n_days,
    count(*) AS n_closures
FROM sound ASOF JOIN starts ON sound.brand = starts.brand AND sound.placeid = starts.placeid
    AND sound.first_day >= starts.first_day
GROUP BY sound.brand, sound.placeid, starts.first_day
"""

OPEN_MINUTES_PER_DAY = f"""
WITH {FEEDS_CTE}, {_DATED_HOURS_CTE},
shifts AS (
    SELECT DISTINCT brand, placeid, hours_date,
        if(entry.isopenfortheday, {_hhmm_to_minutes("entry.opens")}, NULL) AS opens,
        {_hhmm_to_minutes("entry.closes")} AS closes
    FROM dated_hours
)
SELECT brand, placeid, hours_date,
    list_unique(flatten(list(range(opens, if(closes < opens, closes + 1440, closes)))))::INTEGER
        AS open_minutes,
    count(opens + closes)::INTEGER AS n_shifts
FROM shifts GROUP BY brand, placeid, hours_date
"""

OPEN_DAYS_IN_CLOSURES = f"""
WITH {FEEDS_CTE}, {_CLOSURES_CTE}, {_DATED_HOURS_CTE}
SELECT brand, placeid, hours_date, count(DISTINCT row(first_day, last_day)) AS n_closures
FROM dated_hours JOIN closures USING (brand, placeid)
WHERE entry.isopenfortheday AND first_day <= day AND (till IS NULL OR day <= last_day)
GROUP BY brand, placeid, hours_date
"""
