"""DuckDB SQL for the :mod:`placevault.plans.quality` queries."""

from placevault.places.schema import RECORD_SCHEMA
from placevault.plans.common_sql import (
    FEEDS_CTE,
    HAS_POSITION,
    distinct_entries,
    is_digits,
    distinct_labels,
    non_blank,
    province,
)

_BRANDS_CTE = (
    "brands AS (SELECT unnest(['AVREL', 'BRIMO', 'CULVA', 'DORSK', 'ELVUN']) AS brand)"
)

_FANOUT_FACTORS_CTE = f"""
factors AS (
    SELECT brand, placeid,
        greatest(len({distinct_entries("temporaryclosures")}), 1) AS c,
        greatest(len({distinct_labels("handoverservices")}), 1) AS s,
        greatest(len({distinct_labels("sellingpartners")}), 1) AS p,
        greatest(len({distinct_entries("placesearchopeninghours")}), 1) AS h
    FROM records
)"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {FEEDS_CTE}, {_BRANDS_CTE}, {_FANOUT_FACTORS_CTE},
totals AS (
    SELECT brand, (SELECT count(*) FROM feed_rows f WHERE f.brand = brands.brand) AS "read",
        count(c) AS "distinct", sum(c) AS closures, sum(c * s) AS services,
        sum(c * s * p) AS partners, sum(c * s * p * h) AS "hours"
    FROM brands LEFT JOIN factors USING (brand) GROUP BY brand
)
SELECT brand, stage, coalesce(n, 0)::BIGINT AS n_rows
FROM totals UNPIVOT INCLUDE NULLS (n FOR stage IN (COLUMNS(* EXCLUDE (brand))))
"""

CLOSURE_LIST_SPLIT_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, if(
    coalesce(len(temporaryclosures), len(closure_notes)) > 0, 'with_closures', 'without_closures'
) AS side, count(*) AS n_rows
FROM feed_rows GROUP BY ALL
"""

_STRUCT_FIELDS = {
    struct: RECORD_SCHEMA[struct].dataType.names
    for struct in ("address", "ensign", "geocoordinates", "placetype")
}
_SCALAR_FIELDS = (
    *("placeid", "branchid", "commercialname", "isactive", "moreinfourl", "routeurl"),
    "sourcestatus",
    *(
        f"{struct}.{field}"
        for struct, fields in _STRUCT_FIELDS.items()
        for field in fields
    ),
)


def _build_coverage_sql(
    field: str, non_empty_condition: str, value: str = "", in_schema: str = "true"
) -> str:
    return f"""
SELECT brand, '{field}' AS field, {in_schema} AS in_schema, count(feed_rows.brand) AS n_rows,
    count({value or field}) AS n_non_null, count(*) FILTER ({non_empty_condition}) AS n_non_empty
FROM brands LEFT JOIN feed_rows USING (brand) GROUP BY brand
"""


_CLOSURE_COUNT_EXPR = "coalesce(len(temporaryclosures), len(closure_notes))"

FIELD_COVERAGE_SQL = f"WITH {FEEDS_CTE}, {_BRANDS_CTE}" + "UNION ALL".join(
    [
        *(
            _build_coverage_sql(field, non_blank(f"{field}::VARCHAR"))
            for field in _SCALAR_FIELDS
        ),
        *(
            _build_coverage_sql(
                struct, " OR ".join(f"{struct}.{field} IS NOT NULL" for field in fields)
            )
            for struct, fields in _STRUCT_FIELDS.items()
        ),
        *(
            _build_coverage_sql(
                field,
                f"len({field}) > 0",
                in_schema=f"brand NOT IN ({brands_without_field})",
            )
            for field, brands_without_field in (
                ("handoverservices", "'DORSK', 'ELVUN'"),
                ("sellingpartners", "'DORSK', 'ELVUN'"),
                ("placesearchopeninghours", "'ELVUN'"),
            )
        ),
        _build_coverage_sql(
            "temporaryclosures", f"{_CLOSURE_COUNT_EXPR} > 0", value=_CLOSURE_COUNT_EXPR
        ),
    ]
)

INVALID_RECORDS_SQL = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, branchid, list_filter([
    if(placeid IS NULL, 'no_id', NULL),
    if({non_blank("address.streetname")}, NULL, 'no_street'),
    if({non_blank("address.housenumber")}, NULL, 'no_house_number'),
    if({is_digits("address.postalcode")}, NULL, 'bad_postal_code'),
    if({HAS_POSITION}, NULL, 'bad_position'),
    if(len(closure_notes) > 0, 'text_closures', NULL)
], lambda problem: problem IS NOT NULL) AS problems
FROM records WHERE len(problems) > 0
"""

DROPPED_RECORDS_SQL = f"""
WITH {FEEDS_CTE},
judged AS (
    SELECT brand, placeid, commercialname, CASE
        WHEN brand NOT IN ('BRIMO', 'ELVUN') AND temporaryclosures IS NULL THEN 'closures'
        WHEN brand NOT IN ('DORSK', 'ELVUN') AND {distinct_labels("handoverservices")} = [] THEN 'services'
        WHEN brand NOT IN ('DORSK', 'ELVUN') AND {distinct_labels("sellingpartners")} = [] THEN 'partners'
        WHEN brand <> 'ELVUN' AND coalesce(len(placesearchopeninghours), 0) = 0 THEN 'hours'
        WHEN placeid IS NULL THEN 'key' END AS lost_at
    FROM records
)
SELECT *, EXISTS (
    FROM judged other WHERE other.placeid = lost.placeid AND other.lost_at IS NULL
) AS place_survives
FROM judged lost WHERE lost_at IS NOT NULL
"""

LARGEST_FANOUTS_SQL = f"""
WITH {FEEDS_CTE}, {_FANOUT_FACTORS_CTE}
SELECT (row_number() OVER (ORDER BY n_long_rows DESC, placeid, brand))::INTEGER AS position, *
FROM (
    SELECT brand, placeid, count(*) AS n_records, sum(c * s * p * h)::BIGINT AS n_long_rows
    FROM factors WHERE placeid IS NOT NULL GROUP BY brand, placeid
)
QUALIFY position <= 100
"""

PLACE_ID_CONFLICTS_SQL = f"""
WITH {FEEDS_CTE}
SELECT placeid, count(*) AS n_records, list(DISTINCT brand ORDER BY brand) AS brands,
    count(DISTINCT row(address.postalcode, address.streetname, address.housenumber)) AS n_addresses,
    count(DISTINCT row(geocoordinates.latitude, geocoordinates.longitude)) AS n_positions,
    count(DISTINCT isactive) = 2 AS active_differs
FROM records WHERE placeid IS NOT NULL GROUP BY placeid HAVING n_records > 1
"""

UNMATCHED_POSTAL_CODES_SQL = f"""
WITH {FEEDS_CTE},
judged AS (
    SELECT brand, placeid, address.postalcode, CASE
        WHEN NOT {non_blank("address.postalcode")} THEN 'missing'
        WHEN NOT {is_digits("address.postalcode")} THEN 'not_numeric'
        WHEN {province("address.postalcode")} IS NULL THEN 'out_of_range'
        WHEN {province("address.postalcode", below_hi="<")} IS NULL THEN 'range_end' END AS reason
    FROM feed_rows
)
SELECT brand, postalcode, reason, count(*) AS n_rows, count(DISTINCT placeid) AS n_places
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""
