"""Shared fragments of the reference DuckDB SQL that defines each query's expected results.

The SQL favours readability over performance. Each table must be registered as a view of the same
name.
"""


def non_blank(expr: str) -> str:
    """Build a predicate that checks whether a string contains a non-space character."""
    return f"coalesce(trim({expr}, ' ') <> '', false)"


def is_digits(expr: str) -> str:
    """Build a predicate that checks whether a trimmed string is one or more ASCII digits."""
    return f"coalesce(regexp_full_match(trim({expr}, ' '), '[0-9]+'), false)"


def distinct_labels(array: str) -> str:
    """Build SQL for an array's distinct non-blank strings; a null array becomes empty."""
    return (
        f"coalesce(list_distinct(list_filter({array}, lambda x: {non_blank('x')})), [])"
    )


def distinct_entries(array: str) -> str:
    """Build SQL for an array's distinct non-null elements; a null array becomes empty."""
    return f"coalesce(list_distinct({array}), [])"


def or_null_entry(array: str) -> str:
    """Build SQL that replaces a null or empty array with ``[NULL]``, so unnesting keeps the row."""
    return f"CASE WHEN len({array}) > 0 THEN {array} ELSE [NULL] END"


def province(postal_code: str, below_hi: str = "<=") -> str:
    """Build a subquery for the province of the first range that contains the postal code."""
    numeric_code = f"CASE WHEN {is_digits(postal_code)} THEN try_cast(trim({postal_code}, ' ') AS HUGEINT) END"
    return f"""(
        SELECT arg_min(r.province, r.range_no) FROM province_ranges r
        WHERE r.lo <= {numeric_code} AND {numeric_code} {below_hi} r.hi
    )"""


def one_hot(index: str, n_labels: str) -> str:
    """Build SQL for the dense one-hot vector of an index, dropping the last category."""
    vector = (
        f"list_transform(range({n_labels} - 1), lambda slot: (slot = {index})::DOUBLE)"
    )
    return f"CASE WHEN {index} IS NOT NULL THEN {vector} END"


def one_hot_text(index: str, n_labels: str) -> str:
    """Build SQL for the :func:`one_hot` vector formatted as a sparse vector string."""
    indices_and_values = (
        f"if({index} < {n_labels} - 1, '[' || {index} || '],[1.0]', '[],[]')"
    )
    return f"'(' || ({n_labels} - 1) || ',' || {indices_and_values} || ')'"


HAS_POSITION = """coalesce(
    abs(geocoordinates.latitude) <= 90 AND abs(geocoordinates.longitude) <= 180
    AND (geocoordinates.latitude <> 0 OR geocoordinates.longitude <> 0), false)"""

# `feed_rows` is the union of all feeds; `records` is the same data deduplicated.
FEEDS_CTE = """
feed_rows AS (
    SELECT 'AVREL' AS brand, * FROM feed_avrel
    UNION ALL BY NAME
    SELECT 'BRIMO' AS brand, * RENAME (temporaryclosures AS closure_notes) FROM feed_brimo
    UNION ALL BY NAME
    SELECT 'CULVA' AS brand, * FROM feed_culva
    UNION ALL BY NAME
    SELECT 'DORSK' AS brand, * FROM feed_dorsk
    UNION ALL BY NAME
    SELECT 'ELVUN' AS brand, * RENAME (temporaryclosures AS closure_notes) FROM feed_elvun
),
records AS (SELECT DISTINCT * FROM feed_rows)"""

_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMERIC_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"
_TEXT_TYPES = f"{_NUMERIC_TYPES}, 'VARCHAR'"


def _extract_json_field(
    path: str, json_types: str = _TEXT_TYPES, sql_type: str = "VARCHAR", of: str = "doc"
) -> str:
    value = f"try_cast(json_extract_string({of}, '${path}') AS {sql_type})"
    return f"CASE WHEN json_type({of}, '${path}') IN ({json_types}) THEN {value} END"


def _extract_json_array(path: str, json_types: str, element_expr: str) -> str:
    elements = f"json_extract(doc, '${path}[*]')"
    invalid_elements = (
        f"list_filter({elements}, lambda e: json_type(e) NOT IN ({json_types}, 'NULL'))"
    )
    return f"""CASE WHEN json_type(doc, '${path}') = 'ARRAY' AND len({invalid_elements}) = 0
        THEN list_transform({elements}, lambda e: if(json_type(e) = 'NULL', NULL, {element_expr})) END"""


_LABEL = _extract_json_field("", of="e")
_CLOSURE = f"{{'from': {_extract_json_field('.from', of='e')}, 'till': {_extract_json_field('.till', of='e')}}}"
_HOURS_ENTRY = f"""{{
    'date': {_extract_json_field(".date", of="e")},
    'opens': {_extract_json_field(".opens", _INTEGER_TYPES, "BIGINT", of="e")},
    'closes': {_extract_json_field(".closes", _INTEGER_TYPES, "BIGINT", of="e")}}}"""

# `lines` has every delivery line with its parsed fields; `latest_lines` has the latest per place.
LINES_CTE = f"""
documents_sent AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM delivery_lines
),
lines AS (
    SELECT line_id, brand, file_name, exported_at, received_at, payload, doc,
        {_extract_json_field(".placeId", _INTEGER_TYPES, "BIGINT")} AS placeid,
        {_extract_json_field(".branchId")} AS branchid,
        {_extract_json_field(".commercialName")} AS commercialname,
        {_extract_json_field(".address.streetName")} AS streetname,
        {_extract_json_field(".address.houseNumber")} AS housenumber,
        {_extract_json_field(".address.postalcode")} AS postalcode,
        {_extract_json_field(".geoCoordinates.latitude", _NUMERIC_TYPES, "DOUBLE")} AS latitude,
        {_extract_json_field(".geoCoordinates.longitude", _NUMERIC_TYPES, "DOUBLE")} AS longitude,
        {_extract_json_field(".isActive", "'BOOLEAN'", "BOOLEAN")} AS isactive,
        {_extract_json_array(".handoverServices", _TEXT_TYPES, _LABEL)} AS handoverservices,
        {_extract_json_array(".sellingPartners", _TEXT_TYPES, _LABEL)} AS sellingpartners,
        {_extract_json_array(".placeSearchOpeningHours", "'OBJECT'", _HOURS_ENTRY)} AS opening_hours,
        {_extract_json_array(".temporaryClosures", "'OBJECT'", _CLOSURE)} AS closures
    FROM documents_sent
),
valid_lines AS (SELECT * FROM lines WHERE placeid IS NOT NULL),
latest_lines AS (
    SELECT *, count(*) OVER (PARTITION BY brand, placeid) AS n_lines FROM valid_lines
    QUALIFY 1 = rank() OVER (PARTITION BY brand, placeid ORDER BY exported_at DESC, line_id DESC)
)"""
