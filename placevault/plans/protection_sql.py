"""DuckDB SQL for the :mod:`placevault.plans.protection` results that need no cryptography."""

from placevault.plans.common_sql import FEEDS_CTE, HAS_POSITION


def _round_trip_sql(token_bytes_template: str) -> str:
    def token_length_sql(column: str) -> str:
        return f"(4 * ceil(({token_bytes_template.format(n=f'strlen({column})')}) / 3))::INTEGER"

    return f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, {token_length_sql("address.streetname")} AS street_token_length,
    {token_length_sql("address.housenumber")} AS house_token_length,
    address.streetname, address.housenumber, address.cityname
FROM feed_rows WHERE placeid IS NOT NULL
"""


FERNET_ADDRESS_ROUND_TRIP = _round_trip_sql("73 + 16 * ({n} // 16)")

GCM_ADDRESS_ROUND_TRIP = _round_trip_sql("28 + {n}")

MASKED_PLACES = f"""
WITH {FEEDS_CTE}
SELECT brand, placeid, address IS NOT NULL AS has_address,
    if(address.streetname IS NULL, NULL, '***') AS streetname,
    if(address.housenumber IS NULL, NULL, '***') AS housenumber,
    address.postalcode, address.cityname,
    if({HAS_POSITION}, floor(geocoordinates.latitude * 100), NULL)::INTEGER AS lat_cell,
    if({HAS_POSITION}, floor(geocoordinates.longitude * 100), NULL)::INTEGER AS lon_cell,
    string_split(routeurl, '?')[1] AS routeurl
FROM feed_rows
"""
