"""DuckDB SQL for the :mod:`placevault.plans.profiling` queries that have exact results."""

from placevault.plans.common_sql import non_blank

SINGLE_ROW_PLACES = """
SELECT placeid, count(*) AS n_rows FROM sealed_places GROUP BY placeid HAVING count(*) <= 1
"""

FIRST_PLACES = """
SELECT (row_number() OVER (
    ORDER BY placeid, brand, postalcode NULLS FIRST, cityname NULLS FIRST
))::INTEGER AS position, *
FROM (SELECT DISTINCT placeid, brand, address.postalcode, address.cityname FROM sealed_places)
QUALIFY position <= 10
"""

FREQUENT_VALUES = f"""
WITH texts AS (
    SELECT placeid::VARCHAR AS placeid, address.postalcode, sellingpartners FROM sealed_places
)
SELECT attribute, value, count(*) AS approx_rows, (SELECT count(*) FROM sealed_places) AS n_total
FROM texts UNPIVOT (value FOR attribute IN (placeid, postalcode, sellingpartners))
WHERE {non_blank("value")}
GROUP BY attribute, value HAVING count(*) * 100 >= (SELECT count(*) FROM sealed_places)
"""
