"""Look up provinces by postal code."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placevault.functions.text import parse_digits
from placevault.operators.ranges import RangeTable
from placevault.places.schema import POSTAL_CODE

# Inclusive postal code ranges for the Belgian provinces and Brussels.
BELGIAN_RANGES = (
    ("Brussel", 1000, 1299),
    ("Waals-Brabant", 1300, 1499),
    ("Vlaams-Brabant", 1500, 1999),
    ("Vlaams-Brabant", 3000, 3499),
    ("Antwerpen", 2000, 2999),
    ("Limburg", 3500, 3999),
    ("Luik", 4000, 4999),
    ("Namen", 5000, 5999),
    ("Henegouwen", 6000, 6599),
    ("Henegouwen", 7000, 7999),
    ("Luxemburg", 6600, 6999),
    ("West-Vlaanderen", 8000, 8999),
    ("Oost-Vlaanderen", 9000, 9999),
)


def build_province_lookup(ranges: DataFrame) -> RangeTable:
    """Build a range lookup from the columns ``range_no``, ``province``, ``lo`` and ``hi``."""
    return RangeTable(ranges, label="province", precedence="range_no")


def belgian_province_lookup(spark: SparkSession) -> RangeTable:
    """Return the built-in lookup for Belgian postal codes."""
    ranges = [
        {"range_no": range_no, "province": province, "lo": lo, "hi": hi}
        for range_no, (province, lo, hi) in enumerate(BELGIAN_RANGES, start=1)
    ]
    return build_province_lookup(spark.createDataFrame(pa.Table.from_pylist(ranges)))


def with_province(
    records: DataFrame, provinces: RangeTable, postal_code_col: str = POSTAL_CODE
) -> DataFrame:
    """Add ``province``, which is null unless the trimmed postal code is ASCII digits in a range."""
    return provinces.label(records, parse_digits(postal_code_col), "province")


def with_classic_province(
    records: DataFrame, provinces: RangeTable, output_col: str = "province"
) -> DataFrame:
    """Add the province under the classic rules: exclusive upper bounds, and ``" "`` if unmatched."""
    return provinces.label(
        records, parse_digits(POSTAL_CODE), output_col, include_hi=False, default=" "
    )
