"""The place record schema and the column names shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from placevault.operators.schema import lower_case_names

BRAND = "brand"
PLACE_ID = "placeid"
PLACE = (BRAND, PLACE_ID)
# The same columns as a grouping and join key. Spark sorts much faster when the leading column has
# high cardinality.
PLACE_KEY = (PLACE_ID, BRAND)

STREET = "address.streetname"
HOUSE_NUMBER = "address.housenumber"
POSTAL_CODE = "address.postalcode"
CITY = "address.cityname"
LATITUDE = "geocoordinates.latitude"
LONGITUDE = "geocoordinates.longitude"

# Fields classified as personal data (PII).
PROTECTED_FIELDS = (STREET, HOUSE_NUMBER)

CLOSURES = "temporaryclosures"
SERVICES = "handoverservices"
PARTNERS = "sellingpartners"
HOURS = "placesearchopeninghours"
LIST_COLUMNS = (CLOSURES, SERVICES, PARTNERS, HOURS)

# Customer table columns.
CUSTOMER_ID = "id"
CUSTOMER_TAG = "customer_pseudo_id"
EMAIL = "email"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The superset of all brands' fields, named by their JSON keys.
JSON_RECORD_SCHEMA = _struct(
    placeId=_LONG,
    address=_struct(
        cityName=_TEXT,
        countryCode=_TEXT,
        countryName=_TEXT,
        houseNumber=_TEXT,
        postalcode=_TEXT,
        streetName=_TEXT,
    ),
    branchId=_TEXT,
    commercialName=_TEXT,
    ensign=_struct(id=_LONG, name=_TEXT),
    geoCoordinates=_struct(latitude=_DOUBLE, longitude=_DOUBLE),
    handoverServices=ArrayType(_TEXT),
    isActive=_FLAG,
    moreInfoUrl=_TEXT,
    placeSearchOpeningHours=ArrayType(
        _struct(
            closes=_LONG, date=_TEXT, isOpenForTheDay=_FLAG, isToday=_FLAG, opens=_LONG
        )
    ),
    placeType=_struct(id=_LONG, longName=_TEXT, placeTypeDescription=_TEXT),
    routeUrl=_TEXT,
    sellingPartners=ArrayType(_TEXT),
    sourceStatus=_TEXT,
    temporaryClosures=ArrayType(_struct(**{"from": _TEXT, "till": _TEXT})),
)

# The same schema with lower-case field names, as stored in tables.
RECORD_SCHEMA = lower_case_names(JSON_RECORD_SCHEMA)

# A raw JSON line from a brand, with its delivery metadata.
DELIVERY_LINE_SCHEMA = _struct(
    line_id=_LONG,
    brand=_TEXT,
    file_name=_TEXT,
    exported_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    payload=_TEXT,
)
