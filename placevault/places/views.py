"""Views for consumers with restricted or no access to addresses."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, substring_index, when

from placevault.functions.geo import grid_cell_index, is_usable_position
from placevault.operators.encryption import decrypt_fields
from placevault.operators.masking import mask_fields
from placevault.operators.nested import set_fields
from placevault.places.schema import (
    BRAND,
    LATITUDE,
    LONGITUDE,
    PLACE_ID,
    PROTECTED_FIELDS,
)

# Grid cells are roughly one kilometre across.
_CELLS_PER_DEGREE = 100


def has_position() -> Column:
    """Return whether a record has valid coordinates."""
    return is_usable_position(col(LATITUDE), col(LONGITUDE))


def coarse_position() -> dict[str, Column]:
    """Return the grid cell columns ``lat_cell`` and ``lon_cell``, null for invalid coordinates."""
    return {
        name: when(has_position(), grid_cell_index(col(coordinate), _CELLS_PER_DEGREE))
        for name, coordinate in (("lat_cell", LATITUDE), ("lon_cell", LONGITUDE))
    }


def masked_view(records: DataFrame) -> DataFrame:
    """Mask the address and remove what reveals it: exact coordinates and the route URL's query."""
    generalised_columns = {
        **coarse_position(),
        "routeurl": substring_index("routeurl", "?", 1),
    }
    return (
        mask_fields(records, PROTECTED_FIELDS)
        .withColumns(generalised_columns)
        .drop("geocoordinates")
    )


def brand_scoped_view(
    published: DataFrame, keys: DataFrame, brands: Collection[str]
) -> DataFrame:
    """Return all rows, with addresses decrypted for ``authorised`` brands and null for the rest.

    Rows of other brands are never joined to the keys, so they are neither shuffled nor decrypted.
    """
    flagged_df = published.withColumn(
        "authorised", isnotnull(BRAND) & col(BRAND).isin(list(brands))
    )
    decrypted_df = decrypt_fields(
        flagged_df.filter("authorised"),
        keys,
        PLACE_ID,
        PROTECTED_FIELDS,
        on_error="null",
    )
    null_fields = dict.fromkeys(PROTECTED_FIELDS, lit(None).cast("string"))
    return decrypted_df.unionByName(
        set_fields(flagged_df.filter("NOT authorised"), null_fields)
    )
