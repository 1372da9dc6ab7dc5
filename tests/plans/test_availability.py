"""Check coverage gaps against a brute-force search and closure counts against hand-computed values."""

import pytest

from placevault.plans import availability, quality
from tests.support.geography import great_circle_km
from tests.support.rows import assert_rows_equal, frozen
from tests.support.tables import get_data_dir


def test_nearest_service_place(spark, tables):
    located_places = [
        (row["placeid"], coords, "PICKUP" in (row.get("handoverservices") or ()))
        for row in tables.feed_rows
        if row["placeid"] is not None and (coords := frozen(row["geocoordinates"]))
        if not {None, "NaN"} & set(coords) and any(coords)
        if abs(coords[0]) <= 90 and abs(coords[1]) <= 180
    ]
    pickup_places = [
        (place_id, coords)
        for place_id, coords, has_pickup in located_places
        if has_pickup
    ]
    result = availability.nearest_service_place(spark, tables.folder).collect()
    pickup_by_id = dict(pickup_places)
    without_pickup = {
        (place_id, *coords)
        for place_id, coords, _ in located_places
        if place_id not in pickup_by_id
    }
    assert_rows_equal([row[:3] for row in result], without_pickup)
    for _, *origin, nearest_id, distance in result:
        distances = [
            (great_circle_km(origin, coords), place_id)
            for place_id, coords in pickup_places
        ]
        assert distance == pytest.approx(min(distances)[0])
        assert distance == pytest.approx(
            min(km for km, place_id in distances if place_id == nearest_id)
        )


def test_closure_list_split_counts_free_text_closures(spark):
    counts_df = quality.closure_list_split(spark, str(get_data_dir("sf0.01")))
    counts_by_brand = dict(
        counts_df.filter("side = 'with_closures'").select("brand", "n_rows").collect()
    )
    assert (counts_by_brand["BRIMO"], counts_by_brand["ELVUN"]) == (11, 8)
