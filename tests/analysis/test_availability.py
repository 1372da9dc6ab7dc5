"""Tests for opening hours and closures, using synthetic records and hand-computed results."""

from pyspark.sql.functions import lit

from placevault.analysis import availability
from placevault.places.provinces import belgian_province_lookup
from tests.support.places import make_feed_df, record
from tests.support.rows import assert_rows_equal


def records(spark, *payloads):
    return make_feed_df(spark, *payloads).withColumn("brand", lit("A"))


def march_date(day: int | None) -> str | None:
    return day and f"2025-03-{day:02d}"


def make_opening_hours(
    *shifts: tuple, day: int = 3, is_open: bool = True
) -> list[dict]:
    day_fields = {"date": march_date(day), "isOpenForTheDay": is_open}
    return [day_fields | {"opens": opens, "closes": closes} for opens, closes in shifts]


def make_closures(*periods: tuple) -> list[dict]:
    return [
        {"from": march_date(start), "till": march_date(end)} for start, end in periods
    ]


def test_open_minutes(spark):
    cases = [
        (make_opening_hours((800, 1200), (1100, 1300), (800, 1200)), 300, 2),
        (make_opening_hours((2200, 200), (2300, 2330)), 240, 2),
        (make_opening_hours((800, 0), (800, 2400)), 960, 2),
        (make_opening_hours((900, 900)), 0, 1),
        (make_opening_hours((875, 1200), (800, None), (1300, 1400)), 60, 1),
        (make_opening_hours((800, 1200), is_open=False), 0, 0),
    ]
    payloads = (
        record(place_id, placeSearchOpeningHours=case[0])
        for place_id, case in enumerate(cases)
    )
    result = availability.compute_daily_open_minutes(records(spark, *payloads)).drop(
        "brand", "hours_date"
    )
    assert_rows_equal(
        result, [(place_id, *case[1:]) for place_id, case in enumerate(cases)]
    )


def test_merges_overlapping_and_adjacent_closures_across_records(spark):
    first = record(
        1, temporaryClosures=make_closures((1, 9), (2, 3), (20, 12), (14, None))
    )
    second = record(
        1, temporaryClosures=make_closures((1, 9), (10, 10), (12, 13), (13, 32))
    )
    result = availability.merge_closure_periods(records(spark, first, second)).drop(
        "brand", "placeid"
    )
    assert_rows_equal(
        result,
        [
            (march_date(1), march_date(10), 10, 3),
            (march_date(12), march_date(13), 2, 1),
        ],
    )


def test_closures_are_inclusive_and_may_be_open_ended(spark):
    open_days = [
        entry
        for day in (1, 2, 4, 5, 31)
        for entry in make_opening_hours((800, 900), day=day)
    ]
    closures = make_closures((2, 4), (2, 4), (4, 4), (6, None), (1, 32))
    payload = record(1, placeSearchOpeningHours=open_days, temporaryClosures=closures)
    result = availability.find_open_days_in_closures(records(spark, payload)).drop(
        "brand", "placeid"
    )
    assert_rows_equal(
        result, [(march_date(2), 1), (march_date(4), 2), (march_date(31), 1)]
    )


def test_partner_coverage_denominator_includes_places_without_services(spark):
    payloads = [record(1), record(1, "2000"), record(2, handoverServices=[])]
    result = availability.compute_partner_coverage(
        records(spark, *payloads), belgian_province_lookup(spark)
    )
    assert_rows_equal(result, [("PICKUP", "P1", 1, 2, 0.5)])
