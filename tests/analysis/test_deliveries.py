"""Tests for place history and stale lines, using synthetic lines and hand-computed results."""

from datetime import datetime

from placevault.analysis import deliveries
from placevault.places.schema import POSTAL_CODE
from tests.support.places import line, lines, record
from tests.support.rows import assert_rows_equal


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day)


def test_reverting_to_earlier_values_creates_new_version(spark):
    exports = [(4, "1000"), (1, "1000"), (2, "1000"), (3, "9000"), (3, "2000")]
    lines_df = lines(
        spark,
        *(
            line(line_id, record(1, code), day)
            for line_id, (day, code) in enumerate(exports)
        )
    )
    assert_rows_equal(
        deliveries.build_place_history(lines_df, [POSTAL_CODE]).drop(
            "brand", "placeid"
        ),
        [
            (1, march_datetime(1), march_datetime(3), "1000"),
            (2, march_datetime(3), march_datetime(4), "2000"),
            (3, march_datetime(4), None, "1000"),
        ],
    )


def test_line_is_stale_only_if_newer_export_arrived_strictly_earlier(spark):
    lines_df = lines(
        spark,
        (1, "A", "on time", march_datetime(2), march_datetime(2), '{"placeId": 1}'),
        (2, "A", "tied", march_datetime(1), march_datetime(2), '{"placeId": 1}'),
        (3, "A", "late", march_datetime(1), march_datetime(3), '{"placeId": 1}'),
        (4, "A", "late", march_datetime(1), march_datetime(3), '{"placeId": 2}'),
        (5, "A", "late", march_datetime(1), march_datetime(3), None),
    )
    assert_rows_equal(
        deliveries.audit_files(lines_df).drop("brand"),
        [
            ("on time", 1, 1, 1, 0, 0),
            ("tied", 1, 1, 1, 0, 86400),
            ("late", 3, 2, 2, 1, 2 * 86400),
        ],
    )
