"""Tests for string, array, date, time and coordinate expressions, with ANSI mode on and off."""

from datetime import datetime
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from placevault.functions import arrays, dates, digests, flags, geo, text
from tests.support.rows import evaluate_expression


@pytest.fixture(autouse=True, params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def assert_cases(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    cases = {None: True, "": True, "  ": True, "\t": False, "\xa0": False, " a": False}
    assert_cases(spark, text.is_blank("v"), "v string", cases)


def test_parse_digits_accepts_only_ascii_digits(spark):
    invalid_values = (
        None,
        "",
        "n/a",
        "+1",
        "-1",
        "1.0",
        "1 0",
        "10\n",
        "１０",
        "9" * 30,
    )
    cases = {
        "1000": 1000,
        " 0999 ": 999,
        "0" * 30 + "7": 7,
        **dict.fromkeys(invalid_values),
    }
    assert_cases(spark, text.parse_digits("v"), "v string", cases)


def test_match_form_trims_and_lowercases(spark):
    assert_cases(
        spark, text.match_form("v"), "v string", {" ÉÉN\t": "één\t", " ": None}
    )


def test_distinct_labels_preserves_order_and_padding(spark):
    label_lists = [["b", "", " ", None, " a", "b", "\t"], [], None]
    result = evaluate_expression(
        spark, arrays.distinct_labels("v"), "v array<string>", label_lists
    )
    assert result == [["b", " a", "\t"], [], None]


def test_array_helpers_handle_null_arrays_and_elements(spark):
    expression = struct(
        arrays.length("v"), arrays.has_entries("v"), arrays.contains_label("v", "a")
    )
    result = evaluate_expression(
        spark, expression, "v array<string>", [None, [], [None], [None, "a"]]
    )
    assert [tuple(row.values()) for row in result] == [
        (None, False, False),
        (0, False, False),
        (1, True, False),
        (2, True, True),
    ]


def test_exploded_row_count_treats_empty_or_null_array_as_one_row(spark):
    rows = [([1, 2], [1, 2, 3]), ([1, 2], []), (None, None)]
    schema = "a array<int>, b array<int>"
    assert evaluate_expression(
        spark, arrays.exploded_row_count("a", "b"), schema, rows
    ) == [6, 2, 1]


@given(
    st.lists(st.lists(st.tuples(st.integers(-9, 30), st.integers(0, 9))), min_size=20)
)
def test_covered_length_counts_overlaps_once(spark, interval_specs):
    intervals = [
        [(start, start + size) for start, size in pairs] for pairs in interval_specs
    ]
    schema = "v array<struct<start: int, stop: int>>"
    expected = [
        len({point for pair in pairs for point in range(*pair)}) for pairs in intervals
    ]
    assert (
        evaluate_expression(spark, arrays.covered_length("v"), schema, intervals)
        == expected
    )


def test_parse_epoch_day_accepts_only_valid_iso_dates(spark):
    valid_dates = ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    invalid_dates = (
        None,
        "2025-02-29",
        "0000-01-01",
        "2025-3-4",
        "03/03/2025",
        "2025-03-04 ",
        "2025",
    )
    cases = {day: day for day in valid_dates} | dict.fromkeys(invalid_dates)
    assert_cases(
        spark,
        dates.format_epoch_day(dates.parse_epoch_day(col("v"))),
        "v string",
        cases,
    )


def test_minute_of_day_accepts_only_valid_times(spark):
    cases = {
        0: 0,
        859: 539,
        2400: 1440,
        **dict.fromkeys((None, 860, 2401, -100, 2**63 - 1)),
    }
    assert_cases(spark, dates.minute_of_day(col("v")), "v bigint", cases)


def test_is_usable_position_rejects_invalid_and_placeholder_coordinates(spark):
    invalid_positions = [
        (0.0, -0.0),
        (90.1, 4.0),
        (50.0, 180.1),
        (None, 4.0),
        (float("nan"), 4.0),
    ]
    cases = {
        (-90.0, 180.0): True,
        (0.0, 4.0): True,
        **dict.fromkeys(invalid_positions, False),
    }
    assert_cases(
        spark, geo.is_usable_position(col("a"), col("b")), "a double, b double", cases
    )


def test_grid_cell_index_rounds_toward_negative_infinity(spark):
    assert_cases(
        spark,
        geo.grid_cell_index(col("v"), 100),
        "v double",
        {50.129: 5012, -0.001: -1},
    )


def test_sha256_hex_hashes_utf8_bytes(spark):
    cases = {
        None: None,
        **{value: sha256(value.encode()).hexdigest() for value in ("", " é")},
    }
    assert_cases(spark, digests.sha256_hex("v"), "v string", cases)


def test_fingerprint_distinguishes_values_nulls_and_microseconds(spark):
    string_pairs = [
        ("ab", ""),
        ("a", "b"),
        ("a", None),
        (None, "a"),
        ("", None),
        (None, None),
    ]
    rows = [
        (*pair, datetime(2025, 3, 3, microsecond=n))
        for pair in string_pairs
        for n in (1, 2)
    ]
    schema = "a string, b string, t timestamp_ntz"
    assert len(
        set(
            evaluate_expression(spark, digests.fingerprint("a", "b", "t"), schema, rows)
        )
    ) == len(rows)


def test_true_condition_names_preserves_order(spark):
    names = flags.true_condition_names({"second": col("b"), "first": col("a")})
    cases = {
        (True, True): ["second", "first"],
        (True, None): ["first"],
        (False, False): [],
    }
    assert_cases(spark, names, "a boolean, b boolean", cases)
