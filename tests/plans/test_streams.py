"""Tests for streaming deduplication, where SQL cannot specify which duplicate line is kept."""

from placevault.plans import streams
from tests.support.ciphers import sha256_hex
from tests.support.rows import assert_rows_equal, frozen, pick, collect_dicts


def test_stream_dedup_lines(spark, tables):
    input_lines = {
        (*pick(row, "brand exported_at"), sha256_hex(row["payload"]), row["line_id"])
        for row in tables["delivery_lines"]
        if row["payload"] is not None
    }
    result = streams.stream_dedup_lines(spark, tables.folder)
    assert_rows_equal(result.drop("line_id"), {line[:3] for line in input_lines})
    assert set(map(frozen, collect_dicts(result))) <= input_lines
