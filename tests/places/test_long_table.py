"""Tests for the I/O cost of building long-table blocks from feeds. All records are synthetic."""

from placevault.places import long_table
from placevault.runtime.scratch import ScratchDir
from tests.support.execution import records_moved
from tests.support.places import make_feed_df, record
from tests.support.rows import assert_rows_equal


def test_only_potential_duplicates_are_read_a_third_time(spark):
    overlapping_record = record(0, handoverServices=["PICKUP", "LOCKER"])
    with ScratchDir(spark) as scratch:
        feed_df = scratch.materialise(
            make_feed_df(spark, overlapping_record, *map(record, range(500)))
        )
        with records_moved(spark) as metrics:
            blocks_df = long_table.build_classic_blocks({"A": feed_df}, scratch)
        assert metrics["read"] < 2 * 500 + 20
        assert not set(blocks_df.inputFiles()) & set(feed_df.inputFiles())
        expected = [(0, ["LOCKER"]), *((n, ["PICKUP"]) for n in range(500))]
        assert_rows_equal(blocks_df.select("placeid", "handoverservices"), expected)
