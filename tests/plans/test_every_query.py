"""Tests for invariants shared by all registered queries."""

import pyarrow.parquet as pq
import pytest

from placevault.plans.registry import discover_queries
from tests.support.odd_tables import write_edge_case_tables

QUERIES = discover_queries()

# Expected row counts for queries that return a fixed set of rows, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_profile": 1,
    "published_table_report": 1,
    "reidentification_risk": 4,
    "stage_row_counts": 5 * 6,
    "field_coverage": 5 * 28,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-tables")
    write_edge_case_tables(data_dir)
    for path in data_dir.iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), path)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    assert len(
        QUERIES[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
