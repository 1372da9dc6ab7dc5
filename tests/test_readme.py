"""Tests that the README example runs and every query is listed. The record is synthetic."""

import re
from pathlib import Path

from placevault.plans.registry import discover_queries
from tests.support.places import STREET_NAME, record, write_json_lines
from tests.support.rows import assert_rows_equal

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_example_runs(spark, tmp_path):
    write_json_lines(tmp_path / "feeds", a=[record(1)])
    namespace = {"spark": spark, "root": tmp_path}
    exec(re.search("```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    result_df = namespace["clear"].select(
        "address.streetname", "province", "handoverservices_numeric"
    )
    assert_rows_equal(result_df, [(STREET_NAME, "Brussel", 0.0)])


def test_readme_lists_every_query():
    assert [name for name in discover_queries() if f"`{name}`" not in README] == []
