"""Test that lookup joins match a plain join and stay balanced under key skew."""

import pytest
from pyspark.sql.functions import col

from placevault.operators.joins import lookup_join, bloom_semi_join
from tests.support.execution import largest_task_share, get_query_plan
from tests.support.rows import assert_rows_equal

N_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have join key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(N_ROWS, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    """Return a lookup table of all odd keys, typed as int rather than the bigint used in `rows`."""
    return spark.range(1, N_ROWS, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, how, nothing_is_small):
    assert_rows_equal(
        lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_tasks(rows, lookup, nothing_is_small):
    assert largest_task_share(rows.join(lookup, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(rows, lookup, ["key"])) < 1 / 4


def test_hot_key_in_single_partition_is_salted_by_other_columns(
    rows, lookup, nothing_is_small
):
    joined_df = lookup_join(
        rows.repartition(2, "key"), lookup, ["key"], split_by=["id"]
    )
    assert largest_task_share(joined_df) < 1 / 6


def test_lookup_is_broadcast_only_below_threshold(rows, lookup, set_conf):
    assert "hashpartitioning" not in get_query_plan(lookup_join(rows, lookup, ["key"]))
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "Broadcast" not in get_query_plan(lookup_join(rows, lookup, ["key"]))


def test_uniformly_distributed_keys_are_not_salted(rows, lookup, nothing_is_small):
    uniform_df = rows.withColumn("key", col("id"))
    assert "explode" not in get_query_plan(lookup_join(uniform_df, lookup, ["key"]))


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(
    spark, lookup, nothing_is_small
):
    batch_df = spark.range(0, 3000, 3).toDF("key")
    retained_keys = {
        key for key, _ in bloom_semi_join(lookup, batch_df, ["key"]).collect()
    }
    assert retained_keys >= set(range(3, 3000, 6)) and len(retained_keys) < 510
