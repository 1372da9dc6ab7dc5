"""Test threshold-based top-k search against brute-force scoring of all pairs."""

import random

import pytest
from pyspark.sql.functions import col, lit

from placevault.llm.top_k import quantise, top_k_inner_products
from tests.support.rows import assert_rows_equal, evaluate_expression, table


def vectors(spark, rows):
    return table(spark, "vec_id long, vector array<long>", rows).withColumn(
        "score", lit("x")
    )


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def random_rows(n_rows, dim, low, high):
    rng = random.Random(dim)
    ids = rng.sample(range(10 * n_rows), n_rows)
    return [(vec_id, [rng.randint(low, high) for _ in range(dim)]) for vec_id in ids]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(random_rows(5000, 18, -100, 100), id="several blocks"),
        pytest.param(random_rows(900, 5, -1, 1), id="ties and copies"),
        pytest.param(random_rows(200, 6, 2**28, 2**28 + 3), id="beyond doubles"),
        pytest.param(random_rows(3, 2, -5, 5), id="fewer than k"),
    ],
)
def test_top_k_matches_brute_force(spark, rows):
    query_rows = [
        *rows[:30],
        (-1, [0] * len(rows[0][1])),
        (-2, [-x for x in rows[0][1]]),
    ]
    result_df = top_k_inner_products(vectors(spark, rows), vectors(spark, query_rows))
    assert_rows_equal(result_df, brute_force_top_k(rows, query_rows, 5))


def test_top_k_across_multiple_query_shards_and_tasks(spark, nothing_is_small):
    rows = random_rows(600, 4, -9, 9)
    result_df = top_k_inner_products(
        vectors(spark, rows), vectors(spark, rows), k=2, shard_bytes=20_000
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, rows, 2))


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [-1, -1, 7, 7, 7]),
        (4, [5]),
        (4, [6, 6]),
    ]
    df = vectors(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62, 1])]
    )
    assert_rows_equal(
        top_k_inner_products(df, df, k=3), brute_force_top_k(valid_rows, valid_rows, 3)
    )
    assert top_k_inner_products(df, df.limit(0)).collect() == []
    assert top_k_inner_products(df.limit(0), df).collect() == []


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [([0.5, -0.001, float("nan"), float("-inf"), None],), (None,)]
    expected = [[128, -1, None, None, None], None]
    assert (
        evaluate_expression(spark, quantise(col("v")), "v array<float>", rows)
        == expected
    )
