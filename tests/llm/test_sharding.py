"""Test shard assignment against a local prefix-sum reference implementation."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from placevault.llm.sharding import (
    assign_shards,
    line_size_bytes,
    iter_broadcast_shards,
    write_shards,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support.rows import assert_rows_equal

ROWS = [(n, prose(n, 1 + n * 37 % 90)) for n in range(300)]


def size(text):
    return len((text or "").encode()) + 1


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_assigns_rows_to_shards_by_midpoint_byte_offset(
    spark, nothing_is_small, n_shards
):
    rows = ROWS + make_edge_case_rows(2000) + [(150, "tie")] * 150
    docs_df = make_documents_df(spark, rows, "shard", "_size", "_row")
    sharded_df = assign_shards(docs_df, n_shards, line_size_bytes(), ["doc_id", "text"])

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] is not None, row[1]))
    end_offsets = list(accumulate(size(text) for _, text in rows))
    shard_ids = [
        (2 * e - size(t)) * n_shards // (2 * end_offsets[-1])
        for e, (_, t) in zip(end_offsets, rows)
    ]
    positions = [i - shard_ids.index(shard_id) for i, shard_id in enumerate(shard_ids)]
    expected = [
        (*row, shard_id, "_size", "_row", pos)
        for row, shard_id, pos in zip(rows, shard_ids, positions)
    ]
    assert_rows_equal(sharded_df, expected)


def test_written_shards_are_complete_sorted_and_balanced(spark, tmp_path):
    write_shards(make_documents_df(spark, ROWS[::-1]), f"{tmp_path}/out", 4)
    shards = [
        pq.ParquetFile(path).read() for path in sorted(tmp_path.glob("out/*/*.parquet"))
    ]
    assert [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ] == list(range(300))
    sizes = [sum(map(size, shard["text"].to_pylist())) for shard in shards]
    assert len(sizes) == 4
    assert max(abs(shard_size - sum(sizes) / 4) for shard_size in sizes) < max(
        size(text) for _, text in ROWS
    )


def test_broadcast_shards_cover_all_rows_with_bounded_size(spark):
    shards = list(
        iter_broadcast_shards(make_documents_df(spark, ROWS), line_size_bytes(), 30_000)
    )
    assert_rows_equal([row for shard in shards for row in shard.to_pylist()], ROWS)
    assert max(sum(map(size, shard["text"].to_pylist())) for shard in shards) < 31_000


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert (
        assign_shards(
            make_documents_df(spark, []), 3, line_size_bytes(), ["doc_id"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(make_documents_df(spark, []), 0, lit(1), ["doc_id"])
