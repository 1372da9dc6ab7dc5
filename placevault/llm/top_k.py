"""Exact top-k inner products by the three-phase uniform threshold method (Cao and Wang, 2004).

The dimensions are split round-robin into m slices. For each query and block of rows, every slice
yields a list of partial scores, and a row's score is the sum of its m entries.

1. The top rows of each list are scored exactly. Their k-th best score is a safe cutoff.
2. The cutoffs are broadcast. A row that reaches a cutoff has an entry of at least cutoff / m, so
   only entries above a uniform threshold are considered. Substituting the threshold for the other
   entries gives an upper bound on a row's score, and rows bounded below the cutoff are pruned.
3. The remaining rows are scored exactly and ranked.

All partial scores of a row are computed in one task, so the vectors are never shuffled. No task
emits more than k rows per query in any phase, regardless of duplicates or ties.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
    when,
)

from placevault.llm.frames import materialize
from placevault.llm.sharding import iter_broadcast_shards

_N_LISTS = 4
_BLOCK_ROWS = 2048
_BLOCK_QUERIES = 256
# Keeps scores and their upper bounds well within the range of a long.
_MAX_SQUARED_LENGTH = 2**61
_NO_CUTOFF = -(2**62)
_MAX_EXACT_DOUBLE = 2**52


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``; non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < float("inf"), floor(x * scale)))


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_bytes: int = 2**25
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. A query never matches its own
    id, and ties go to the smaller id. Shorter vectors are zero-padded. A row is excluded if its
    id, its vector or a component is null, or if its squared norm is 2^61 or more, which could
    overflow a score. Duplicate rows are treated as separate candidates and separate queries.

    Queries are broadcast in shards of about ``shard_bytes``; each shard scans ``vectors`` twice.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df = materialize(_filter_valid_vectors(vectors))
    shards = iter_broadcast_shards(
        _filter_valid_vectors(queries), 8 * size("vector") + 32, shard_bytes
    )
    return reduce(
        DataFrame.union,
        (materialize(_search_shard(vectors_df, shard, k)) for shard in shards),
    )


@dataclass(frozen=True)
class _Queries:
    """A shard of queries, each with the cutoff score and tie-break id a row must match or beat."""

    ids: np.ndarray
    vectors: np.ndarray
    cutoffs: np.ndarray
    cutoff_ids: np.ndarray

    def __getitem__(self, index: slice) -> "_Queries":
        return _Queries(*(field[index] for field in vars(self).values()))


# Maps queries, row ids and partial score lists to a mask of (query, row) pairs to score exactly.
_CandidateSelector = Callable[[_Queries, np.ndarray, np.ndarray], np.ndarray]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_length = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_df.filter(isnotnull("vec_id") & (squared_length < _MAX_SQUARED_LENGTH))


def _search_shard(vectors_df: DataFrame, shard: pa.Table, k: int) -> DataFrame:
    def rank_candidates(queries: _Queries, selection: _CandidateSelector) -> DataFrame:
        candidates_df = vectors_df.mapInArrow(
            partial(_scan, queries, selection, k),
            "query long, query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        return candidates_df.withColumn("rank", row_number().over(rank_window))

    no_cutoffs = np.full(len(shard), _NO_CUTOFF)
    queries = _Queries(
        shard["vec_id"].to_numpy(),
        _to_padded_matrix(shard["vector"]),
        no_cutoffs,
        no_cutoffs,
    )
    kth_best = (
        rank_candidates(queries, partial(_select_initial_candidates, k))
        .filter(col("rank") == k)
        .toArrow()
    )

    cutoffs = no_cutoffs.copy()
    cutoff_ids = no_cutoffs.copy()
    cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
    cutoff_ids[kth_best["query"].to_numpy()] = kth_best["vec_id"].to_numpy()
    ranked_df = rank_candidates(
        replace(queries, cutoffs=cutoffs, cutoff_ids=cutoff_ids), _select_by_upper_bound
    )
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_initial_candidates(
    k: int, queries: _Queries, ids: np.ndarray, lists: np.ndarray
) -> np.ndarray:
    """Select the top rows of each list, plus the smallest ids because they win ties.

    Takes k + 1 of each, since one may be the query itself.
    """
    depth = min(k + 1, len(ids))
    selected = np.zeros(lists.shape[1:], bool)
    selected[:, np.argsort(ids)[:depth]] = True
    for scores in lists:
        np.put_along_axis(
            selected, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return selected


def _select_by_upper_bound(
    queries: _Queries, ids: np.ndarray, lists: np.ndarray
) -> np.ndarray:
    """Select the rows whose upper bound matches or beats the cutoff."""
    cutoffs = queries.cutoffs[:, None]
    # Halving the highest safe threshold includes more entries, which gives much tighter bounds.
    threshold = np.minimum(cutoffs, cutoffs // 2) // _N_LISTS
    bounds = np.maximum(lists, threshold - 1).sum(axis=0)
    return (bounds > cutoffs) | (bounds == cutoffs) & (
        ids <= queries.cutoff_ids[:, None]
    )


def _scan(
    queries: _Queries,
    selection: _CandidateSelector,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top k selected rows for each query, with exact scores."""
    query_starts = range(0, len(queries.ids), _BLOCK_QUERIES)
    top_k = {query_start: np.empty((3, 0), np.int64) for query_start in query_starts}
    for batch in batches:
        for row_start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(row_start, _BLOCK_ROWS)
            ids = block["vec_id"].to_numpy()
            vectors = _to_padded_matrix(block["vector"], queries.vectors.shape[1])
            for query_start in query_starts:
                query_block = queries[query_start : query_start + _BLOCK_QUERIES]
                lists = _compute_partial_scores(query_block.vectors, vectors)
                query_idx, row_idx = np.nonzero(
                    selection(query_block, ids, lists)
                    & (ids != query_block.ids[:, None])
                )
                scored = np.stack(
                    [
                        query_start + query_idx,
                        ids[row_idx],
                        lists[:, query_idx, row_idx].sum(axis=0),
                    ]
                )
                top_k[query_start] = _top_k_per_query(
                    np.hstack([top_k[query_start], scored]), k
                )
    for query_idx, vec_id, score in top_k.values():
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": queries.ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )


def _compute_partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute partial scores indexed by list, query and row.

    Uses doubles, which are much faster, whenever they can represent the scores exactly.
    """
    score_bound = (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    )
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE else np.int64
    lists = np.empty((_N_LISTS, len(queries), len(vectors)), np.int64)
    for i in range(_N_LISTS):
        lists[i] = (
            queries[:, i::_N_LISTS].astype(dtype)
            @ vectors[:, i::_N_LISTS].astype(dtype).T
        )
    return lists


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = candidates
    candidates = candidates[:, np.lexsort([vec_id, -score, query_idx])]
    return candidates[
        :, np.arange(len(query_idx)) - np.searchsorted(candidates[0], candidates[0]) < k
    ]


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
