"""Test neighbour selection across lanes against brute-force scoring of all unused documents."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from placevault.llm import arrays, lanes
from placevault.llm.lanes import Candidates, IndexShard


@pytest.mark.parametrize(
    "n_best, seeds_at_once", [(1, 8), (3, 8), (3, 1000), (1000, 1000)]
)
def test_each_step_selects_best_unused_document_across_shards(
    monkeypatch, n_best, seeds_at_once
):
    rng = np.random.default_rng(0)
    doc_term_mask = rng.random((600, 900)) < 0.7 / np.arange(1, 901)
    impacts = np.float32(doc_term_mask * rng.integers(1, 9, doc_term_mask.shape))
    impacts[::7], impacts[::11] = impacts[1], 0
    lengths = rng.choice([1, 5, 20, 300], 600)
    selections = []

    def build_shard(docs):
        shard_impacts = impacts[docs]
        return IndexShard.of(
            docs, *np.nonzero(shard_impacts), shard_impacts[shard_impacts > 0]
        )

    shards = [build_shard(docs) for docs in np.array_split(np.arange(600), 4)]

    def search(seeds, unused):
        queries = np.nonzero(impacts[seeds])[1], arrays.lengths_to_offsets(
            (impacts[seeds] > 0).sum(axis=1)
        )
        active_shards = [shard for shard in shards if unused[shard.docs].any()]
        return Candidates.merged(
            [
                shard.search(*queries, unused[shard.docs], n_best)
                for shard in active_shards
            ]
        )

    class RecordingList(list):
        def append(self, doc):
            super().append(doc)
            selections.append((self[0], doc))

    monkeypatch.setattr(lanes, "SEEDS_AT_ONCE", seeds_at_once)
    monkeypatch.setattr(
        lanes, "_Lane", lambda lane_cls=lanes._Lane: lane_cls(RecordingList())
    )
    chains = lanes.fill_lanes(search, lengths, 100)
    assert len(chains) > 1 and sorted(np.concatenate(chains)) == list(range(600))

    unused, lane_states = np.ones(600, bool), {}
    for lane, doc in selections:
        query, window_offset = lane_states.get(lane, (np.zeros(900), 0))
        scores = impacts @ (query > 0) * unused
        assert scores[doc] == scores.max()
        n_full_windows, window_offset = divmod(window_offset + lengths[doc], 100)
        lane_states[lane] = (
            impacts[doc] if n_full_windows or not scores[doc] else query
        ), window_offset
        unused[doc] = False


def test_search_with_long_seeds_is_exact_and_uses_less_memory_than_its_input():
    rng = np.random.default_rng(0)
    doc_term_mask = rng.random((200, 50_000)) < 1 / np.arange(1, 50_001)
    impacts = np.float32(doc_term_mask * rng.integers(1, 9, doc_term_mask.shape))
    shard = IndexShard.of(
        np.arange(200), *np.nonzero(doc_term_mask), impacts[doc_term_mask]
    )
    query_term_mask = rng.random((100, 50_000)) < 0.1
    terms = np.tile(np.int32(np.nonzero(query_term_mask)[1]), 30)
    term_offsets = arrays.lengths_to_offsets(np.tile(query_term_mask.sum(axis=1), 30))

    tracemalloc.start()
    try:
        candidates = shard.search(terms, term_offsets, np.ones(200, bool), 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    scores = np.tile(query_term_mask @ impacts.T, (30, 1))
    assert (
        candidates.scores == np.take_along_axis(scores, candidates.docs, axis=1)
    ).all()
    assert (np.sort(candidates.scores) == np.sort(scores)[:, -5:]).all()
    assert peak_bytes < terms.nbytes


def check_shard_search(impacts, query_term_mask, unused, n_best):
    """Assert that a shard search matches the dense matrix product of all seeds and documents."""
    shard = IndexShard.of(
        np.arange(len(impacts)), *np.nonzero(impacts), impacts[impacts > 0]
    )
    queries = np.nonzero(query_term_mask)[1], arrays.lengths_to_offsets(
        query_term_mask.sum(axis=1)
    )
    candidates = shard.search(*queries, unused[shard.docs], n_best)
    scores = query_term_mask @ impacts.T
    top_scores = np.sort(scores[:, unused])[:, -n_best:]
    assert unused[candidates.docs].all() and np.diff(np.sort(candidates.docs)).all()
    assert (
        candidates.scores == np.take_along_axis(scores, candidates.docs, axis=1)
    ).all()
    assert (np.sort(candidates.scores) == top_scores).all()
    assert (candidates.floor == top_scores[:, 0] * (unused.sum() > n_best)).all()


def test_frequent_terms_of_minority_languages_avoid_per_match_scatter_add():
    rng = np.random.default_rng(0)
    same_language_mask = np.arange(3000)[:, None] % 6 == np.arange(600) % 6
    doc_term_mask = rng.random(same_language_mask.shape) < np.where(
        same_language_mask, 0.25, 0.002
    )
    doc_term_mask[:, 0] = rng.random(3000) < 0.5
    impacts = np.float32(doc_term_mask * rng.integers(1, 9, doc_term_mask.shape))
    unused = np.arange(3000) >= 900

    with mock.patch.object(np, "add", wraps=np.add) as mock_add:
        check_shard_search(impacts, doc_term_mask[~unused], unused, 20)
    n_matches = doc_term_mask[unused].sum(axis=0) @ doc_term_mask[~unused].sum(axis=0)
    assert (
        0
        < sum(len(call.args[1]) for call in mock_add.at.call_args_list)
        < n_matches / 4
    )


@pytest.mark.parametrize(
    "n_docs, n_seeds, n_best", [(1, 1, 1), (200, 256, 70), (70, 255, 1000)]
)
@pytest.mark.parametrize("held, asked", [(0, 0.3), (0.3, 0), (1, 1), (0.3, 0.3)])
def test_search_is_exact_with_small_batch_sizes(
    monkeypatch, n_docs, n_seeds, n_best, held, asked
):
    monkeypatch.setattr(lanes, "_TERMS_AT_ONCE", 2000)
    monkeypatch.setattr("placevault.llm.seed_scores._MATRIX_CELLS", 500)
    monkeypatch.setattr("placevault.llm.seed_scores._SCORES_AT_ONCE", 3000)
    rng = np.random.default_rng(0)
    impacts = np.float32(rng.random((n_docs, 40)) < held)
    query_term_mask = rng.random((n_seeds, 40)) < asked
    check_shard_search(impacts, query_term_mask, np.arange(n_docs) % 5 != 1, n_best)


def test_ranking_returns_only_guaranteed_neighbours_and_flags_truncation():
    scores = np.float32([[1, 5, 5, 2], [1, 5, 3, 2], [0, 0, 4, 0], [0, 0, 0, 0]])
    candidates = Candidates(
        np.tile(np.arange(4), (4, 1)), scores, np.float32([0, 3, 0, 0])
    )
    docs, has_more = candidates.ranking(np.arange(6, 10), 3)
    assert docs.tolist() == [[1, 2, 3], [1, 2, 7], [2, 8, 8], [9, 9, 9]]
    assert has_more.tolist() == [True, True, False, False]
