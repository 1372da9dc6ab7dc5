"""Test the packing order against brute-force scoring of all unused documents for each seed."""

import random

import numpy as np
import pytest

from placevault.llm.neighbours import NeighbourIndex, greedy_order


def build_index(docs):
    postings = [(n, *posting) for n, doc in enumerate(docs) for posting in doc.items()]
    return NeighbourIndex(len(docs), *np.array(postings, np.int32).reshape(-1, 3).T)


def reference_order(docs, lengths, window_offset, window_size):
    unused, query = list(range(len(docs))), {}
    while unused:
        scores = [sum(docs[n].get(term, 0) for term in query) for n in unused]
        best_doc = unused.pop(scores.index(max(scores)))
        yield best_doc
        n_full_windows, window_offset = divmod(
            window_offset + lengths[best_doc], window_size
        )
        if n_full_windows or not max(scores):
            query = docs[best_doc]


@pytest.mark.parametrize(
    "n_docs, most_terms", [(1, 0), (5, 0), (7, 3), (300, 2), (300, 120)]
)
def test_greedy_order_fills_windows_with_best_unused_neighbours(n_docs, most_terms):
    rng = random.Random(n_docs)
    term_counts = [rng.randint(0, most_terms) for _ in range(n_docs)]
    docs = [
        {int(2000 ** rng.random()): rng.randint(1, 4) for _ in range(n)}
        for n in term_counts
    ]
    lengths = [rng.choice([1, 5, 20, 300]) for _ in docs]
    order = greedy_order(build_index(docs), lengths, 17, 100)
    assert list(order) == list(reference_order(docs, lengths, 17, 100))


def test_lowest_impact_term_of_long_seed_still_matches_neighbour():
    high_impact_terms = dict.fromkeys(range(100), 9)
    docs = [high_impact_terms | {100: 1}, {200: 9}, {100: 1}, high_impact_terms]
    assert list(greedy_order(build_index(docs), [1, 1, 1, 1], 0, 10)) == [0, 3, 2, 1]
