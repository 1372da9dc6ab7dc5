"""Pack many context windows at once with the top unused BM25 neighbours from a sharded index.

A lane is a sequence of windows, each seeded by the document that overflowed the previous one. The
seeds of all lanes are sent to every shard as one query batch, and the shards' top unused documents
are merged. Lanes then select documents in round-robin order. A candidate is guaranteed if no
document outside the results can outscore it. A lane whose guaranteed candidates have all been used
retries in the next batch, so each selection is the best document still unused at that point.
"""

from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from placevault.llm import arrays, bm25
from placevault.llm.seed_scores import Postings, SeedBlock, families

# These two limits bound the memory used per search. Any excess is deferred to the next search.
SEEDS_AT_ONCE = 2**12
CANDIDATES_AT_ONCE = 2**23
_WINDOWS_PER_LANE = 16
_TERMS_AT_ONCE = 2**22
_ROWS_PER_BATCH = 32
# Bit width of a non-negative float32, excluding the sign bit.
_SCORE_BITS = 31


class Candidates(NamedTuple):
    """Candidate documents and scores, one row per seed. No other document scores above ``floor``."""

    docs: np.ndarray
    scores: np.ndarray
    floor: np.ndarray

    @classmethod
    def merged(cls, shard_results: Sequence[Self]) -> Self:
        """Merge the candidates that several shards returned for the same seeds."""
        docs, scores, floors = zip(*shard_results)
        return cls(np.hstack(docs), np.hstack(scores), np.max(floors, axis=0))

    @classmethod
    def from_ranking(cls, docs: np.ndarray, has_more: np.ndarray) -> Self:
        """Build candidates from :meth:`ranking` output. Lanes break score ties by position."""
        return cls(docs, np.broadcast_to(True, docs.shape), has_more)

    def ranking(self, seeds: np.ndarray, top_k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``top_k`` guaranteed neighbours per seed, best first, and a has-more flag.

        Short rows are padded with their own seed, which is already used by the time the row is read.
        """
        # Non-negative floats sort in the same order as their bit patterns, and integers sort much faster.
        keys = -np.int64(np.float32(self.scores).view(np.int32)) << 32
        order = np.sort(keys + np.arange(keys.shape[1]))[:, :top_k] & 2**32 - 1
        n_guaranteed = ((self.scores >= self.floor[:, None]) & (self.scores > 0)).sum(
            axis=1
        )
        docs = np.take_along_axis(
            self.docs, order[:, : max(n_guaranteed.max(), 1)], axis=1
        )
        padded = np.where(
            np.arange(docs.shape[1]) < n_guaranteed[:, None], docs, seeds[:, None]
        )
        return padded.astype(docs.dtype), (self.floor > 0) | (n_guaranteed > top_k)


class IndexShard(NamedTuple):
    """An inverted index shard with postings sorted by term. ``holders`` are indices into ``docs``.

    Documents are grouped by family and sorted by descending total impact within each, so a search
    finds its highest scores early.
    """

    docs: np.ndarray
    families: np.ndarray
    terms: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls,
        docs: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> Self:
        """Build an inverted index from unsorted postings."""
        family_ids = families(len(docs), doc_indices, terms)
        order = np.lexsort((-np.bincount(doc_indices, impacts, len(docs)), family_ids))
        doc_positions = np.argsort(order).astype(np.min_scalar_type(len(docs)))
        term_order = bm25.count_pairs(terms, np.arange(len(terms)))[1]
        distinct_terms, doc_freqs = np.unique(terms, return_counts=True)
        postings = doc_positions.take(doc_indices[term_order]), impacts[term_order]
        return cls(
            docs[order],
            family_ids[order],
            distinct_terms,
            np.int32(doc_freqs),
            *postings,
        )

    def search(
        self,
        terms: np.ndarray,
        term_offsets: np.ndarray,
        unused: np.ndarray,
        top_k: int,
    ) -> Candidates:
        """Return the ``top_k`` unused documents per seed, querying with all its distinct terms.

        ``unused`` is a boolean mask over ``docs``.
        """
        docs = self.docs[unused]
        postings = self._postings_of(unused)
        n_terms = int(max(terms.max(initial=0), self.terms.max(initial=0))) + 1
        query_lengths, results = np.diff(term_offsets), []
        min_query_size = -(-_TERMS_AT_ONCE // _TopKAccumulator.most_seeds(len(docs)))
        for batch in arrays.slices_by_size(
            np.maximum(query_lengths, min_query_size), _TERMS_AT_ONCE
        ):
            batch_terms = terms[term_offsets[batch.start] : term_offsets[batch.stop]]
            block = SeedBlock(batch_terms, query_lengths[batch], n_terms)
            top_docs = _TopKAccumulator(batch.stop - batch.start, len(docs), top_k)
            for family in arrays.equal_key_slices(self.families[unused]):
                for scores in block.scores(postings.of(family)):
                    top_docs.offer(scores)
            doc_indices, scores = top_docs.result()
            results.append((docs[doc_indices], scores))
        top_docs, scores = map(np.concatenate, zip(*results))
        return Candidates(top_docs, scores, scores[:, -1] * (len(docs) > top_k))

    def _postings_of(self, doc_mask: np.ndarray) -> Postings:
        posting_indices = np.flatnonzero(doc_mask.take(self.holders))
        doc_indices = self.holders.take(posting_indices)
        posting_indices = posting_indices.take(np.argsort(doc_indices, kind="stable"))
        offsets = arrays.lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(doc_mask))[doc_mask]
        )
        terms = np.repeat(self.terms, self.n_holders).take(posting_indices)
        return Postings(terms, self.impacts.take(posting_indices), offsets)


class _TopKAccumulator:
    """Track the top-k documents per seed, breaking ties in favour of earlier documents.

    Seed, score and document are packed into one integer that sorts by seed, then descending score.
    """

    def __init__(self, n_seeds: int, n_docs: int, top_k: int) -> None:
        self._n_best = min(top_k, n_docs)
        self._doc_bits = n_docs.bit_length()
        self._seeds = np.arange(n_seeds, dtype=np.int64) << _SCORE_BITS + self._doc_bits
        self._floor = np.full(n_seeds, -1, np.float32)
        self._keys, self._n_offered = [], 0

    @staticmethod
    def most_seeds(n_docs: int) -> int:
        return 2 ** (63 - _SCORE_BITS - n_docs.bit_length())

    def offer(self, scores: np.ndarray) -> None:
        """Add a score matrix with one row per new document and one column per seed."""
        for start in range(0, len(scores), _ROWS_PER_BATCH):
            rows = scores[start : start + _ROWS_PER_BATCH]
            flat_indices = np.flatnonzero(rows > self._floor)
            doc_indices = flat_indices // len(self._seeds)
            keys = (
                np.int64(rows.take(flat_indices).view(np.int32) ^ 2**_SCORE_BITS - 1)
                << self._doc_bits
            )
            keys += self._seeds.take(flat_indices - doc_indices * len(self._seeds))
            self._keys.append(keys + doc_indices + self._n_offered)
            self._n_offered += len(rows)
            if sum(map(len, self._keys)) >= 2 * self._n_best * len(self._seeds):
                self._floor = self._scores_of(self._keep_best()[:, -1])

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's top documents, indexed by insertion order, and their scores."""
        keys = self._keep_best()
        return keys & 2**self._doc_bits - 1, self._scores_of(keys)

    def _keep_best(self) -> np.ndarray:
        keys = np.concatenate(self._keys)
        keys.sort()
        top_keys = keys.take(
            np.searchsorted(keys, self._seeds)[:, None] + np.arange(self._n_best)
        )
        self._keys = [top_keys.ravel()]
        return top_keys

    def _scores_of(self, keys: np.ndarray) -> np.ndarray:
        return np.int32(~keys >> self._doc_bits & 2**_SCORE_BITS - 1).view(np.float32)


class RemoteSearch(ABC):
    """A search that holds its candidates in another process, where lane selection can also run."""

    @abstractmethod
    def apply(
        self, seeds: np.ndarray, unused: np.ndarray, func: Callable[[Candidates], tuple]
    ) -> tuple:
        """Apply ``func`` to the top unused documents for the seeds and return its result."""

    def __call__(self, seeds: np.ndarray, unused: np.ndarray) -> Candidates:
        return Candidates(*self.apply(seeds, unused, tuple))


@dataclass(slots=True)
class _Lane:
    docs: array = field(default_factory=lambda: array("q"))
    seed: int | None = None
    filled: int = 0


def fill_lanes(
    search: Callable[[np.ndarray, np.ndarray], Candidates],
    lengths: np.ndarray,
    window: int,
) -> list[np.ndarray]:
    """Assign every document to a lane and return each lane's documents in packing order.

    ``search`` takes seeds in ascending order and a mask of unused documents. A lane falls back to
    the first unused document only if its seed shares no term with any unused document.
    """
    n_lanes = min(
        max(int(lengths.sum()) // (window * _WINDOWS_PER_LANE), 1), SEEDS_AT_ONCE
    )
    lanes = [_Lane() for _ in range(n_lanes)]
    unused = np.ones(len(lengths), bool)
    seeds = np.empty(0, np.int64)
    while True:
        fronts = [(lane.seed, lane.filled) for lane in lanes]
        advance = partial(_advance_lanes, fronts, unused, lengths, window, seeds)
        if len(seeds) and isinstance(search, RemoteSearch):
            assignments, fronts, n_fallbacks = search.apply(seeds, unused, advance)
        else:
            assignments, fronts, n_fallbacks = advance(
                search(seeds, unused) if len(seeds) else ()
            )
        for lane_idx, doc in zip(assignments[::2], assignments[1::2]):
            lanes[lane_idx].docs.append(doc)
            unused[doc] = False
        for lane, front in zip(lanes, fronts):
            lane.seed, lane.filled = front
        if not (n_unused := np.count_nonzero(unused)):
            return [np.array(lane.docs) for lane in lanes if lane.docs]
        # Prefetch candidates for likely future seeds to reduce the number of searches.
        n_prefetch = (
            n_unused
            if n_unused <= SEEDS_AT_ONCE
            else 2 * n_fallbacks * bool(len(seeds))
        )
        prefetch_seeds = np.flatnonzero(unused)[: min(n_prefetch, SEEDS_AT_ONCE)]
        seeds = np.union1d([lane.seed for lane in lanes], prefetch_seeds)


def _advance_lanes(
    fronts: list[tuple[int | None, int]],
    unused: np.ndarray,
    lengths: np.ndarray,
    window: int,
    seeds: np.ndarray,
    found: Candidates | tuple[()],
) -> tuple[array, list[tuple[int | None, int]], int]:
    """Assign documents to lanes until every lane needs another search.

    ``fronts`` holds each lane's current seed and window fill level. Returns the flattened
    (lane, document) assignments, the updated fronts, and the number of documents selected by
    fallback rather than as a neighbour.
    """
    candidates_by_seed = dict(zip(seeds.tolist(), zip(*found)))
    fronts, unused, assignments = list(fronts), unused.copy(), array("q")
    n_unused, first_unused, n_fallbacks = np.count_nonzero(unused), 0, 0

    def fill_window(lane_idx: int) -> bool:
        """Fill the lane's window from the available candidates and return whether it is full."""
        nonlocal n_unused, first_unused, n_fallbacks
        while n_unused:
            doc, (seed, filled) = None, fronts[lane_idx]
            if seed is not None:
                if seed not in candidates_by_seed:
                    return False
                docs, scores, floor = candidates_by_seed[seed]
                scores = scores * unused[docs]
                best_idx = scores.argmax()
                if scores[best_idx] < floor:
                    return False
                if scores[best_idx]:
                    doc = int(docs[best_idx])
            if doc is None:
                first_unused += int(unused[first_unused:].argmax())
                seed = doc = first_unused
                n_fallbacks += 1
            assignments.extend((lane_idx, doc))
            unused[doc] = False
            n_unused -= 1
            n_full_windows, filled = divmod(filled + int(lengths[doc]), window)
            fronts[lane_idx] = doc if n_full_windows else seed, filled
            if n_full_windows:
                return True
        return False

    active_lanes = range(len(fronts))
    while active_lanes:
        active_lanes = [lane_idx for lane_idx in active_lanes if fill_window(lane_idx)]
    return assignments, fronts, n_fallbacks
