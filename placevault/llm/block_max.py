"""A BM25 inverted index that uses block-max WAND to find all items that meet their threshold.

Blocks are aligned ranges of item ids (Dimopoulos, Nepomnyachiy and Suel, 2013), so the block-max
check needs no cursors and is vectorised over thousands of queries. WAND's pivot search (Broder
et al., 2003) runs only on blocks that pass the check, using the block maxima as upper bounds.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import numpy as np

from placevault.llm import bm25
from placevault.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    equal_key_slices,
)

_ITEMS_PER_BLOCK = 4
_BOUNDS_PER_BATCH = 2**20
# Summation order varies, and the rounding error must not affect scores exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(slots=True)
class _PostingCursor:
    """A cursor over one term's postings within one block."""

    item: int
    at: int
    end: int
    bound: float


class BlockMaxIndex:
    """Posting lists by term, split into per-block segments that store their maximum impact.

    Args:
        items, terms: the zero-based item id and term id of every word.
        is_core: mask of the words used to normalise each item's scores, so that a query of exactly
            those words scores 1.
        corpus_stats: statistics of the full corpus, if this index covers only a subset of it.
    """

    def __init__(
        self,
        items: np.ndarray,
        terms: np.ndarray,
        is_core: np.ndarray,
        corpus_stats: bm25.CorpusStatistics | None = None,
    ) -> None:
        lengths = np.bincount(items)
        posting_terms, posting_items, term_freqs = bm25.count_pairs(terms, items)
        corpus_stats = corpus_stats or bm25.CorpusStatistics.of(lengths, posting_terms)
        impacts = bm25.rarity(
            corpus_stats.n_texts, corpus_stats.n_holders[posting_terms]
        )
        impacts *= bm25.saturated_tf(
            term_freqs, lengths[posting_items], corpus_stats.mean_length
        )
        core_mask = np.isin(
            posting_terms << 32 | posting_items,
            terms[is_core].astype(np.int64) << 32 | items[is_core],
        )
        self._items = posting_items
        self._impacts = (
            impacts / np.bincount(posting_items, impacts * core_mask)[posting_items]
        )

        segment_terms, self._blocks, sizes = bm25.count_pairs(
            posting_terms, posting_items // _ITEMS_PER_BLOCK
        )
        self._postings_from = lengths_to_offsets(sizes)
        self._segments_from = lengths_to_offsets(np.bincount(segment_terms))
        self._maxima = np.maximum.reduceat(self._impacts, self._postings_from[:-1])
        self._n_blocks = len(lengths) // _ITEMS_PER_BLOCK + 1
        self._held = np.flatnonzero(lengths)

    def impacts_of(self, items: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return each term's contribution to its item's score. The item must contain the term."""
        n_postings = np.diff(self._postings_from[self._segments_from])
        postings = np.repeat(np.arange(len(n_postings)), n_postings) << 32 | self._items
        return self._impacts[
            np.searchsorted(postings, terms.astype(np.int64) << 32 | items)
        ]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float | np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, item, score)`` that meets the threshold.

        Terms are deduplicated per query. ``threshold`` is a scalar or one value per item.
        """
        item_thresholds = np.full(self._n_blocks * _ITEMS_PER_BLOCK, np.inf)
        item_thresholds[self._held] = (
            threshold[self._held] if np.ndim(threshold) else threshold
        )
        item_thresholds -= _ROUNDING_TOLERANCE
        block_thresholds = item_thresholds.reshape(-1, _ITEMS_PER_BLOCK).min(axis=1)
        queries, terms, _ = bm25.count_pairs(queries, terms)
        n_segments = np.diff(self._segments_from)[terms]
        term_offsets = lengths_to_offsets(np.bincount(queries))
        query_costs = np.bincount(queries, n_segments).astype(np.int64) + self._n_blocks
        for query_slice in slices_by_size(query_costs, _BOUNDS_PER_BATCH):
            term_slice = slice(
                term_offsets[query_slice.start], term_offsets[query_slice.stop]
            )
            segments = concat_ranges(
                self._segments_from[terms[term_slice]], n_segments[term_slice]
            )
            query_blocks = np.repeat(
                (queries[term_slice] - query_slice.start) * self._n_blocks,
                n_segments[term_slice],
            )
            query_blocks += self._blocks[segments]
            upper_bounds = np.bincount(query_blocks, self._maxima[segments])
            candidates = np.flatnonzero(
                upper_bounds[query_blocks] >= block_thresholds[self._blocks[segments]]
            )
            candidates = candidates[np.argsort(query_blocks[candidates], kind="stable")]
            for group in equal_key_slices(query_blocks[candidates]):
                query, block = divmod(
                    int(query_blocks[candidates[group.start]]), self._n_blocks
                )
                for item, score in self._wand(
                    segments[candidates[group]], float(block_thresholds[block])
                ):
                    if score >= item_thresholds[item]:
                        yield query_slice.start + query, item, score

    def _wand(
        self, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND, scoring only pivot items whose cumulative upper bound meets the threshold."""
        items = self._items.data
        impacts = self._impacts.data
        starts = self._postings_from[segments]
        ends = self._postings_from[segments + 1]
        fields = self._items[starts], starts, ends, self._maxima[segments]
        cursors = list(map(_PostingCursor, *(field.tolist() for field in fields)))
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = bisect_left(
                list(accumulate(cursor.bound for cursor in cursors)), threshold
            )
            if pivot == len(cursors):
                return
            target = cursors[pivot].item
            if cursors[0].item == target:
                score = sum(
                    impacts[cursor.at] for cursor in cursors if cursor.item == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            for cursor in cursors:
                if cursor.item >= target:
                    break
                cursor.at = bisect_left(items, target, cursor.at, cursor.end)
                cursor.item = items[min(cursor.at, cursor.end - 1)]
            cursors = [cursor for cursor in cursors if cursor.at < cursor.end]
