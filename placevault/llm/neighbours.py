"""An inverted index over one shard of documents, and the greedy packing order derived from it."""

from collections.abc import Iterator, Sequence

import numpy as np

from placevault.llm import arrays, bm25

# A term is common if it occurs in more than 1 / _COMMON_TERM_RATIO of the documents. Dense rows for
# such terms therefore take at most _COMMON_TERM_RATIO cells per posting.
_COMMON_TERM_RATIO = 8


class NeighbourIndex:
    """Scores every document in a shard, using all terms of a seed document as the query.

    Query cost is dominated by the postings of common terms. These are stored as dense rows, which
    are much faster to sum than posting lists, so no query term has to be pruned.

    Args:
        docs, terms, impacts: one posting per (document, term) pair, sorted by document.
    """

    def __init__(
        self, n_docs: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> None:
        # Skip terms that occur in only one document, since they cannot match any other.
        doc_freqs = np.bincount(terms)
        doc_freqs[doc_freqs == 1] = 0
        is_common = doc_freqs * _COMMON_TERM_RATIO > n_docs
        doc_range = np.arange(n_docs + 1, dtype=docs.dtype)

        common_mask = is_common[terms]
        self._rows = (np.cumsum(is_common, dtype=np.int32) - 1)[terms[common_mask]]
        self._rows_from = np.searchsorted(docs[common_mask], doc_range)
        self._dense = np.zeros((is_common.sum(), n_docs), np.float32)
        self._dense[self._rows, docs[common_mask]] = impacts[common_mask]

        doc_freqs[is_common] = 0
        rare_mask = (doc_freqs > 0)[terms]
        self._terms = terms[rare_mask]
        self._terms_from = np.searchsorted(docs[rare_mask], doc_range)
        term_order = bm25.count_pairs(self._terms, np.arange(len(self._terms)))[1]
        self._docs = docs[rare_mask][term_order]
        self._impacts = impacts[rare_mask][term_order]
        self._n_holders = doc_freqs
        self._postings_from = arrays.lengths_to_offsets(doc_freqs)

    def scores(self, seed: int) -> np.ndarray:
        """Return each other document's summed impact over the terms it shares with the seed."""
        rows = self._rows[self._rows_from[seed] : self._rows_from[seed + 1]]
        terms = self._terms[self._terms_from[seed] : self._terms_from[seed + 1]]
        hits = arrays.concat_ranges(self._postings_from[terms], self._n_holders[terms])
        dense_scores = self._dense.take(rows, axis=0).sum(axis=0)
        return dense_scores + np.bincount(
            self._docs.take(hits), self._impacts.take(hits), len(dense_scores)
        )


def greedy_order(
    index: NeighbourIndex, lengths: Sequence[int], window_offset: int, window: int
) -> Iterator[int]:
    """Yield a shard's documents in packing order, starting ``window_offset`` tokens into a window.

    Ties between neighbours are broken by the lower document index.
    """
    unused = np.ones(len(lengths), bool)
    for seed in range(len(lengths)):
        doc = seed
        while unused[doc]:
            unused[doc] = False
            yield doc
            windows_completed, window_offset = divmod(
                window_offset + lengths[doc], window
            )
            if windows_completed or doc == seed:
                scores = index.scores(doc) * unused
            doc = int(scores.argmax())
            if not scores[doc]:
                break
            scores[doc] = 0
