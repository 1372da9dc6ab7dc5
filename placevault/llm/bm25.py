"""Okapi BM25 weights, vectorised over arrays of postings."""

from typing import NamedTuple, Self

import numpy as np

K1 = 1.2
B = 0.75


class CorpusStatistics(NamedTuple):
    """A corpus's document count, mean and maximum length, and per-term document frequency."""

    n_texts: int
    mean_length: float
    longest: int
    n_holders: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, terms: np.ndarray) -> Self:
        """Compute the statistics from each document's length and each posting's term."""
        mean_length = lengths.sum() / max(len(lengths), 1)
        return cls(
            len(lengths), mean_length, lengths.max(initial=0), np.bincount(terms)
        )


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs, such as (document, term), and their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def rarity(n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
    """Return the inverse document frequency (IDF) of each term, which is always positive."""
    return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


def saturated_tf(
    term_freqs: np.ndarray, lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    """Return the saturated term frequency weights, normalised by document length."""
    return (
        term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * lengths / mean_length))
    )
