"""Column-wise construction of the Burrows-Wheeler transform and LCP array of many strings.

As in Bauer, Cox and Rosone (2013), the strings are read from the last column to the first, and each
step inserts one more suffix of every string, positioned by the last-to-first (LF) mapping. LCP
values come from a range minimum over those of the previous step, so suffixes are never compared.

The strings are aligned, and a symbol is a byte together with its column (the positional BWT of
Durbin, 2014). Each step's suffixes therefore form a separate segment of the transform, which is
appended without rewriting earlier segments. The work is linear in the input, and a step needs only
one column and one segment in memory. ``bwt_files`` streams them from and to files.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding for the columns outside a string. It sorts last and is never part of a common prefix.
GAP_SYMBOL = 256


class Segment(NamedTuple):
    """The suffixes that start in one column, sorted within each collection.

    For each suffix, stores the preceding symbol and the length of the longest common prefix (LCP)
    with the previous suffix in sort order.
    """

    column: int
    preceding: np.ndarray
    lcp: np.ndarray


def insert_columns(
    columns: Iterable[tuple[int, np.ndarray]], collection_ids: np.ndarray
) -> Iterator[Segment]:
    """Yield one segment per entry of ``columns``, processing many collections at once.

    ``columns`` runs from the strings' width down to 0 and gives each string's symbol before that
    column: a byte or ``GAP_SYMBOL``. ``collection_ids`` holds each string's collection id and must
    be sorted in ascending order.
    """
    string_ids = np.arange(len(collection_ids))
    lcp = np.zeros(len(collection_ids) + 1, np.int32)
    same_collection = collection_ids[1:] == collection_ids[:-1]
    for column, symbols in columns:
        preceding = symbols[string_ids]
        yield Segment(column, preceding, lcp[:-1])

        order = _last_to_first(preceding, collection_ids)
        prev_idx = order[:-1]
        curr_idx = order[1:]
        first_symbols = preceding[order]
        extends_prefix = (
            same_collection
            & (first_symbols[1:] == first_symbols[:-1])
            & (first_symbols[1:] != GAP_SYMBOL)
        )
        pair_lcp = lcp[curr_idx]
        non_adjacent = np.flatnonzero(extends_prefix & (curr_idx != prev_idx + 1))
        range_bounds = (
            np.column_stack([prev_idx[non_adjacent], curr_idx[non_adjacent]]).ravel()
            + 1
        )
        pair_lcp[non_adjacent] = np.minimum.reduceat(lcp, range_bounds)[::2]
        lcp = np.zeros_like(lcp)
        lcp[1:-1] = (pair_lcp + 1) * extends_prefix
        string_ids = string_ids[order]


def with_suffix_array(
    segments: Iterable[Segment], collection_ids: np.ndarray
) -> Iterator[tuple[Segment, np.ndarray]]:
    """Yield each segment with its part of the suffix array: the string id of each suffix.

    The suffix array is derived from the transform, so it never has to be stored.
    """
    string_ids = np.arange(len(collection_ids))
    for segment in segments:
        yield segment, string_ids
        string_ids = string_ids[_last_to_first(segment.preceding, collection_ids)]


def _last_to_first(preceding: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Map each suffix of the next segment to the index in this segment of the suffix it extends."""
    return np.argsort(collection_ids * (GAP_SYMBOL + 1) + preceding, kind="stable")
