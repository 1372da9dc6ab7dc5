"""Split texts into overlapping chunks so that identical windows always fall in the same group.

The anchor of a window is its minimiser: the leftmost fixed-length substring with the smallest hash.
It depends only on the window's content, so identical windows have the same anchor at the same
offset. Adjacent windows usually share an anchor, and each such run of windows forms a chunk. Every
window of a text belongs to exactly one chunk.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from placevault.llm.arrays import to_byte_buffer

# Number of windows hashed per iteration, chosen so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_anchored_chunks(
    texts: pa.Array, window: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Return the chunks of all texts as parallel arrays.

    The arrays are ``owner`` (the text index), ``anchor`` (a hash), ``start``, ``length``, ``lead``
    (the anchor's byte offset in the chunk) and ``echo``. Periodic text such as ``-----`` produces a
    run of identical chunks. Only the first is returned, with ``echo`` set to the number of bytes
    that the run covers from its start. For all other chunks, ``echo`` is 0.
    """
    data, offsets = to_byte_buffer(texts)
    first_windows, positions, anchors = _minimiser_runs(data, window, anchor_bytes)
    last_windows = np.append(first_windows[1:] - 1, len(data))[: len(first_windows)]

    text_ids = np.searchsorted(offsets, positions, side="right") - 1
    starts = np.maximum(first_windows, offsets[text_ids])
    ends = np.minimum(last_windows + window, offsets[text_ids + 1])
    chunks = np.stack(
        [text_ids, anchors, ends - starts, positions - starts, starts, ends]
    )
    chunks = chunks[:, ends - starts >= window]
    text_ids, anchors, lengths, anchor_offsets, starts, ends = chunks

    is_run_start = np.ones(len(starts), bool)
    view = data.data
    for i in (
        np.flatnonzero((chunks[:4, 1:] == chunks[:4, :-1]).all(axis=0)) + 1
    ).tolist():
        is_run_start[i] = view[starts[i] : ends[i]] != view[starts[i - 1] : ends[i - 1]]
    run_first = np.flatnonzero(is_run_start)
    run_last = np.append(run_first[1:], len(starts))[: len(run_first)] - 1
    return {
        "owner": text_ids[run_first],
        "anchor": anchors[run_first],
        "start": (starts - offsets[text_ids])[run_first],
        "length": lengths[run_first],
        "lead": anchor_offsets[run_first],
        "echo": np.where(run_last > run_first, ends[run_last] - starts[run_first], 0),
    }


def _minimiser_runs(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the first window, anchor position and anchor hash of each run sharing an anchor."""
    run_batches = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        batch = data[base : base + _CHUNK_SIZE + window - 1].astype(np.uint64)
        hashes = _mix_hash(
            _sliding_reduce(
                batch, anchor_bytes, lambda left, right: _mix_hash(left) + right
            )
        )
        ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            _sliding_reduce(ranks, window - anchor_bytes + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        first_windows = np.flatnonzero(np.diff(positions, prepend=-1))
        run_positions = positions[first_windows]
        run_batches.append(
            np.stack(
                [
                    base + first_windows,
                    base + run_positions,
                    hashes[run_positions].view(np.int64),
                ]
            )
        )
    runs = np.hstack(run_batches)
    return runs[:, np.diff(runs[1], prepend=-1) != 0]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _GOLDEN_RATIO
    product ^= product >> np.uint64(29)
    return product
