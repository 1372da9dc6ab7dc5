"""Exact BM25 scoring of a shard's documents against a block of seed queries.

Documents are clustered by their frequent terms, which tends to group them by language. A cluster's
common terms are scored with a dense matrix product against only the seeds that share its
vocabulary; the few that are also common among the remaining seeds go through a second product. All
other postings are accumulated through an inverted index from term to seeds. Clustering therefore
affects only performance, never which terms contribute to a score.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placevault.llm import arrays

_MAX_CLUSTERS = 16
_CLUSTERING_ITERATIONS = 8
# Clusters are merged when the cosine similarity of their centroids exceeds this value.
_SIMILARITY_THRESHOLD = 0.5
_SMALL_CLUSTER_SIZE = 64
# Number of top terms per cluster used to identify documents and seeds that share its vocabulary.
_MAX_TOP_TERMS = 32
# Terms shared by more than 1 in N (seed, document) pairs are scored with a matrix product.
_COMMON_TERM_THRESHOLD = 170
_MATRIX_CELLS = 2**22
_SCORES_AT_ONCE = 2**20
# Small enough for a batch of postings to stay in the CPU cache between lookup and accumulation.
_HITS_PER_BATCH = 2**16


class Postings(NamedTuple):
    """Term ids and impacts in CSR layout, with ``offsets`` marking the document boundaries."""

    terms: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray

    def of(self, doc_slice: slice) -> Self:
        """Return the postings for a contiguous range of documents."""
        offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
        posting_slice = slice(offsets[0], offsets[-1])
        return type(self)(
            self.terms[posting_slice], self.impacts[posting_slice], offsets - offsets[0]
        )


def families(n_docs: int, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Assign each document a cluster label based on which of the most frequent terms it contains.

    Runs spherical k-means and merges clusters with similar centroids. Small clusters are then
    merged into the largest one.
    """
    top_terms = np.sort(
        _top_positive_indices(np.bincount(terms), _MAX_CLUSTERS * _MAX_TOP_TERMS)
    )
    is_top_term = np.isin(terms, top_terms)
    doc_vectors = np.zeros((n_docs, len(top_terms)), np.float32)
    doc_vectors[
        doc_indices[is_top_term], np.searchsorted(top_terms, terms[is_top_term])
    ] = 1
    n_clusters = min(n_docs // _SMALL_CLUSTER_SIZE + 1, _MAX_CLUSTERS)
    doc_vectors = _normalise_rows(doc_vectors)
    labels = np.arange(n_docs) % n_clusters
    for _ in range(_CLUSTERING_ITERATIONS):
        centroids = _normalise_rows(
            (labels == np.arange(n_clusters)[:, None]) @ doc_vectors
        )
        labels = (doc_vectors @ centroids.T).argmax(axis=1)
    labels = (centroids @ centroids.T > _SIMILARITY_THRESHOLD).argmax(axis=1)[labels]
    cluster_sizes = np.bincount(labels)
    return np.uint8(
        np.where(
            cluster_sizes[labels] < _SMALL_CLUSTER_SIZE, cluster_sizes.argmax(), labels
        )
    )


class SeedBlock:
    """Inverted index from each term id below ``n_terms`` to the seeds that contain it."""

    def __init__(
        self, terms: np.ndarray, seed_lengths: np.ndarray, n_terms: int
    ) -> None:
        self._n_seeds = len(seed_lengths)
        self._seed_type = np.min_scalar_type(len(seed_lengths))
        seed_bits = len(seed_lengths).bit_length()
        keys = terms.astype(
            np.promote_types(np.min_scalar_type(n_terms << seed_bits), np.uint32)
        )
        keys <<= seed_bits
        keys |= np.repeat(
            np.arange(len(seed_lengths), dtype=self._seed_type), seed_lengths
        )
        keys.sort()
        offsets = np.searchsorted(
            keys, np.arange(n_terms + 1, dtype=keys.dtype) << seed_bits
        )
        keys &= 2**seed_bits - 1
        self._lists = arrays.to_binary_array(keys.astype(self._seed_type), offsets)

    def scores(self, cluster: Postings) -> Iterator[np.ndarray]:
        """Yield score matrices in batches, with one row per document and one column per seed."""
        n_docs = len(cluster.offsets) - 1
        n_terms = len(self._lists)
        doc_freqs = np.bincount(cluster.terms)
        # Building a matrix costs about as much as using it to score a small cluster.
        candidate_terms = np.flatnonzero(
            doc_freqs * _COMMON_TERM_THRESHOLD > n_docs + _SMALL_CLUSTER_SIZE
        )
        doc_fractions = doc_freqs[candidate_terms] / (n_docs + _SMALL_CLUSTER_SIZE)
        top_terms = candidate_terms[
            _top_positive_indices(doc_fractions, _MAX_TOP_TERMS)
        ]
        overlap_counts = np.bincount(
            self._askers(self._lists, top_terms), minlength=self._n_seeds
        )
        is_similar = overlap_counts * 3 > len(top_terms)
        common, similar_matrix, other_lists = self._split(
            self._lists.take(candidate_terms), doc_fractions, is_similar
        )
        universal, other_matrix, residual_lists = self._split(
            other_lists, doc_fractions[common], ~is_similar
        )
        seed_columns = np.argsort(np.argsort(~is_similar, kind="stable"))

        # Remap each dense term to the list of its seeds that neither matrix covers.
        seed_lists = pa.concat_arrays([self._lists, other_lists, residual_lists])
        list_sizes = self._sizes(seed_lists)
        term_to_list = np.arange(n_terms, dtype=np.int32)
        term_to_list[candidate_terms[common]] = n_terms + np.arange(len(common))
        term_to_list[candidate_terms[common[universal]]] = (
            n_terms + len(common) + np.arange(len(universal))
        )
        weight_columns = np.concatenate([np.arange(len(common)), universal])

        batch_size = max(_SCORES_AT_ONCE // max(self._n_seeds, len(common)), 1)
        for start in range(0, n_docs, batch_size):
            terms, impacts, offsets = cluster.of(slice(start, start + batch_size))
            list_ids = term_to_list.take(terms)
            dense_indices = np.flatnonzero(list_ids >= n_terms)
            weights = np.zeros((len(offsets) - 1, len(common)), np.float32)
            rows = np.repeat(
                np.arange(len(weights)),
                np.diff(np.searchsorted(dense_indices, offsets)),
            )
            flat_indices = rows * len(common) + weight_columns.take(
                list_ids.take(dense_indices) - n_terms
            )
            weights.ravel()[flat_indices] = impacts.take(dense_indices)
            scores = np.empty((len(weights), self._n_seeds), np.float32)
            np.matmul(weights, similar_matrix, out=scores[:, : similar_matrix.shape[1]])
            np.matmul(
                weights.take(universal, axis=1),
                other_matrix,
                out=scores[:, similar_matrix.shape[1] :],
            )
            scores = scores.take(seed_columns, axis=1, mode="wrap")
            self._add_listed(
                scores,
                Postings(list_ids, impacts, offsets),
                seed_lists,
                list_sizes.take(list_ids),
            )
            yield scores

    def _split(
        self, seed_lists: pa.Array, doc_fractions: np.ndarray, seed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Move the seeds in ``seed_mask`` into a dense matrix, for lists where that is cheaper.

        ``doc_fractions`` is the fraction of documents that look up each list. Returns the indices
        of the selected lists, a matrix with one row for each, and their remaining seeds.
        """
        sizes = self._sizes(seed_lists)
        width = np.count_nonzero(seed_mask)
        gains = (
            doc_fractions * np.minimum(sizes, width) * _COMMON_TERM_THRESHOLD - width
        )
        selected = _top_positive_indices(gains, _MATRIX_CELLS // max(width, 1))
        sizes = sizes[selected]
        seed_columns = np.where(seed_mask, np.cumsum(seed_mask) - 1, width)
        matrix = np.zeros((len(selected), width + 1), np.float32)
        residual_seeds = [np.empty(0, self._seed_type)]
        residual_sizes = np.empty(len(selected), np.int64)
        for batch in arrays.slices_by_size(sizes, _HITS_PER_BATCH):
            seed_ids = self._askers(seed_lists, selected[batch])
            cell_indices = seed_columns.take(seed_ids)
            uncovered = np.flatnonzero(cell_indices == width)
            residual_seeds.append(seed_ids.take(uncovered))
            residual_sizes[batch] = np.diff(
                np.searchsorted(uncovered, arrays.lengths_to_offsets(sizes[batch]))
            )
            cell_indices += np.repeat(
                np.arange(batch.start, batch.stop) * (width + 1), sizes[batch]
            )
            matrix.ravel()[cell_indices] = 1
        residual_lists = arrays.to_binary_array(
            np.concatenate(residual_seeds), arrays.lengths_to_offsets(residual_sizes)
        )
        return selected, matrix[:, :width], residual_lists

    def _add_listed(
        self,
        scores: np.ndarray,
        postings: Postings,
        seed_lists: pa.Array,
        n_hits: np.ndarray,
    ) -> None:
        """Add each posting's impact to its document's score for every seed in its list."""
        list_ids, impacts, offsets = postings
        hit_offsets = arrays.lengths_to_offsets(n_hits)[offsets]
        for batch in arrays.slices_by_size(np.diff(hit_offsets), _HITS_PER_BATCH):
            posting_slice = slice(offsets[batch.start], offsets[batch.stop])
            seed_ids = self._askers(seed_lists, list_ids[posting_slice]).astype(np.intp)
            # ``np.add.at`` is many times slower with the float32 dtype copy created by unpickling.
            increments = np.repeat(impacts[posting_slice], n_hits[posting_slice]).view(
                np.float32
            )
            bounds = (
                hit_offsets[batch.start : batch.stop + 1] - hit_offsets[batch.start]
            ).tolist()
            for row, (start, end) in zip(scores[batch], pairwise(bounds)):
                np.add.at(row, seed_ids[start:end], increments[start:end])

    def _askers(self, seed_lists: pa.Array, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated seed ids of the given lists."""
        return np.frombuffer(
            seed_lists.take(list_ids).buffers()[2] or b"", self._seed_type
        )

    def _sizes(self, seed_lists: pa.Array) -> np.ndarray:
        return pc.binary_length(seed_lists).to_numpy() // self._seed_type.itemsize


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest positive values."""
    indices = np.flatnonzero(values > 0)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged. Other rows must have a norm >= 1."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
