"""Pack documents into training sequences so that related documents are adjacent.

Documents are tokenised once and stored in a sharded BM25 index that uses corpus-wide term
statistics. A seed document queries every shard with all its terms, and the top unused neighbours
fill the seed's window. The document that overflows the window seeds the next one
(Staniszewski et al., "Structured Packing in LLM Training", 2023). The search is exact, so its cost
is proportional to the number of seeds times the number of documents. The packing order is computed
centrally from a few numbers per document, and the token ids are then split without a shuffle.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
)

from placevault.llm import arrays, bm25, lanes
from placevault.llm.frames import materialize
from placevault.llm.lanes import Candidates, IndexShard
from placevault.llm.neighbours import NeighbourIndex, greedy_order
from placevault.llm.tokens import N_TERMS, Encoder
from placevault.operators.schema import union_all
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import session_setting

# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_BITS = 33
# Overhead added to the size of each document's ids, which bounds the documents per shard.
_ROW_BYTES = 1024
_TEXT_BYTES_PER_BATCH = 2**22
# Candidates fetched on top of a shard's quota, so that small shards rarely force another search.
_EXTRA_CANDIDATES = 8
_SEEDS_PER_MERGE = 64
# Seeds are broadcast in multiple blocks when their total word count exceeds this limit.
_WORDS_PER_BLOCK = 2**24
_CLEANUP_THRESHOLD_WORDS = 2**20
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ENCODED_SCHEMA = "doc_id long, n_words long, ids binary"
_CHUNKS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Split documents into chunks and assign each to a sequence of at most ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; null text is treated as empty.
    Every token belongs to exactly one chunk, even with duplicate rows or null document ids. When a
    seed has no unused neighbour left in the corpus, the first unused document becomes the seed. A
    multi-shard corpus fills many chains of windows in parallel; their partial windows are
    concatenated, so at most one sequence is short. The result is deterministic given the same
    input, partitioning and session settings.

    Returns:
        One row per chunk: ``doc_id``; ``start``, the chunk's token offset in the document;
        ``length``; ``doc_tokens``; ``sequence_id``, unique but not consecutive; ``offset`` in the
        sequence; and the chunk's ``ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(
        tokenizer_path, end_id, partial(_run_on_executor, docs.sparkSession)
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    encoded = materialize(
        texts.mapInArrow(partial(_tokenise, encoder), _ENCODED_SCHEMA).withColumns(
            {"size": length("ids") + _ROW_BYTES, "row": monotonically_increasing_id()}
        )
    )
    doc_stats = encoded.select("row", "size", "n_words").toArrow().sort_by("row")
    rows, sizes, n_words = (column.to_numpy() for column in doc_stats.columns)
    if not len(rows):
        return docs.sparkSession.createDataFrame([], _CHUNKS_SCHEMA)
    lengths = (sizes - _ROW_BYTES) // encoder.id_type.itemsize
    idf = bm25.rarity(len(rows), _count_document_frequencies(encoded, encoder))
    bm25_stats = _Bm25Statistics(idf, max(n_words.mean(), 1))

    if sizes.sum() <= shard_bytes:
        ids = (
            encoded.select("row", "ids")
            .toArrow()
            .sort_by("row")["ids"]
            .combine_chunks()
        )
        index = NeighbourIndex(len(rows), *_build_postings(ids, encoder, bm25_stats))
        chains = [
            np.fromiter(greedy_order(index, lengths.tolist(), 0, window), np.int64)
        ]
    else:
        with ScratchDir(docs.sparkSession) as scratch:
            sharded_index = _ShardedIndex(
                encoded, rows, sizes, n_words, encoder, bm25_stats, shard_bytes, scratch
            )
            chains = lanes.fill_lanes(sharded_index, lengths, window)
    layout = docs.sparkSession.sparkContext.broadcast(
        _compute_layout(chains, lengths, window)
    )
    return encoded.select("row", "doc_id", "ids").mapInArrow(
        partial(_split_at_windows, encoder, _partition_offsets(rows), layout, window),
        _CHUNKS_SCHEMA,
    )


def to_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, ``n_tokens`` and ``ids`` padded to ``window``."""
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = pad_id.to_bytes(4, "little").hex()
    return sequences.withColumn("ids", expr(f"rpad(ids, {4 * window}, X'{padding}')"))


@dataclass(frozen=True)
class _Bm25Statistics:
    """Corpus-wide BM25 statistics: the IDF of each term and the mean document length."""

    rarity: np.ndarray
    mean_words: float


def _run_on_executor(spark: SparkSession, work: Callable[[], object]) -> object:
    """Run ``work`` on an executor to save driver memory. Its result must be small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"result": [pickle.dumps(work())]}) for _ in batches)

    [(result,)] = (
        spark.range(1, numPartitions=1).mapInArrow(run, "result binary").collect()
    )
    return pickle.loads(result)


def _build_postings(
    encoded: pa.Array, encoder: Encoder, ranking: _Bm25Statistics
) -> Iterator[np.ndarray]:
    """Return all postings as parallel arrays of document indices, terms and BM25 impacts."""

    def iter_postings() -> Iterator[tuple[np.ndarray, ...]]:
        for doc_slice, docs, terms, counts in _count_terms(encoder, encoded):
            lengths = np.bincount(docs, counts)[docs]
            impacts = ranking.rarity[terms] * bm25.saturated_tf(
                counts, lengths, ranking.mean_words
            )
            yield np.int32(docs + doc_slice.start), np.int32(terms), np.float32(impacts)

    return map(np.concatenate, zip(*iter_postings()))


def _count_terms(encoder: Encoder, encoded: pa.Array) -> Iterator[tuple]:
    """Yield (slice, document indices, terms, term frequencies) for each slice of documents."""
    for doc_slice in arrays.text_slices(encoded):
        yield doc_slice, *bm25.count_pairs(*encoder.terms(encoded[doc_slice]))


def _tokenise(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = encoder.start()
    for batch in batches:
        for text_slice in arrays.text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            encoded = encode(batch["text"][text_slice])
            for doc_slice in arrays.text_slices(encoded):
                ids = encoded[doc_slice]
                docs, _ = encoder.terms(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice][doc_slice],
                        "n_words": np.bincount(docs, minlength=len(ids)),
                        "ids": ids,
                    }
                )


def _count_document_frequencies(encoded: DataFrame, encoder: Encoder) -> np.ndarray:
    """Return each term's document frequency, collecting at most N_TERMS rows to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_TERMS, np.int64)
        for batch in batches:
            for _, _, terms, _ in _count_terms(encoder, batch["ids"]):
                doc_freqs += np.bincount(terms, minlength=N_TERMS)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "term long, n long"
    )
    terms, counts = partial_counts.groupBy("term").sum("n").toArrow().columns
    return np.bincount(terms.to_numpy(), counts.to_numpy(), N_TERMS)


def _partition_offsets(rows: np.ndarray) -> np.ndarray:
    """Return each partition's first document index, numbering from 0 in ``row`` order."""
    return arrays.lengths_to_offsets(np.bincount(rows >> _ROW_BITS))


def _document_indices(batch: pa.RecordBatch, firsts: np.ndarray) -> np.ndarray:
    partition_ids, row_numbers = np.divmod(batch["row"].to_numpy(), 2**_ROW_BITS)
    return (firsts[partition_ids] + row_numbers).astype(np.min_scalar_type(firsts[-1]))


class _ShardedIndex(lanes.RemoteSearch):
    """An index of all unused documents, stored as a table with one row per shard."""

    def __init__(
        self,
        encoded: DataFrame,
        rows: np.ndarray,
        sizes: np.ndarray,
        n_words: np.ndarray,
        encoder: Encoder,
        ranking: _Bm25Statistics,
        shard_bytes: int,
        scratch: ScratchDir,
    ) -> None:
        self._context = encoded.sparkSession.sparkContext
        self._encoded = encoded
        self._rows = rows
        self._sizes = sizes
        self._n_words = n_words
        # Use cloudpickle: a plain broadcast omits the class definitions, which executors may lack.
        self._encoder = self._context.broadcast(cloudpickle.dumps(encoder))
        self._ranking = self._context.broadcast(cloudpickle.dumps(ranking))
        self._shard_bytes = shard_bytes
        self._path = scratch.path("index")
        self._build(np.ones(len(rows), bool))

    def _build(self, doc_mask: np.ndarray) -> None:
        """Rebuild the index from the documents selected by ``doc_mask``."""
        encoder_bc = self._encoder
        stats_bc = self._ranking
        shard_bytes = self._shard_bytes
        partition_offsets = _partition_offsets(self._rows)
        mask_bc = self._context.broadcast(doc_mask)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder_and_stats = pickle.loads(encoder_bc.value), pickle.loads(
                stats_bc.value
            )
            filtered = (
                batch.filter(mask_bc.value[_document_indices(batch, partition_offsets)])
                for batch in batches
            )
            for shard in _split_into_shards(filtered, shard_bytes):
                postings = _build_postings(shard["ids"], *encoder_and_stats)
                index = IndexShard.of(
                    _document_indices(shard, partition_offsets), *postings
                )
                yield pa.record_batch({"shard": [pickle.dumps(tuple(index))]})

        # Rows are megabytes in size, so write one per file to keep readers from buffering many.
        shards_df = self._encoded.select("row", "size", "ids").mapInArrow(
            build_shards, "shard binary"
        )
        shards_df.write.option("maxRecordsPerFile", 1).parquet(
            self._path, mode="overwrite"
        )
        mask_bc.destroy()
        self._table = self._encoded.sparkSession.read.schema(shards_df.schema).parquet(
            self._path
        )
        self._indexed = doc_mask.copy()

    def _fit_to(self, unused: np.ndarray) -> None:
        """Compact the index into fewer shards once unused documents make up less than half of it.

        Every search reads each shard in full and prepares the seeds for it, however few unused
        documents it holds. Compaction gains nothing if there is at most one shard per core. The
        index is also rebuilt if any unused document is missing from it.
        """
        indexed_bytes = self._sizes[self._indexed].sum()
        is_large = indexed_bytes > self._shard_bytes * self._context.defaultParallelism
        is_sparse = indexed_bytes > 2 * self._sizes[unused].sum()
        if (is_large and is_sparse) or not self._indexed[unused].all():
            self._build(unused)

    def apply(
        self, seeds: np.ndarray, unused: np.ndarray, func: Callable[[Candidates], tuple]
    ) -> tuple:
        """Find each seed's top unused documents across all shards and apply ``func`` to them.

        Per-shard results are merged on the executors, so the candidate count is bounded regardless
        of the number of shards. ``func`` also runs on an executor; only its result is collected.
        """
        self._fit_to(unused)
        top_k = lanes.CANDIDATES_AT_ONCE // len(seeds)
        n_docs = len(unused)
        candidate_ratio = lanes.CANDIDATES_AT_ONCE / len(seeds) / unused.sum()

        def apply_to_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            padding = seeds.astype(np.min_scalar_type(n_docs))[:, None]
            docs = padding.repeat(min(top_k, n_docs), 1)
            has_more = np.empty(len(seeds), bool)
            for row in (row for batch in batches for row in batch.to_pylist()):
                start, (top_docs, group_has_more) = np.searchsorted(
                    seeds, row["seed"]
                ), pickle.loads(row["ranking"])
                docs[start : start + len(top_docs), : top_docs.shape[1]] = top_docs
                has_more[start : start + len(top_docs)] = group_has_more
            result = func(Candidates.from_ranking(docs, has_more))
            yield pa.record_batch({"result": [pickle.dumps(result)]})

        spark = self._encoded.sparkSession
        query_sizes = np.minimum(self._n_words[seeds], N_TERMS)
        with ScratchDir(spark) as scratch:
            blocks = arrays.slices_by_size(query_sizes, _WORDS_PER_BLOCK)
            rankings = [
                self._rank(seeds[block], unused, top_k, candidate_ratio, scratch)
                for block in blocks
            ]
            if query_sizes.sum() > _CLEANUP_THRESHOLD_WORDS:
                # Force a GC, or the JVM grows its heap instead of freeing copies of the seed terms.
                self._context._jvm.System.gc()
            with session_setting(spark, _ARROW_BATCH_SIZE_CONF, 1):
                result_df = (
                    union_all(rankings)
                    .coalesce(1)
                    .mapInArrow(apply_to_candidates, "result binary")
                )
                [(result,)] = result_df.collect()
        return pickle.loads(result)

    def _rank(
        self,
        seeds: np.ndarray,
        unused: np.ndarray,
        top_k: int,
        candidate_ratio: float,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Return one ``ranking`` row per group of seeds, keyed by the group's first ``seed``."""
        queries_bc = self._context.broadcast((self._terms_of(seeds), unused))
        starts = range(0, len(seeds), _SEEDS_PER_MERGE)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed_terms, unused_mask = queries_bc.value
            terms = np.frombuffer(b"".join(seed_terms), np.int32)
            term_offsets = arrays.lengths_to_offsets(
                [len(buffer) // terms.itemsize for buffer in seed_terms]
            )
            for pickled_shard in (
                value for batch in batches for value in batch["shard"]
            ):
                shard = IndexShard(*pickle.loads(pickled_shard.as_buffer()))
                if (shard_unused := unused_mask[shard.docs]).any():
                    hits = shard.search(
                        terms,
                        term_offsets,
                        shard_unused,
                        int(shard_unused.sum() * candidate_ratio) + _EXTRA_CANDIDATES,
                    )
                    hit_groups = (
                        [field[start : start + _SEEDS_PER_MERGE] for field in hits]
                        for start in starts
                    )
                    first_docs = [int(shard.docs[0])] * len(starts)
                    pickled_hits = list(map(pickle.dumps, hit_groups))
                    yield pa.record_batch(
                        {"at": starts, "first": first_docs, "found": pickled_hits}
                    )

        def merge_results(shard_results: pa.Table) -> pa.Table:
            start = shard_results["at"][0].as_py()
            sorted_hits = shard_results.sort_by("first")["found"]
            merged = Candidates.merged(
                [pickle.loads(hits.as_buffer()) for hits in sorted_hits]
            )
            ranking = merged.ranking(seeds[start : start + _SEEDS_PER_MERGE], top_k)
            return pa.table(
                {"seed": [int(seeds[start])], "ranking": [pickle.dumps(ranking)]}
            )

        shard_results = self._table.mapInArrow(
            search_shards, "at long, first long, found binary"
        )
        merged = shard_results.groupBy("at").applyInArrow(
            merge_results, "seed long, ranking binary"
        )
        rankings = materialize(merged, scratch)
        queries_bc.destroy()
        return rankings

    def _terms_of(self, seeds: np.ndarray) -> list[bytes]:
        """Return the distinct terms of each seed, packed as 32-bit integers."""
        encoder_bc = self._encoder

        def extract_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = pickle.loads(encoder_bc.value)
            for batch in batches:
                for doc_slice, docs, terms, _ in _count_terms(encoder, batch["ids"]):
                    rows = batch["row"][doc_slice]
                    offsets = np.searchsorted(docs, np.arange(len(rows) + 1))
                    packed_terms = arrays.to_binary_array(np.int32(terms), offsets)
                    yield pa.record_batch({"row": rows, "terms": packed_terms})

        seeds_df = self._encoded.filter(
            f"`row` IN ({', '.join(map(str, self._rows[seeds]))})"
        )
        terms_df = seeds_df.select("row", "ids").mapInArrow(
            extract_terms, "row long, terms binary"
        )
        return [terms for _, terms in sorted(terms_df.collect())]


def _compute_layout(
    chains: list[np.ndarray], lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return a (4, n_docs) array that locates each document's tokens in the packed output.

    The rows hold the document's 1-based chain id; its token offset in that chain; the number of its
    tokens in that chain's full windows; and the offset of its remaining tokens in chain 0, the
    overflow chain that concatenates all partial windows.
    """
    layout = np.empty((4, len(lengths)), np.int64)
    overflow_length = 0
    for chain_id, docs in enumerate(chains, 1):
        offsets = arrays.lengths_to_offsets(lengths[docs])
        full_windows_end = offsets[-1] // window * window
        overflow_offsets = overflow_length + np.maximum(offsets - full_windows_end, 0)
        layout[0, docs] = chain_id
        layout[1:, docs] = (
            offsets[:-1],
            np.diff(np.minimum(offsets, full_windows_end)),
            overflow_offsets[:-1],
        )
        overflow_length = overflow_offsets[-1]
    return layout


def _split_at_windows(
    encoder: Encoder,
    firsts: np.ndarray,
    layout: Broadcast,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document's segments, in its own chain and in chain 0, at window boundaries."""
    for rows in (
        batch[doc_slice]
        for batch in batches
        for doc_slice in arrays.text_slices(batch["ids"])
    ):
        ids, offsets = encoder.unpack(rows["ids"])
        lengths = np.diff(offsets)
        chain, chain_offset, n_in_chain, overflow_offset = layout.value[
            :, _document_indices(rows, firsts)
        ]
        pairs = (
            (chain, 0 * chain),
            (chain_offset, overflow_offset),
            (n_in_chain, lengths - n_in_chain),
        )
        chains, positions, sizes = (np.column_stack(pair).ravel() for pair in pairs)

        n_chunks = np.where(sizes, (positions % window + sizes - 1) // window + 1, 0)
        segments = np.repeat(np.arange(len(sizes)), n_chunks)
        sequences = arrays.concat_ranges(positions // window, n_chunks)
        starts = np.maximum(sequences * window, positions[segments])
        boundaries = np.append(
            (arrays.lengths_to_offsets(sizes)[:-1] - positions)[segments] + starts,
            len(ids),
        )
        docs = segments // 2
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(docs),
                "start": boundaries[:-1] - offsets[docs],
                "length": np.diff(boundaries),
                "doc_tokens": lengths[docs],
                "sequence_id": (chains[segments] << 32) + sequences,
                "offset": starts % window,
                "ids": arrays.to_binary_array(ids.astype("<u4"), boundaries),
            }
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into shards of about ``shard_bytes``, regardless of batch boundaries."""

    def assign_shard_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + arrays.lengths_to_offsets(batch["size"].to_numpy())
            bytes_seen, shard_ids = offsets[-1], offsets[:-1] // shard_bytes
            yield from (
                (shard_ids[run.start], batch[run])
                for run in arrays.equal_key_slices(shard_ids)
            )

    for _, parts in groupby(assign_shard_ids(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])
