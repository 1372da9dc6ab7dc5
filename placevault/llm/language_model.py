"""Score texts with a byte-level context tree and a unigram baseline, both trained on the corpus.

Neither model has to fit on one machine. The corpus is split into blocks, and each block emits its
distinct words and byte n-grams with their training counts. Spark aggregates the counts, builds the
models, and sends each block only the entries it requested. A word is therefore transferred once per
block regardless of its frequency, and the texts are shuffled once.

Blocks contain many words and n-grams, so these are shuffled as arrays, grouped by model partition.
Blocks are scored in a few sequential waves, each cleaning up its shuffle files before the next.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from placevault.llm import arrays
from placevault.llm.context_tree import MAX_DEPTH, compute_ngram_probabilities
from placevault.llm.frames import materialize, partition_prefix_sum, text_or_empty
from placevault.operators.schema import union_all
from placevault.runtime.scratch import ScratchDir
from placevault.runtime.settings import session_setting
from placevault.runtime.sizing import estimate_size_bytes

# Words never contain whitespace, so a newline can mark end of text as both a token and a byte.
_END_TOKEN = "\n"
_SMOOTHING = 0.1
_ROW_BYTES = 32
_BYTES_PER_LIST = 2048
# N-grams are hash-partitioned modulo this prime, so that every byte affects the partition.
_HASH_PRIME = 1_000_003
_STORED_BYTES_PER_PART = 2**22
_STORED_BYTES_PER_WAVE = 2**25
_MAX_TASK_WAVES = 4
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
_LOOKUP_REQUEST_SCHEMA = (
    "block long, part long, words array<string>, grams array<long>, counts array<long>"
)
_WORD_COUNTS_SCHEMA = "block long, words array<string>, counts array<long>, n_tokens long, n_distinct long"
_NGRAM_PROBS_SCHEMA = "block long, grams array<long>, log10 array<double>"
_DOC_TOTALS_SCHEMA = (
    "doc_id long, learnt boolean, n_tokens long, n_known long, log_counts double, "
    "n_bytes long, score double"
)


def score_texts(
    docs: DataFrame, train_filter: Column, depth: int = 3, block_bytes: int = 2**23
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score every row.

    ASCII letters are lowercased. Texts are tokenized on ASCII whitespace and an end token is
    appended. The context tree models the tokens as bytes, with single spaces between words and a
    newline as the end token, using a context of ``depth`` bytes.

    A null text is treated as empty and has only the end token. A null filter value is treated as
    false. Duplicate rows are counted in training and preserved in the output. With no training
    data, every byte costs 8 bits.

    Returns:
        ``doc_id``; ``learnt``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
        ``train_tokens``; ``base_score``, the log10 probability under the smoothed unigram model;
        ``score``, the log10 probability under the context tree; and its code length
        ``bits_per_byte``.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch, session_setting(
        spark, _PARQUET_CODEC_CONF, "zstd"
    ):
        blocks = _assign_blocks(docs, train_filter, block_bytes, scratch)
        size_bytes = estimate_size_bytes(blocks)
        n_parts = size_bytes // _STORED_BYTES_PER_PART + 1
        with ScratchDir(spark) as train_scratch:
            requests = materialize(
                blocks.mapInArrow(
                    partial(_build_lookup_requests, depth, n_parts),
                    _LOOKUP_REQUEST_SCHEMA,
                ),
                train_scratch,
            )
            word_requests, ngram_requests = (
                requests.filter(isnotnull(name)) for name in ("words", "grams")
            )
            ngram_probs = compute_ngram_probabilities(
                materialize(_sum_ngram_counts(ngram_requests), train_scratch), depth
            )
            word_results = materialize(_count_words(word_requests), scratch)
            ngram_results = materialize(
                _join_ngram_probabilities(ngram_requests, ngram_probs, n_parts), scratch
            )
        total_exprs = (zeroifnull(F.sum(name)) for name in ("n_tokens", "n_distinct"))
        n_tokens, n_distinct = word_results.agg(*total_exprs).first()
        lookups = _union_lookup_results(word_results, ngram_results)
        n_waves = min(size_bytes // _STORED_BYTES_PER_WAVE + 1, _MAX_TASK_WAVES)
        wave_filters = (
            pmod("block", lit(_HASH_PRIME)) % n_waves == n for n in range(n_waves)
        )
        doc_totals = union_all(
            [
                _score(blocks.filter(in_wave), lookups.filter(in_wave), depth)
                for in_wave in wave_filters
            ]
        )

    log_normalizer = float(np.log10(n_tokens + _SMOOTHING * (n_distinct + 1)))
    return doc_totals.select(
        "doc_id",
        "learnt",
        "n_tokens",
        "n_known",
        lit(n_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        expr("-score * log2(10) / n_bytes AS bits_per_byte"),
    )


def _assign_blocks(
    docs: DataFrame, train_filter: Column, block_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Materialize documents in blocks of consecutive rows, so duplicates cannot skew block sizes."""
    rows = docs.select(
        col("doc_id").cast("long"),
        coalesce(train_filter, lit(False)).alias("learnt"),
        text_or_empty().alias("text"),
    )
    with_offsets = rows.withColumn(
        "block", partition_prefix_sum(octet_length("text") + _ROW_BYTES)
    )
    block_id = expr(
        f"shiftleft(CAST(spark_partition_id() AS LONG), 32) + block DIV {block_bytes}"
    )
    return materialize(with_offsets.withColumn("block", block_id), scratch)


def _count_words(requests: DataFrame) -> DataFrame:
    """Return each ``words`` array with its training ``counts`` summed across all blocks.

    The first row of each partition also holds that partition's total and distinct token counts.
    """

    def count_partition(partition: pa.Table) -> pa.Table:
        words, counts = (
            partition[name].combine_chunks() for name in ("words", "counts")
        )
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(word_ids, counts.flatten().to_numpy()).astype(np.int64)
        is_first = np.arange(len(partition)) == 0
        return pa.table(
            {
                "block": partition["block"],
                "words": words,
                "counts": _to_lists_like(words, totals[word_ids]),
                "n_tokens": is_first * totals.sum(),
                "n_distinct": is_first * np.count_nonzero(totals),
            }
        )

    return (
        requests.drop("grams")
        .groupBy("part")
        .applyInArrow(count_partition, _WORD_COUNTS_SCHEMA)
    )


def _sum_ngram_counts(requests: DataFrame) -> DataFrame:
    """Return each distinct ``gram`` with its total training count ``n``."""

    def sum_partition(partition: pa.Table) -> pa.Table:
        ngrams, counts = (
            partition[name].combine_chunks().flatten() for name in ("grams", "counts")
        )
        return pa.table(list(_sum_by_key(ngrams, counts.to_numpy())), ["gram", "n"])

    grouped = requests.select("part", "grams", "counts").groupBy("part")
    return grouped.applyInArrow(sum_partition, "gram long, n long")


def _join_ngram_probabilities(
    requests: DataFrame, ngram_probs: DataFrame, n_parts: int
) -> DataFrame:
    """Return each ``grams`` array with a parallel array of ``log10`` probabilities."""

    def join_partition(partition: pa.Table, model: pa.Table) -> pa.Table:
        ngrams = partition["grams"].combine_chunks()
        indices = pc.index_in(ngrams.flatten(), model["gram"]).to_numpy()
        log_probs = _to_lists_like(ngrams, model["log10"].to_numpy()[indices])
        return pa.table(
            {"block": partition["block"], "grams": ngrams, "log10": log_probs}
        )

    grouped_requests = requests.select("part", "block", "grams").groupBy("part")
    grouped_probs = ngram_probs.withColumn(
        "part", col("gram") % _HASH_PRIME % n_parts
    ).groupBy("part")
    return grouped_requests.cogroup(grouped_probs).applyInArrow(
        join_partition, _NGRAM_PROBS_SCHEMA
    )


def _to_lists_like(lists: pa.ListArray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lists.value_lengths().to_numpy()), values
    )


def _union_lookup_results(
    word_results: DataFrame, ngram_results: DataFrame
) -> DataFrame:
    """Union the word and n-gram lookup results, filling missing columns with empty arrays.

    Nulls are avoided because converting consecutive null arrays to Arrow takes quadratic time.
    """
    words = word_results.select("block", "words", "counts")
    ngrams = ngram_results.withColumns(dict.fromkeys(("words", "counts"), array()))
    return words.withColumns(dict.fromkeys(("grams", "log10"), array())).unionByName(
        ngrams
    )


def _score(blocks: DataFrame, lookups: DataFrame, depth: int) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(lookups.groupBy("block"))
    doc_totals = cogrouped.applyInArrow(
        lambda block, block_lookups: _score_block(block, block_lookups, depth),
        _DOC_TOTALS_SCHEMA,
    )
    return materialize(doc_totals)


def _extract_tokens_and_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, each token's row index, the n-grams, and the n-gram count per text."""
    words, word_rows = arrays.split_words(pc.ascii_lower(texts.cast(pa.string())))
    tokens = pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(texts))])
    token_rows = np.concatenate([word_rows, np.arange(len(texts))])

    word_offsets = arrays.lengths_to_offsets(
        np.bincount(word_rows, minlength=len(texts))
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(word_offsets, words), " ")
    data, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(_END_TOKEN * depth, joined, _END_TOKEN, "")
    )
    ngrams = np.zeros(len(data), np.int64)
    ngram_bytes = ngrams.view(np.uint8).reshape(-1, 8)
    for lag in range(depth + 1):
        ngram_bytes[lag:, lag] = data[: len(data) - lag]
    is_target = np.ones(len(data), bool)
    is_target[offsets[:-1, None] + np.arange(depth)] = False
    return tokens, token_rows, ngrams[is_target], np.diff(offsets) - depth


def _sum_by_key(keys: pa.Array, values: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    encoded = keys.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), values).astype(
        np.int64
    )


def _build_lookup_requests(
    depth: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "block"):
        for block_slice in arrays.equal_key_slices(batch["block"].to_numpy()):
            yield from _build_block_requests(batch[block_slice], depth, n_parts)


def _build_block_requests(
    block: pa.RecordBatch, depth: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    is_train = block["learnt"].to_numpy(zero_copy_only=False)
    # Pack the training flag into each n-gram's lowest bit, so a single sort yields the counts.
    flagged_ngrams = np.empty(block["text"].nbytes + len(block), np.int64)
    n_flagged = 0
    partial_counts = []
    for chunk in arrays.text_slices(block["text"]):
        tokens, token_rows, ngrams, ngrams_per_doc = _extract_tokens_and_ngrams(
            block["text"][chunk], depth
        )
        partial_counts.append(_sum_by_key(tokens, is_train[chunk][token_rows]))
        flagged_ngrams[n_flagged:][: len(ngrams)] = ngrams << 1 | np.repeat(
            is_train[chunk], ngrams_per_doc
        )
        n_flagged += len(ngrams)
    for columns in (
        _build_word_lists(partial_counts, n_parts),
        _build_ngram_lists(flagged_ngrams[:n_flagged], n_parts),
    ):
        n_rows = len(columns["part"])
        defaults = {
            "block": pa.repeat(block["block"][0], n_rows),
            "part": columns["part"],
            "words": pa.nulls(n_rows, pa.list_(pa.string())),
            "grams": pa.nulls(n_rows, pa.list_(pa.int64())),
        }
        yield pa.record_batch(defaults | columns)


def _build_word_lists(
    partial_counts: list[tuple[pa.Array, np.ndarray]], n_parts: int
) -> dict[str, pa.Array]:
    """Hash-partition the distinct ``words`` and their ``counts`` into short lists."""
    words, counts = zip(*partial_counts)
    words, counts = _sum_by_key(pa.concat_arrays(words), np.concatenate(counts))
    hashes = map(zlib.crc32, words.view(pa.binary()).to_numpy(zero_copy_only=False))
    partition_ids = np.fromiter(hashes, np.int64, len(words)) % n_parts
    return _split_into_lists(
        "words", words, pc.binary_length(words).to_numpy(), counts, partition_ids
    )


def _build_ngram_lists(flagged_ngrams: np.ndarray, n_parts: int) -> dict[str, pa.Array]:
    """Hash-partition the distinct ``grams`` and their ``counts`` into short, sorted lists."""
    flagged_ngrams.sort()
    run_ends = np.flatnonzero(
        np.append(flagged_ngrams[1:] != flagged_ngrams[:-1], True)
    )
    ngrams, first_indices = np.unique(flagged_ngrams[run_ends] >> 1, return_index=True)
    counts = np.add.reduceat(
        np.diff(run_ends, prepend=-1) * (flagged_ngrams[run_ends] & 1), first_indices
    )
    sizes = np.full(len(ngrams), ngrams.itemsize)
    return _split_into_lists(
        "grams", pa.array(ngrams), sizes, counts, ngrams % _HASH_PRIME % n_parts
    )


def _split_into_lists(
    key_column: str,
    keys: pa.Array,
    sizes: np.ndarray,
    counts: np.ndarray,
    partition_ids: np.ndarray,
) -> dict[str, pa.Array]:
    """Group keys and counts by partition, in lists of about ``_BYTES_PER_LIST`` key bytes."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max())), kind="stable"
    )
    list_ids = (
        partition_ids[order]
        + arrays.lengths_to_offsets(sizes[order])[:-1] // _BYTES_PER_LIST
    )
    offsets = np.flatnonzero(np.diff(list_ids, prepend=-1, append=-1))
    return {
        "part": pa.array(partition_ids[order[offsets[:-1]]]),
        key_column: pa.ListArray.from_arrays(offsets, keys.take(order)),
        "counts": pa.ListArray.from_arrays(offsets, counts[order]),
    }


def _score_block(block: pa.Table, lookups: pa.Table, depth: int) -> pa.Table:
    texts = block["text"].combine_chunks()
    chunks = list(arrays.text_slices(texts))
    tokens, token_rows, ngrams, ngrams_per_doc = zip(
        *(_extract_tokens_and_ngrams(texts[chunk], depth) for chunk in chunks)
    )
    word_indices = _find_key_indices(tokens, lookups["words"])
    ngram_indices = _find_key_indices(ngrams, lookups["grams"])
    counts, log_probs = (
        pc.list_flatten(lookups[name]).to_numpy() for name in ("counts", "log10")
    )
    log_counts = np.log10(counts + _SMOOTHING)

    def score_chunk(
        chunk: slice,
        word_ids: np.ndarray,
        row_indices: np.ndarray,
        ngram_ids: np.ndarray,
        n_bytes: np.ndarray,
    ) -> pa.Table:
        return pa.table(
            {
                "doc_id": block["doc_id"][chunk],
                "learnt": block["learnt"][chunk],
                "n_tokens": np.bincount(row_indices),
                "n_known": np.bincount(row_indices, counts.take(word_ids) > 0).astype(
                    np.int64
                ),
                "log_counts": np.bincount(row_indices, log_counts.take(word_ids)),
                "n_bytes": n_bytes,
                "score": np.bincount(
                    np.arange(len(n_bytes)).repeat(n_bytes), log_probs[ngram_ids]
                ),
            }
        )

    return pa.concat_tables(
        map(
            score_chunk, chunks, word_indices, token_rows, ngram_indices, ngrams_per_doc
        )
    )


def _find_key_indices(
    key_chunks: Sequence[pa.Array | np.ndarray], lists: pa.ChunkedArray
) -> list[np.ndarray]:
    """Return each chunk's key indices in the flattened ``lists``, building the hash table once."""
    indices = pc.index_in(pa.chunked_array(key_chunks), pc.list_flatten(lists))
    offsets = arrays.lengths_to_offsets([len(keys) for keys in key_chunks])
    return [indices[start:end].to_numpy() for start, end in pairwise(offsets)]
