"""Benchmark decontamination: detect and remove documents that leak evaluation items.

Benchmark items are indexed with BM25. Each document passage is a query, restricted to the words
that could contribute to an n-gram match with some item. Candidate items are retrieved using a lower
bound on the score of any leak, then verified by the passage's overlap with the question and answer.
The index is shipped to the executors, so the corpus is never shuffled. A benchmark larger than
``shard_bytes`` is split into shards, each requiring one pass over the corpus. All shards use
benchmark-wide statistics, so the result does not depend on the sharding.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    ceil,
    concat_ws,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from placevault.llm import bm25
from placevault.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
    text_slices,
)
from placevault.llm.block_max import BlockMaxIndex
from placevault.llm.frames import materialize, text_or_empty
from placevault.llm.sharding import iter_broadcast_shards
from placevault.runtime.scratch import ScratchDir

SHARD_BYTES = 2**24
_HASH_FACTOR = 0x5851F42D4C957F2D
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak. Words are lowercased alphanumeric runs.

    Attributes:
        gram_words: n-gram size. An item's word is covered if it is part of an n-gram that also
            occurs in the passage. A shorter item is treated as a single n-gram.
        min_overlap: minimum fraction of covered words in either the question or the answer.
        min_words: minimum total number of covered words. A shorter item must be fully covered.
        stride_words: stride between passages, which overlap by the length of the longest item.
        run_words: number of consecutive matching words that counts as a leak regardless of overlap.
    """

    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    stride_words: int = 64
    run_words: int = 13


def to_continuation_items(
    benchmark: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each item's ``text`` into a ``question`` prefix and an ``answer`` continuation."""
    words = regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)
    question_length = ceil(size(words) * (1 - answer_fraction)).cast("int")
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item, with metrics from the best-matching passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    ``score``, ``question_overlap`` and ``answer_overlap``. Null or empty texts and items without
    words never match, and an item without a question is scored on its answer. Null ids are
    preserved, and duplicate documents or items produce duplicate rows. ``score`` is the passage's
    BM25 score normalized by the score of the item's own question.
    """
    shard_results = (
        docs.select("doc_id", inline(leaks))
        for leaks in _leak_columns_by_shard(items, rule, shard_bytes)
    )
    return reduce(DataFrame.union, shard_results)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows whose text :func:`find_leaks` would flag, and return the rest unchanged."""
    for shard_idx, leaks in enumerate(_leak_columns_by_shard(items, rule, shard_bytes)):
        docs = (materialize(docs) if shard_idx else docs).where(size(leaks) == 0)
    return docs


def _leak_columns_by_shard(
    items: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark shard, listing the items that ``text`` leaks."""
    item_bytes = octet_length(concat_ws(" ", "question", "answer")) + 16
    items = items.select("item_id", "question", "answer")
    with ScratchDir(items.sparkSession) as scratch:
        lookup_statistics = _build_statistics_lookup(items, scratch)
        for shard in iter_broadcast_shards(items, item_bytes, shard_bytes):
            yield _BenchmarkShard(shard, rule, lookup_statistics).column()


def _build_statistics_lookup(
    items: DataFrame, scratch: ScratchDir
) -> Callable[[pa.Array], bm25.CorpusStatistics]:
    """Return a function that maps a vocabulary to BM25 statistics over all non-empty items."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, row_indices = _words(batch["text"].cast(pa.string()))
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            yield pa.record_batch({"words": pa.ListArray.from_arrays(offsets, words)})

    texts = items.select(concat_ws(" ", "question", "answer").alias("text"))
    tokenized = materialize(
        texts.mapInArrow(tokenize_batches, "words array<string>").where(
            "size(words) > 0"
        ),
        scratch,
    )
    lengths = tokenized.selectExpr("size(words) AS n")
    length_stats = lengths.selectExpr(
        "count(*)", "coalesce(avg(n), 1)", "coalesce(max(n), 0)"
    ).first()
    item_words = tokenized.select(explode(array_distinct("words")).alias("word"))
    doc_freqs = materialize(item_words.groupBy("word").count(), scratch)

    def lookup_statistics(vocabulary: pa.Array) -> bm25.CorpusStatistics:
        vocabulary_df = items.sparkSession.createDataFrame(
            pa.table({"word": vocabulary})
        )
        matched = doc_freqs.join(vocabulary_df, "word", "semi").toArrow()
        counts = matched["count"].take(pc.index_in(vocabulary, matched["word"]))
        return bm25.CorpusStatistics(*length_stats, counts.to_numpy())

    return lookup_statistics


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = to_byte_buffer(normalized)
    return split_words(
        to_binary_array(_ASCII_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))


def _gram_hashes(terms: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each n-gram in ``terms``."""
    hashes = np.zeros(max(len(terms) - n + 1, 0), np.int64)
    for offset in range(n):
        hashes += terms[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    return hashes


class _BenchmarkShard:
    """A shard of benchmark items and its BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        rule: LeakRule,
        lookup_statistics: Callable[[pa.Array], bm25.CorpusStatistics],
    ) -> None:
        questions, answers = (
            items[name].cast(pa.string()).fill_null("").combine_chunks()
            for name in ("question", "answer")
        )
        words, item_indices = _words(
            pc.binary_join_element_wise(questions, answers, " ")
        )
        encoded = words.dictionary_encode()
        lengths = np.bincount(item_indices, minlength=len(items))
        global_stats = lookup_statistics(encoded.dictionary)

        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._terms = encoded.indices.to_numpy()
        self._terms_from = lengths_to_offsets(lengths)
        self._asked = np.bincount(_words(questions)[1], minlength=len(items))
        self._longest = global_stats.longest
        metric_fields = [(name, pa.float64()) for name in _METRIC_COLUMNS]
        self._type = pa.list_(
            pa.struct([("item_id", items["item_id"].type), *metric_fields])
        )

        positions = np.arange(len(item_indices)) - self._terms_from[item_indices]
        is_core = positions < np.where(self._asked, self._asked, lengths)[item_indices]
        self._index = BlockMaxIndex(item_indices, self._terms, is_core, global_stats)
        self._impacts = self._index.impacts_of(item_indices, self._terms)

        # A leak covers a minimum number of words, so the sum of that many lowest impacts is a lower
        # bound on its score. A term's impact is split evenly across its occurrences.
        within_min_words = positions < min(rule.min_words, rule.run_words)
        _, posting_indices, term_freqs = np.unique(
            item_indices.astype(np.int64) << 32 | self._terms,
            return_inverse=True,
            return_counts=True,
        )
        word_impacts = self._impacts / term_freqs[posting_indices]
        sorted_impacts = word_impacts[np.lexsort((word_impacts, item_indices))]
        self._thresholds = np.bincount(
            item_indices, sorted_impacts * within_min_words, len(items)
        )

        ngram_sizes = np.minimum(lengths, min(rule.gram_words, rule.run_words))[
            item_indices
        ]
        is_ngram_start = positions + ngram_sizes <= lengths[item_indices]
        self._gram_hashes = {
            n: pa.array(
                _gram_hashes(self._terms, n)[
                    np.flatnonzero(is_ngram_start & (ngram_sizes == n))
                ]
            )
            for n in np.unique(ngram_sizes).tolist()
        }

    def column(self) -> Column:
        @arrow_udf(from_arrow_type(self._type))
        def detect_leaks(texts: pa.Array) -> pa.Array:
            leaks_by_doc = [
                leaks
                for chunk in text_slices(texts)
                for leaks in self._scan(texts[chunk])
            ]
            return pa.array(leaks_by_doc, self._type)

        return detect_leaks(make_valid_utf8("text"))

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        words, doc_indices = _words(texts)
        terms = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        stride = max(self._rule.stride_words, self._longest)
        word_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(texts))
        )
        positions = np.arange(len(terms)) - word_offsets[doc_indices]
        is_passage_start = positions % stride == 0
        passage_starts = np.flatnonzero(is_passage_start)
        passage_indices = np.cumsum(is_passage_start) - 1

        is_query_term = self._in_shared_grams(terms) & (terms >= 0)
        in_previous_passage = (
            is_query_term & (positions >= stride) & (positions % stride < self._longest)
        )
        candidates = self._index.search(
            np.concatenate(
                [
                    passage_indices[is_query_term],
                    passage_indices[in_previous_passage] - 1,
                ]
            ),
            np.concatenate([terms[is_query_term], terms[in_previous_passage]]),
            self._thresholds,
        )

        best_leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage_idx, item_idx, _ in candidates:
            start = passage_starts[passage_idx]
            doc_idx = doc_indices[start]
            end = min(start + stride + self._longest, word_offsets[doc_idx + 1])
            if overlaps := self._verify(item_idx, terms[start:end].tolist()):
                leak = sum(overlaps), self._score(item_idx, terms[start:end]), *overlaps
                best_leaks[doc_idx][item_idx] = max(
                    best_leaks[doc_idx].get(item_idx, leak), leak
                )
        return [
            [(self._ids[item_idx], *leak[1:]) for item_idx, leak in leaks.items()]
            for leaks in best_leaks
        ]

    def _in_shared_grams(self, terms: np.ndarray) -> np.ndarray:
        """Return a mask of the words in n-grams shared with any item. Only these can add overlap."""
        mask = np.zeros(len(terms), bool)
        for n, hashes in self._gram_hashes.items():
            starts = np.flatnonzero(pc.is_in(_gram_hashes(terms, n), hashes))
            mask[starts[:, None] + np.arange(n)] = True
        return mask

    def _score(self, item_idx: int, passage: np.ndarray) -> float:
        """Return the item's score using all the words of the passage as the query."""
        item_slice = slice(self._terms_from[item_idx], self._terms_from[item_idx + 1])
        impacts = dict(
            zip(self._terms[item_slice].tolist(), self._impacts[item_slice].tolist())
        )
        passage_terms = set(passage.tolist())
        return sum(impact for term, impact in impacts.items() if term in passage_terms)

    def _verify(self, item_idx: int, passage: list[int]) -> tuple[float, float] | None:
        """Return the question and answer overlap if the passage leaks the item, otherwise None."""
        item_terms = self._terms[
            self._terms_from[item_idx] : self._terms_from[item_idx + 1]
        ].tolist()
        n = min(self._rule.gram_words, len(item_terms))
        passage_ngrams = set(_ngrams(passage, n))
        covered = [False] * len(item_terms)
        for start, ngram in enumerate(_ngrams(item_terms, n)):
            if ngram in passage_ngrams:
                covered[start : start + n] = [True] * n
        masks = covered[: self._asked[item_idx]], covered[self._asked[item_idx] :]
        question_overlap, answer_overlap = (
            sum(mask) / max(len(mask), 1) for mask in masks
        )
        run_length = self._rule.run_words
        if not set(_ngrams(item_terms, run_length)).isdisjoint(
            _ngrams(passage, run_length)
        ):
            return question_overlap, answer_overlap
        if sum(covered) < min(self._rule.min_words, len(item_terms)):
            return None
        return (
            (question_overlap, answer_overlap)
            if max(question_overlap, answer_overlap) >= self._rule.min_overlap
            else None
        )
