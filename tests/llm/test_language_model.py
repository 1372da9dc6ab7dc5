"""Test scores against a recursive context-tree weighting (CTW) reference using exact fractions."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from placevault.llm import queries
from placevault.llm.context_tree import compute_ngram_probabilities
from placevault.llm.language_model import score_texts
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    tokenize_lowercase,
    make_edge_case_rows,
    prose,
)
from tests.support.execution import records_moved
from tests.support.rows import table


def iter_bit_events(text, depth):
    """Yield (preceding bits in the byte, preceding bytes in reverse, bit) for each bit of a text."""
    data = ("\n" * depth + " ".join(tokenize_lowercase(text)) + "\n").encode()
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events, depth):
    """Return the CTW probability of a sequence of (context, bit) events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth or not events:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


def reference_scores(train_texts, texts, depth):
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, *event in iter_bit_events(text, depth):
            trees[prefix].append(event)
    eval_events = {event for text in texts for event in iter_bit_events(text, depth)}
    train_probs = {
        prefix: weighted_probability(trees[prefix], depth)
        for prefix in {e[0] for e in eval_events}
    }
    log_probs = {
        e: math.log10(
            weighted_probability([*trees[e[0]], e[1:]], depth) / train_probs[e[0]]
        )
        for e in eval_events
    }
    return [
        sum(log_probs[event] for event in iter_bit_events(text, depth))
        for text in texts
    ]


def reference_baselines(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), pytest.approx(base_score)


def baseline_of(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score


@pytest.mark.parametrize("depth", [0, 3, 5])
def test_scores_match_recursive_reference(spark, depth):
    texts = [
        "abab abab Abba",
        "the cat\tTHE  hat the",
        None,
        "abab abab Abba",
        "the é",
        "",
        "xyz",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)), "block", "score")
    scored = sorted(
        score_texts(docs_df, col("doc_id") < 4, depth, block_bytes=40).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        reference_scores(texts[:4], texts, depth)
    )
    assert list(map(baseline_of, scored)) == list(reference_baselines(texts[:4], texts))


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    counts = {
        (0x6162, 0x63): 10**12,
        (0x6162, 0x64): 3,
        (0x7862, 0x63): 40,
        (0x0102, 0xFF): 1,
    }
    contexts = (0x6162, 0x7862, 0x0102, 0x5562, 0x5555)
    ngrams = [
        (c << 8 | byte, counts.get((c, byte), 0))
        for c in contexts
        for byte in range(256)
    ]
    probabilities_df = compute_ngram_probabilities(
        table(spark, "gram long, n long", ngrams), 2
    )
    totals = (
        probabilities_df.groupBy(shiftright("gram", 8))
        .agg(F.sum(F.pow(10, "log10")))
        .collect()
    )
    assert dict(totals) == pytest.approx(dict.fromkeys(contexts, 1))


def test_edge_cases_are_scored_and_noise_has_higher_bits_per_byte(
    spark, nothing_is_small
):
    rows = [
        *make_edge_case_rows(),
        (1, prose("unseen", 300)),
        (2, prose("unseen", 300)[::-1]),
    ]
    scored = score_texts(make_documents_df(spark, rows), F.abs("doc_id") > 2).collect()
    train_texts = [text for doc_id, text in rows if abs(doc_id or 0) > 2]
    doc_ids, texts = zip(*rows)
    expected = list(zip(doc_ids, reference_baselines(train_texts, texts)))
    assert len(scored) == len(rows)
    assert all((row.doc_id, baseline_of(row)) in expected for row in scored)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits_per_byte[1] < 2.5 < 6 < bits_per_byte[2]


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(False), depth=1
    ).collect()
    assert (row.bits_per_byte, row.n_known, row.train_tokens) == (
        pytest.approx(8),
        0,
        0,
    )
    assert score_texts(make_documents_df(spark, []), lit(True), depth=1).collect() == []


def test_avoids_shuffling_one_record_per_ngram_per_block(spark, nothing_is_small):
    text = random.Random(0).randbytes(1000).hex()
    n_distinct_ngrams = len({text[i : i + 3] for i in range(len(text))})
    docs_df = make_documents_df(spark, [(n, text) for n in range(300)])
    with records_moved(spark) as metrics:
        scored = score_texts(docs_df, lit(True), depth=2, block_bytes=2000).collect()
    assert len(scored) == 300 and len({row.score for row in scored}) == 1
    assert metrics["shuffled"] < 300 * n_distinct_ngrams / 2


def test_avoids_shuffling_one_record_per_word_per_block(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("placevault.llm.language_model._STORED_BYTES_PER_PART", 4000)
    texts = [" ".join(map(str, range(20 * n, 20 * n + 2000))) for n in range(50)]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    with records_moved(spark) as metrics:
        scored = sorted(
            score_texts(docs_df, col("doc_id") < 40, 0, block_bytes=2000).collect()
        )
    assert list(map(baseline_of, scored)) == list(
        reference_baselines(texts[:40], texts)
    )
    assert metrics["shuffled"] < 50 * 2000 / 10


def test_scores_are_independent_of_partition_and_batch_sizes(spark, monkeypatch):
    texts = [prose(n, 3) for n in range(12)]
    monkeypatch.setattr("placevault.llm.language_model._STORED_BYTES_PER_PART", 500)
    monkeypatch.setattr("placevault.llm.language_model._STORED_BYTES_PER_WAVE", 100)
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    scored = sorted(
        score_texts(docs_df, col("doc_id") < 4, 1, block_bytes=40).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        reference_scores(texts[:4], texts, 1)
    )


def test_query_uses_five_byte_context(spark, tmp_path):
    rows = [(n, ["xabcd1", "yabcd2"][n % 2]) for n in range(200)]
    docs_df = make_documents_df(spark, [*rows, (None, "xabcd2")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = queries.language_model_scores(spark, str(tmp_path))
    scores = dict(scored_df["doc_id", "score"].collect())
    assert scores[None] < scores[0] - 1


def test_query_scores_dataset_documents(spark):
    rows = sorted(read_dataset_rows("documents", "doc_id text"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    texts = [text for _, text in rows]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    scored = sorted(queries.language_model_scores(spark, get_dataset_path()).collect())
    assert [row.held_out for row in scored] == held_out
    assert list(map(baseline_of, scored)) == list(
        reference_baselines(train_texts, texts)
    )
    assert mean(row.bits_per_byte for row in scored if row.held_out) < 3
