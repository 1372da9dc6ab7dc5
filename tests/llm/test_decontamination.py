"""Test retrieval against exhaustive BM25, and detection of injected leaks. Items are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from placevault.llm import queries
from placevault.llm.block_max import BlockMaxIndex
from placevault.llm.decontamination import (
    to_continuation_items,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.execution import get_query_plan
from tests.support.rows import assert_rows_equal, table

BENCHMARK_ITEMS = [
    (n, prose(f"question {n}", 20 + n), prose(f"answer {n}", 6)) for n in range(12)
]
EDGE_CASE_ITEMS = [
    (20, None, None),
    (21, "?!", ""),
    (22, None, prose("alone", 15)),
    (None, *BENCHMARK_ITEMS[9][1:]),
]


def items(spark, rows):
    return table(spark, "item_id long, question string, answer string", rows)


def get_item_text(item_id):
    return " ".join(BENCHMARK_ITEMS[item_id][1:])


def perturb_text(text):
    return " ".join(
        "other" if i % 9 == 8 else word for i, word in enumerate(text.split())
    )


CONTAMINATED_DOCS = [
    (1, f"{prose(1, 500)} {get_item_text(1)} {prose(2, 300)}"),
    (2, get_item_text(2).upper().replace("SS", "ß").replace(" ", "!! “")),
    (3, f"{prose(3, 50)} {BENCHMARK_ITEMS[3][1]} {prose(4, 50)}"),
    (4, f"{get_item_text(4)} {prose(5, 200)} {get_item_text(5)} {get_item_text(4)}"),
    (5, perturb_text(get_item_text(6))),
    (None, get_item_text(7)),
    (6, EDGE_CASE_ITEMS[2][2]),
    (7, get_item_text(9)),
]
CLEAN_DOCS = [
    (11, " ".join(sorted(get_item_text(1).split()))),
    (12, f"{prose(6, 100)} {BENCHMARK_ITEMS[2][2]}"),
    (1, prose(7, 100)),
    *make_edge_case_rows(),
]
EXPECTED_MATCHES = [
    (1, 1),
    (2, 2),
    (3, 3),
    (4, 4),
    (4, 5),
    (5, 6),
    (None, 7),
    (6, 22),
    (7, 9),
    (7, None),
]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_block_max_wand_matches_exhaustive_bm25(threshold):
    rng = random.Random(0)

    def sample_terms(n):
        return rng.choices(range(300), [1 / (rank + 1) for rank in range(300)], k=n)

    texts = [sample_terms(rng.randint(1, 30)) for _ in range(150)] + [[299]]
    query_terms = [sample_terms(rng.randint(0, 200)) for _ in range(40)] + texts[:5]
    doc_freq = Counter(term for text in texts for term in set(text))
    avg_length = sum(map(len, texts)) / len(texts)

    def bm25(query, text):
        return sum(
            math.log(1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / avg_length)))
            for term, tf in Counter(text).items()
            if term in query
        )

    def flatten(term_lists):
        return np.array(
            [(i, term) for i, terms in enumerate(term_lists) for term in terms]
        ).T

    scores = {
        (q, t): bm25(set(query), text) / bm25(text, text)
        for q, query in enumerate(query_terms)
        for t, text in enumerate(texts)
    }
    index = BlockMaxIndex(*flatten(texts), np.ones(sum(map(len, texts)), bool))
    actual = {
        (query, item): score
        for query, item, score in index.search(*flatten(query_terms), threshold)
    }
    assert actual == pytest.approx(
        {pair: s for pair, s in scores.items() if s >= threshold}
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 1500])
def test_finds_injected_leaks_without_false_positives(spark, shard_bytes):
    docs_df = make_documents_df(
        spark, CONTAMINATED_DOCS + CLEAN_DOCS, "item_id", "score"
    )
    leaks = find_leaks(
        docs_df,
        items(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        shard_bytes=shard_bytes,
    ).collect()
    assert_rows_equal([leak[:2] for leak in leaks], EXPECTED_MATCHES)
    overlaps = {
        leak.doc_id: (leak.question_overlap, leak.answer_overlap) for leak in leaks
    }
    assert (overlaps[1], overlaps[3]) == ((1, 1), (1, 0))


def test_metrics_are_independent_of_benchmark_sharding(spark):
    docs_df = make_documents_df(spark, CONTAMINATED_DOCS)
    benchmark_df = items(
        spark, [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS, (30, prose("longest", 150), "yes")]
    )

    def collect_metrics(shard_bytes):
        leaks = find_leaks(docs_df, benchmark_df, shard_bytes=shard_bytes).collect()
        return {
            (*leak[:2], col_idx): leak[col_idx]
            for leak in leaks
            for col_idx in (2, 3, 4)
        }

    assert collect_metrics(2000) == pytest.approx(collect_metrics(2**20), rel=1e-12)


def test_finds_item_at_any_offset_across_passage_boundaries(spark):
    rows = [
        (n, f"{prose(n, n)} {get_item_text(11)} {prose('end', n % 3)}")
        for n in range(200)
    ]
    leaks_df = find_leaks(make_documents_df(spark, rows), items(spark, BENCHMARK_ITEMS))
    assert_rows_equal(
        leaks_df.drop("score"), [(doc_id, 11, 1.0, 1.0) for doc_id in range(200)]
    )


def test_full_answer_and_13_gram_matches_count_as_leaks(spark):
    question = prose("long question", 60)
    answer = prose("long answer", 11)
    quotes = [answer, *(" ".join(question.split()[20:][:n]) for n in (13, 12))]
    rows = [
        (n, f"{prose(n, 55)} says {quote} so {prose(9, 40)}")
        for n, quote in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        items(spark, [*BENCHMARK_ITEMS, (30, question, answer)]),
    )
    assert_rows_equal(leaks_df["doc_id", "item_id"], [(0, 30), (1, 30)])


def test_retrieval_matches_brute_force_verification(spark):
    rng = random.Random(0)
    vocabulary = prose("few words", 40).split()

    def sample_words(max_words):
        return rng.choices(
            vocabulary[: rng.choice([2, 40, 40])], k=rng.randint(1, max_words)
        )

    def is_leak(text, question, answer):
        item_words = question + answer

        def find_ngram_matches(n):
            starts = range(len(item_words) - n + 1)
            return [
                start
                for start in starts
                if f" {' '.join(item_words[start : start + n])} " in f" {text} "
            ]

        n = min(4, len(item_words))
        covered = {
            start + offset for start in find_ngram_matches(n) for offset in range(n)
        }
        n_question_covered = sum(pos < len(question) for pos in covered)
        overlap = max(
            n_question_covered / len(question),
            (len(covered) - n_question_covered) / len(answer),
        )
        return find_ngram_matches(13) or (
            len(covered) >= min(10, len(item_words)) and overlap >= 0.6
        )

    qa_pairs = [(sample_words(40), sample_words(15)) for _ in range(50)] + [
        (["x"], ["y"])
    ]
    rows = []
    for n in range(400):
        words = sum(rng.choice(qa_pairs), [])
        spans = (
            words[rng.randrange(len(words)) :][: rng.randint(4, 16)] for _ in range(2)
        )
        rows.append(
            (n, " ".join(word for span in spans for word in sample_words(12) + span))
        )
    expected = [
        (n, i)
        for n, text in rows
        for i, pair in enumerate(qa_pairs)
        if is_leak(text, *pair)
    ]
    assert len(expected) > 100
    benchmark_df = items(
        spark, [(i, *map(" ".join, pair)) for i, pair in enumerate(qa_pairs)]
    )
    assert_rows_equal(
        find_leaks(make_documents_df(spark, rows), benchmark_df)["doc_id", "item_id"],
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 2000])
def test_drops_only_contaminated_rows(spark, shard_bytes):
    docs_df = make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS, "question")
    clean_df = drop_contaminated(
        docs_df,
        items(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        shard_bytes=shard_bytes,
    )
    assert "Exchange" not in get_query_plan(clean_df)
    assert_rows_equal(clean_df, [(*row, "question") for row in CLEAN_DOCS])


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), items(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, CONTAMINATED_DOCS), items(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, [(1, None)]), items(spark, EDGE_CASE_ITEMS[:2])
        ).collect()
        == []
    )


def test_splits_text_into_question_and_continuation(spark):
    texts_df = table(
        spark, "item_id long, text string", [(1, "a b\nc d"), (2, "a"), (3, None)]
    )
    assert_rows_equal(
        to_continuation_items(texts_df), [(1, "a b c", "d"), (2, "a", ""), (3, "", "")]
    )


def test_benchmark_leaks_query_finds_items_in_dataset_documents(spark):
    def read_normalized(table_name, id_col):
        rows = read_dataset_rows(table_name, f"{id_col} text", "sf0.01")
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', t.lower()))} ")
            for row_id, t in rows
        ]

    docs = read_normalized("documents", "doc_id")
    benchmark = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in benchmark
        if item_text in text
    ]
    assert expected
    leaks_df = queries.benchmark_leaks(spark, get_dataset_path("sf0.01"))
    assert_rows_equal(leaks_df["doc_id", "item_id"], expected)
