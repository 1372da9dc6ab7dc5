"""Tests for the compression classifier on held-out documents. The low-quality text is synthetic."""

import zlib
from statistics import mean

import pytest
from pyspark.sql import functions as F

from placevault.llm import queries
from placevault.llm.quality import CompressionClassifier
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.rows import assert_rows_equal, column, table


def junk(seed, n_words):
    return prose(seed, n_words).upper().replace(" ", "!!! ")


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


ROWS = [(n, (prose if n % 3 else junk)(n, 200)) for n in range(450)]
LABELS = [(n, int(n % 3 > 0)) for n in range(450)]


@pytest.fixture(scope="module")
def classifier(spark):
    return CompressionClassifier.fit(
        make_documents_df(spark, ROWS), make_labels_df(spark, LABELS)
    )


def test_keeps_unseen_prose_and_drops_junk_regardless_of_length(spark, classifier):
    good_rows = [
        (None, prose("a", 40)),
        (1, prose("b", 20_000)),
        *[(2, prose("c", 99))] * 2,
    ]
    docs_df = make_documents_df(
        spark, [*good_rows, (1, junk("d", 40)), (3, junk("e", 20_000))], "score"
    )
    assert_rows_equal(
        classifier.keep_good(docs_df), [(*row, "score") for row in good_rows]
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, classifier):
    scores = column(
        make_documents_df(spark, make_edge_case_rows()).select(
            classifier.score("text").alias("s")
        ),
        "s",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark, classifier):
    docs_df = make_documents_df(
        spark, [*ROWS[::-1], *ROWS[:50], *make_edge_case_rows()], "label", "hash"
    ).repartition(5)
    invalid_labels = [
        (None, 1),
        (9001, None),
        (9002, 7),
        (9004, 0),
        (9004, 1),
        (12345, 1),
    ]
    assert (
        CompressionClassifier.fit(
            docs_df, make_labels_df(spark, LABELS * 2 + invalid_labels)
        )
        == classifier
    )


@pytest.mark.parametrize("n_labels, low, high", [(0, 0.5, 0.5), (40, 0.9, 1)])
def test_fit_with_no_labels_or_only_positive_labels(spark, n_labels, low, high):
    docs_df = make_documents_df(spark, [*ROWS[:38], (38, None), (39, "")])
    model = CompressionClassifier.fit(
        docs_df, make_labels_df(spark, [(n, 1) for n in range(n_labels)])
    )
    min_score, max_score = docs_df.agg(
        F.min(model.score("text")), F.max(model.score("text"))
    ).first()
    assert low <= min_score <= max_score <= high


def test_held_out_accuracy_and_calibration_on_dataset(spark):
    true_labels = dict(read_dataset_rows("labels", "doc_id quality", "sf0.1"))
    scored_rows = queries.quality_scores(spark, get_dataset_path("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    held_out = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in held_out
                if true_labels[row.doc_id] == label
            )
            > 0.95
        )
    assert mean((row.score - true_labels[row.doc_id]) ** 2 for row in held_out) < 0.02
