"""Tests for the secret scanner on examples outside its training data.

All keys, tokens and passwords in this file are fake test values.
"""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from placevault.llm import queries
from placevault.llm.secret_features import get_frequent_words
from placevault.llm.secret_scan import SecretScanner
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.execution import get_query_plan
from tests.support.rows import assert_rows_equal, table

HEX_TOKEN = "9f2c41d7e08b5a63c1f4d92e7b30a85c6d1e4f70"
PEM_BEGIN, PEM_END = (
    f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
)
SECRETS = [
    ('token = "{}" and on', HEX_TOKEN),
    ("export DB_PASSWORD={}\n", "c83b1f0a9d27e645b1"),
    ("the key is {}, keep it", "AKIA" + "QZ7WXJ4NVB2KDP6R"),
    ("no digits in {} at all", "AKIA" + "QZTWXJHNVBGKDPYR"),
    ('{{"api_key": "{}"}}', "Zq8Lw3Xv0Tn5Rk2Jd7Hs9Bf4Mc6Gp1Y"),
    ("cloned with {} today", "ghp_" + "h3Kq9Zx1Vb7Nw5Lm2Tj8Rc4Fd6Sg0PyAeUo"),
    ("Authorization: Bearer {}", "dGhpcyBpcyBtYWRlIHVwIGZvciBhIHRlc3Q9Zq8="),
    ("key:\n{}\nend", f"{PEM_BEGIN}\n{'Zq8Lw3Xv0Tn5Rk2J' * 9}\n{PEM_END}"),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} last week",
    f"sha256: {HEX_TOKEN}{HEX_TOKEN[:24]}",
    "id=3f2b8c1e-7a4d-4e9b-b6c2-0d5f8a1e9c37",
    'password = "your_password_here"',
    "token = ${SERVICE_TOKEN}",
    "order 4283063954042639 was sent",
    "see https://example.org/kalo/renvel/shatu-dispra for more",
    "KALORENVELSHATUDISPRA!! and kaloRenvelShatuDispra",
    "-" * 70,
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.for_corpus(make_documents_df(spark, make_edge_case_rows()))


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    clean_rows = [*enumerate(NON_SECRETS, start=100), *make_edge_case_rows()]
    secret_rows = [
        (n, template.format(secret)) for n, (template, secret) in enumerate(SECRETS)
    ]
    docs_df = make_documents_df(
        spark, secret_rows + clean_rows, "_doc", "x", "found", "value", "at", "word"
    )
    redacted_df = scanner.redact(docs_df, lit(None), marker="$1\\")
    assert redacted_df.columns == docs_df.columns
    expected = [(n, template.format("$1\\")) for n, (template, _) in enumerate(SECRETS)]
    assert_rows_equal(redacted_df["doc_id", "text"], expected + clean_rows)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_query_plan(redacted_df, "simple")
    )


def test_classifies_any_value_after_a_secret_keyword(spark, scanner):
    keyword_cases = [
        ("password={}", "Und42!"),
        ("my password {} is new", "Thesen2024!"),
        ("token {} expired", HEX_TOKEN[:12]),
        (f"PASSWORD ={' ' * 60}\t'{{}}'", "Kalo77#"),
        ("DATABASE_ADMIN_PASSWORD={}", "Und42!"),
        ("secret key: {}", "Und42!"),
        ("db: password={}", "Und42!"),
        ("the key ({}) is old", "AKIA" + "QZ7WXJ4NVB2KDP6R"),
    ]
    clean_texts = [
        "the key is under the mat",
        "a token of thanks",
        "keep the secret safe.",
        "keys: 3",
    ]
    texts = [
        template.format(secret) for template, secret in keyword_cases
    ] + clean_texts
    expected = [
        template.format("[REDACTED]") for template, _ in keyword_cases
    ] + clean_texts
    report = sorted(
        scanner.report(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in report] == expected
    assert all(row.n_candidates for row in report)


def test_findings_include_candidate_offsets(spark, scanner):
    text = f'😀 commit {HEX_TOKEN} {prose(1, 30)} token = "{HEX_TOKEN[::-1]}"'
    findings_df = scanner.findings(
        make_documents_df(spark, [(1, text), (1, text), (2, None)])
    )
    expected_per_row = [
        (1, text.index(HEX_TOKEN), HEX_TOKEN, False),
        (1, text.index(HEX_TOKEN[::-1]), HEX_TOKEN[::-1], True),
    ]
    assert_rows_equal(
        findings_df["doc_id", "start", "value", "is_secret"], expected_per_row * 2
    )


def test_handles_long_candidate_many_candidates_and_empty_input(spark, scanner):
    rows = [
        (1, f"secret={HEX_TOKEN * 2000}"),
        (2, f"secret={HEX_TOKEN} " * 500),
        (3, None),
    ]
    counts_df = scanner.report(make_documents_df(spark, rows)).drop("text")
    assert_rows_equal(counts_df, [(1, 1, 1), (2, 500, 500), (3, 0, 0)])
    assert scanner.report(make_documents_df(spark, [])).collect() == []


def test_fit_learns_path_feature_from_labelled_findings(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    path_labels = [
        ("deploy/settings.py", True),
        ("tests/login.py", False),
        (None, None),
    ]
    training_rows = [
        (HEX_TOKEN[n:], "token=", None, *path_label)
        for n in range(20)
        for path_label in path_labels
    ]
    scanner = SecretScanner.fit(table(spark, schema, training_rows), [])
    docs_df = make_documents_df(
        spark, [(1, f"token={HEX_TOKEN}"), (2, f"token={HEX_TOKEN}")]
    )
    path_col = when(col("doc_id") == 1, "app/config.yaml").otherwise("fixtures/a.json")
    assert_rows_equal(
        scanner.report(docs_df, path_col)["doc_id", "n_secrets"], [(1, 1), (2, 0)]
    )
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(table(spark, schema, training_rows[:1]), [])


def test_get_frequent_words_returns_top_words_by_count(spark):
    docs_df = make_documents_df(
        spark, [(1, "two one two of Two x9y"), (2, None), (3, "two one three")]
    )
    assert get_frequent_words(docs_df, 2) == ["two", "one"]


def test_redacted_secrets_query_matches_reference_on_dataset(spark):
    secret_pattern = re.compile(
        r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)\S+|(?-i:AKIA[A-Z0-9]{16})'
    )
    rows = read_dataset_rows("documents", "doc_id text", "sf0.01")
    expected = [
        (doc_id, *secret_pattern.subn("[REDACTED]", text)) for doc_id, text in rows
    ]
    assert any(n for *_, n in expected)
    result_df = queries.redacted_secrets(spark, get_dataset_path("sf0.01"))
    assert_rows_equal(result_df["doc_id", "text", "n_secrets"], expected)
