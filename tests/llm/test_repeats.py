"""Test substring deduplication against brute-force window counts, and the BWT against a suffix sort."""

import hashlib
import random
from collections import Counter
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import pytest

from placevault.llm import queries
from placevault.llm.anchors import find_anchored_chunks
from placevault.llm.bwt import GAP_SYMBOL, Segment, insert_columns, with_suffix_array
from placevault.llm.bwt_files import build_transform, find_repeated_windows
from placevault.llm.repeats import remove_repeats
from placevault.runtime.scratch import ScratchDir
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.execution import records_moved
from tests.support.rows import assert_rows_equal, table


def reference_remove_repeats(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        c[pos : pos + window] for c in contents for pos in range(len(c) - window + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = [False] * len(content)
        for pos in range(len(content) - window + 1):
            if window_counts[content[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = [True] * window
        runs = groupby(range(len(content)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in removed_runs], kept_bytes


def assert_matches_reference(spark, rows, window, **options):
    cleaned_df = remove_repeats(
        make_documents_df(spark, rows, "_key", "spans"), window, **options
    )
    assert cleaned_df.columns == ["doc_id", "text", "_key", "spans", "kept"]
    assert_rows_equal(
        cleaned_df["doc_id", "spans", "kept"], reference_remove_repeats(rows, window)
    )


def test_bwt_matches_naive_suffix_sort():
    rng = np.random.default_rng(0)
    strings = rng.choice([0, 1, 255, GAP_SYMBOL], (60, 14), p=[0.6, 0.3, 0.05, 0.05])
    collections = np.sort(rng.integers(0, 3, 60))
    columns = reversed(list(enumerate([np.full(60, GAP_SYMBOL), *strings.T])))
    segments = list(insert_columns(columns, collections))
    assert [segment.column for segment in segments] == list(range(14, -1, -1))
    for (column, preceding, lcp), order in with_suffix_array(segments, collections):
        suffixes = sorted(
            (collections[n], list(strings[n, column:]), n) for n in range(60)
        )
        assert list(order) == [n for *_, n in suffixes]
        assert list(preceding) == [
            strings[n, column - 1] if column else GAP_SYMBOL for n in order
        ]
        for prev, curr, lcp_length in zip(suffixes, suffixes[1:], lcp[1:]):
            common_prefix = takewhile(
                lambda pair: pair[0] == pair[1] != GAP_SYMBOL, zip(prev[1], curr[1])
            )
            assert lcp_length == (len(list(common_prefix)) if prev[0] == curr[0] else 0)


def test_strings_can_be_reconstructed_from_bwt_files(spark):
    contents = [prose(n % 7, 20 + 3 * n).encode() for n in range(20)]
    chunks = [
        (bytes([n]), 7, 1000 * n, n % 3, content) for n, content in enumerate(contents)
    ]
    chunks_df = table(
        spark, "key binary, anchor long, start long, lead long, content binary", chunks
    )
    with ScratchDir(spark) as scratch:
        records = build_transform(chunks_df, scratch).collect()

    strings = records[0].strings
    segments = [
        Segment(
            column, *(np.frombuffer(field, f"u{len(field) // 20}") for field in fields)
        )
        for _, column, *fields in records
    ]
    reconstructed = {
        (
            bytes(strings[string_id].key),
            strings[string_id].origin + segment.column - 1,
        ): symbol
        for segment, string_ids in with_suffix_array(segments, np.zeros(20, int))
        for string_id, symbol in zip(string_ids, segment.preceding)
        if symbol != GAP_SYMBOL
    }
    assert reconstructed == {
        (key, pos): byte
        for key, _, start, _, text in chunks
        for pos, byte in enumerate(text, start)
    }


def test_identical_chunks_are_deduplicated_in_bwt(spark):
    contents = [b"abcdefgh"] * 30 + [b"abcdefXY", b"ab345678"]
    chunks = [(bytes([n]), 7, n, 0, content) for n, content in enumerate(contents)]
    chunks_df = table(
        spark, "key binary, anchor long, start long, lead long, content binary", chunks
    )
    with ScratchDir(spark) as scratch:
        bwt_df = build_transform(chunks_df, scratch)
        assert {len(record.lcp) for record in bwt_df.collect()} == {3}
        expected = [(bytes([n]), n, n + 8) for n in range(30)] + [(bytes([30]), 30, 36)]
        assert_rows_equal(find_repeated_windows(bwt_df, 5, scratch), expected)


def test_texts_without_repeats_are_not_shuffled(spark, nothing_is_small):
    rows = [(n, random.Random(n % 199).randbytes(10_000).hex()) for n in range(200)]
    with records_moved(spark) as metrics:
        cleaned_rows = remove_repeats(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in cleaned_rows if not row.kept) == [0, 199]
    assert metrics["shuffled_bytes"] < sum(len(text) for _, text in rows)


def test_files_are_not_split_by_session_size_limits(spark, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", 100)
    set_conf("spark.sql.files.maxPartitionBytes", 2**14)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert_matches_reference(
        spark, [(n, f"{prose(n, 30)} {prose(n % 4, 200)}") for n in range(10)], 200
    )
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "100"


def test_chunks_cover_each_window_once_and_long_character_run_is_not_split():
    texts = [prose(1, 20_000), "short", None, prose(2, 50), "-" * 100_000]
    chunks = find_anchored_chunks(pa.array(texts), 200, 66)
    n_windows = np.bincount(chunks["owner"], chunks["length"] - 199)
    assert list(n_windows[:4]) == [
        max(len((t or "").encode()) - 199, 0) for t in texts[:4]
    ]
    assert list(chunks["echo"][chunks["owner"] == 4]) == [100_000]


def test_injected_repeats_and_edge_cases_match_reference(spark, any_size):
    def random_letters(seed, n):
        return "".join(random.Random(seed).choices("abcdefgh", k=n))

    passage = prose("passage", 70)
    text_to_split = random_letters(3, 300)
    rows = [
        *((n, f"{prose(n, n * 11)} {passage} {prose(-n, 40)}") for n in range(5)),
        (10, f"<{random_letters(1, 199)}>{random_letters(2, 200)}|"),
        (11, f"[{random_letters(1, 199)}]{random_letters(2, 200)}"),
        (12, text_to_split),
        (13, text_to_split[:150]),
        (14, text_to_split[150:]),
        (15, f"{random_letters(4, 250)} and again {random_letters(4, 250)}"),
        (16, "=" * 200),
        (17, "+" * 201),
        (18, f"start {'echo é ' * 400} end"),
        (19, f"é{random_letters(5, 220)}é"),
        (20, f"ĩ{random_letters(5, 220)}è"),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("window, group_size", [(1, 2000), (16, 2000), (19, 4)])
def test_two_letter_alphabet_with_frequent_anchor_collisions(spark, window, group_size):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 200)))) for n in range(80)]
    assert_matches_reference(spark, [*rows, (80, "c")], window, group_size=group_size)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_reference(spark, [], 200)
    assert_matches_reference(spark, [(1, None), (2, "ab"), (3, "ab")], 200)


def test_repeated_passages_query_matches_reference_on_dataset(spark):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_remove_repeats(
            read_dataset_rows("documents", "doc_id text"), 200
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows_equal(queries.repeated_passages(spark, get_dataset_path()), expected)
