"""Round-trip tests for sequence packing against the tokenizer's ids, using synthetic texts."""

import json
import os
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from placevault.llm import lanes, queries, tokens
from placevault.llm.merge_ranks import extract_merge_ranks
from placevault.llm.packing import pack_documents, to_sequences
from placevault.llm.tokens import N_TERMS, Encoder
from tests.llm.corpus import (
    make_documents_df,
    get_dataset_path,
    read_dataset_rows,
    make_edge_case_rows,
    prose,
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    encode = Tokenizer.from_file(tokenizer_path(name)).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def check_packed_sequences(pieces, rows, window):
    """Assert that each token is packed once, without gaps or overflow; return pieces by sequence id."""
    expected = Counter(
        (doc_id, len(ids), pos, token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for pos, token in enumerate(ids)
    )
    sequences, actual = defaultdict(list), Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        indexed_ids = enumerate(ids, piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token) for pos, token in indexed_ids
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= window
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_level_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000", "  ", " ", " ", "\n"]
    fragments += [
        "'s",
        "'",
        "a",
        "é",
        "à",
        "Word",
        "12",
        ".",
        "日本",
        "😀",
        "я",
        "\x00",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)
    ] + [None]
    encoder = Encoder(tokenizer_path(name), end_id=1)
    ids, offsets = encoder.unpack(encoder.start()(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference_token_ids(texts, name)


def test_encoding_matches_tokenizer_across_unicode_code_points():
    code_points = [*range(0x900), 0x1C89, 0xA7CB, 0x10D50, 0x323B0]
    texts = [
        " a{0}'s 1{0}2 .{0}! {0}{0} {0}x".format(chr(code)) for code in code_points
    ]
    encoder = Encoder(tokenizer_path(), end_id=1)
    ids, offsets = encoder.unpack(encoder.start()(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference_token_ids(texts)


def test_merge_ranks_require_reachable_merges_in_token_id_order():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert len(extract_merge_ranks(tokenizer)) == 50_256
    definition = json.loads(tokenizer.to_str())
    out_of_order = [["i", "n"], ["h", "e"]]
    unreachable = [["h", "e"], ["t", "h"], ["th", "e"]]
    for merges in (out_of_order, unreachable):
        definition["model"]["merges"] = merges
        assert extract_merge_ranks(Tokenizer.from_str(json.dumps(definition))) is None


def test_edge_case_rows_round_trip_across_multiple_shards(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, prose(n % 150, 1 + n % 150)) for n in range(300)),
    ]
    docs_df = make_documents_df(spark, rows, "ids", "size", "origin")
    pieces = pack_documents(
        docs_df, tokenizer_path(), 1, window=128, shard_bytes=30_000
    ).collect()
    sequences = check_packed_sequences(pieces, rows, 128)
    assert sum(piece.length for piece in pieces) > 0.99 * 128 * len(sequences)


def test_documents_on_same_topic_are_packed_together(spark):
    rng = random.Random(0)
    topics = [
        [f"{word}{'xyzwvq'[n]}" for word in prose(n, 40).split()] for n in range(6)
    ]
    rows = [
        (n, f"the of and {' '.join(rng.sample(topics[n % 6], 12))}") for n in range(120)
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path(), 1, window=256
    )
    sequences = check_packed_sequences(pieces_df.collect(), rows, 256)
    adjacent_pairs = [
        pair for sequence in sequences.values() for pair in pairwise(sequence)
    ]
    assert sum(a.doc_id % 6 == b.doc_id % 6 for a, b in adjacent_pairs) > 0.85 * len(
        adjacent_pairs
    )

    for sequence_id, n_tokens, ids in to_sequences(
        pieces_df, pad_id=7, window=256
    ).collect():
        content = b"".join(piece.ids for piece in sequences[sequence_id])
        assert ids == content + (7).to_bytes(4, "little") * (256 - n_tokens)


def test_search_finds_nearest_neighbour_across_shards(spark):
    rng = random.Random(0)
    vocabulary = Tokenizer.from_file(tokenizer_path()).get_vocab()
    words = sorted(
        token[1:] for token in vocabulary if re.fullmatch("Ġ[a-z]{5,}", token)
    )
    words = list({zlib.crc32(word.encode()) % N_TERMS: word for word in words}.values())
    rng.shuffle(words)
    words_per_doc = [[words[n % 100], *words[100 + 6 * n :][:6]] for n in range(200)]
    rows = [(n, f" {' '.join(doc_words)}") for n, doc_words in enumerate(words_per_doc)]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path(), 1, 64, shard_bytes=20_000
    )
    sequences = check_packed_sequences(pieces_df.collect(), rows, 64)
    pair_ids = [
        piece.doc_id % 100 for sequence in sequences.values() for piece in sequence
    ]
    assert pair_ids[::2] == pair_ids[1::2]


def test_search_limits_total_candidates_across_shards(spark, monkeypatch):
    docs_df = make_documents_df(spark, [(n, prose(n, 30)) for n in range(400)])
    seeds, results = np.arange(0, 400, 4), {}

    def fake_fill_lanes(search, lengths, window):
        for limit in (10**6, 500):
            monkeypatch.setattr(lanes, "CANDIDATES_AT_ONCE", limit)
            results[limit] = search(seeds, np.arange(400) % 4 > 0)
        return [np.arange(400)]

    monkeypatch.setattr(lanes, "fill_lanes", fake_fill_lanes)
    pack_documents(docs_df, tokenizer_path(), 1, shard_bytes=20_000)
    assert results[500].docs.size == 500
    assert (results[500].docs == results[10**6].docs[:, :5]).all()
    assert results[500].floor.all() and not results[10**6].floor.any()


def test_long_seeds_are_broadcast_in_bounded_blocks_with_same_results(
    spark, monkeypatch
):
    docs_df = make_documents_df(
        spark, [(n, f"{prose(n % 90, 300)} {prose(-n, 100)}") for n in range(180)]
    )
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []
    results = []

    def spy_broadcast(value):
        broadcast_sizes[-1].append(len(pickle.dumps(value)))
        return original_broadcast(value)

    def fake_fill_lanes(search, lengths, window):
        monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
        for n_words in (10**6, 10**4):
            monkeypatch.setattr(
                "placevault.llm.packing._WORDS_PER_BLOCK", n_words, raising=False
            )
            broadcast_sizes.append([])
            results.append(search(np.arange(90), np.arange(180) >= 90))
        monkeypatch.undo()
        return [np.arange(180)]

    monkeypatch.setattr(lanes, "fill_lanes", fake_fill_lanes)
    pack_documents(docs_df, tokenizer_path(), 1, shard_bytes=50_000)
    assert max(broadcast_sizes[1]) < 4 * 10**4 < max(broadcast_sizes[0])
    for candidates in results:
        assert candidates.docs[:, 0].tolist() == list(range(90, 180))
        assert (np.sort(candidates.docs[:, :90]) == np.arange(90, 180)).all()
        assert not candidates.floor.any()


def test_index_is_compacted_without_losing_unused_documents(spark, monkeypatch):
    n_docs = 100 * spark.sparkContext.defaultParallelism
    docs_df = make_documents_df(
        spark, [(n, f"shared {prose(n % (n_docs - 20), 30)}") for n in range(n_docs)]
    )
    shard_counts = []

    def fake_fill_lanes(search, lengths, window):
        for first_unused in (20, n_docs - 20, 20):
            neighbours = search(np.arange(20), np.arange(n_docs) >= first_unused).docs
            assert neighbours[:, 0].tolist() == list(range(n_docs - 20, n_docs))
            assert (
                np.sort(neighbours[:, : n_docs - first_unused])
                == np.arange(first_unused, n_docs)
            ).all()
            shard_counts.append(search._table.count())
        return [np.arange(n_docs)]

    monkeypatch.setattr(lanes, "fill_lanes", fake_fill_lanes)
    pack_documents(docs_df, tokenizer_path(), 1, shard_bytes=20_000)
    assert 2 * shard_counts[1] < shard_counts[2] <= shard_counts[0]


def test_candidates_are_not_collected_to_driver(spark, monkeypatch):
    rows = [(n, prose(n, 10)) for n in range(60)]
    driver_pid = os.getpid()
    original_from_ranking = lanes.Candidates.from_ranking.__func__

    def executor_only_from_ranking(cls, docs, has_more):
        if os.getpid() == driver_pid:
            raise AssertionError("the calling process was sent the candidates")
        return original_from_ranking(cls, docs, has_more)

    monkeypatch.setattr(
        lanes.Candidates, "from_ranking", classmethod(executor_only_from_ranking)
    )
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path(), 1, 64, shard_bytes=20_000
    )
    check_packed_sequences(pieces_df.collect(), rows, 64)


def test_tokenizer_is_not_loaded_on_driver(spark, monkeypatch):
    rows = [(1, "a few words")]
    driver_pid = os.getpid()
    original_load = tokens._load

    def executor_only_load(definition):
        if os.getpid() == driver_pid:
            raise AssertionError("the calling process loaded the tokenizer")
        return original_load(definition)

    monkeypatch.setattr(tokens, "_load", executor_only_load)
    check_packed_sequences(
        pack_documents(make_documents_df(spark, rows), tokenizer_path(), 1).collect(),
        rows,
        2048,
    )


def test_packing_is_deterministic_across_arrow_batch_sizes(spark, set_conf):
    docs_df = make_documents_df(
        spark, [(n, prose(n % 2000 if n % 3 else "copy", 9)) for n in range(6000)]
    )

    def run_packing():
        return sorted(
            pack_documents(
                docs_df, tokenizer_path(), 1, 128, shard_bytes=400_000
            ).collect()
        )

    baseline = run_packing()
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    assert run_packing() == baseline
    pieces_per_task = Counter(piece.sequence_id >> 32 for piece in baseline)
    assert max(pieces_per_task.values()) < len(baseline) / 5


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    check_packed_sequences(
        pack_documents(make_documents_df(spark, rows), tokenizer_path(), 1).collect(),
        rows,
        2048,
    )


def test_packed_sequences_query_matches_reference_on_dataset(spark):
    doc_ids, texts = zip(*read_dataset_rows("documents", "doc_id text"))
    ids_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    pieces = queries.packed_sequences(spark, get_dataset_path()).collect()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 2048)
