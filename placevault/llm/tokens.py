"""Batch tokenization of texts, and hashed search terms derived from the token ids."""

import operator
import os
import re
import zlib
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from placevault.llm import arrays
from placevault.llm.merge_ranks import extract_merge_ranks, build_rank_encoder

N_TERMS = 2**18
_WORDS_PER_CALL = 512
_WORD_CACHE_BYTES = 2**24
# Unicode still assigns letters beyond U+07FF, so two libraries may split such words differently.
_NEEDS_NORMALISATION_PATTERN = r"[^\x00-\x{7ff}]"


class Encoder:
    """Batch encoder for a ``tokenizers`` file that is read once and serialized with each task.

    Building the vocabulary tables takes far more memory than the tables themselves. That step is
    passed as a callable to ``run``, which may execute it in another process.
    """

    def __init__(self, path: str, end_id: int, run: Callable = operator.call) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        tables = run(partial(_build_vocabulary_tables, self._definition, end_id))
        self._ranks, self._id_bytes, self._hashes, self._continues = tables
        self.id_type = np.min_scalar_type(len(self._hashes) - 1)

    def start(self) -> Callable[[pa.Array], pa.Array]:
        """Return a per-task function that encodes each text as packed ``id_type`` token ids.

        The end id is appended to every text. If the tokenizer never merges across a space, each
        distinct word is encoded once and cached, which gives the same ids several times faster.
        """
        cache = _WordCache(
            _load(self._definition), self._ranks, self._id_bytes, self.id_type
        )

        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = arrays.to_byte_buffer(texts)
            boundaries = (
                _find_word_boundaries(data, offsets)
                if cache.by_word
                else np.unique(offsets)
            )
            words = arrays.to_binary_array(data, boundaries).dictionary_encode()
            encoded_words = cache.look_up(words.dictionary)
            word_offsets = np.searchsorted(boundaries, offsets)
            ids, id_offsets = self.unpack(encoded_words.take(words.indices))
            text_offsets = id_offsets[word_offsets]
            terminated_ids = np.insert(ids, text_offsets[1:], self._end_id)
            return arrays.to_binary_array(
                terminated_ids, text_offsets + np.arange(len(text_offsets))
            )

        return encode

    def unpack(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the encoded texts and the offsets that delimit them."""
        data, offsets = arrays.to_byte_buffer(encoded)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def terms(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term hash (below N_TERMS) of each word in the encoded texts."""
        ids, offsets = self.unpack(encoded)
        ids = ids.astype(np.intp)
        hashes = self._hashes.take(ids)
        is_word_start = ~self._continues.take(ids)
        is_word_start[1:] |= hashes[:-1] == 0
        is_word_start[0] = True
        starts = np.flatnonzero(is_word_start)
        word_hashes = np.diff(
            np.cumsum(hashes, dtype=np.uint32)[starts[1:] - 1], prepend=np.uint32(0)
        )
        n_words = np.diff(np.searchsorted(starts[:-1], offsets))
        text_indices = np.repeat(np.arange(len(encoded)), n_words)
        is_word = word_hashes != 0
        return text_indices[is_word], word_hashes[is_word] & N_TERMS - 1


class _WordCache:
    """Per-task cache from words to packed token ids, cleared when it exceeds its size limit."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        ranks: dict[bytes, int] | None,
        token_byte_lengths: np.ndarray,
        id_type: np.dtype,
    ) -> None:
        self.by_word = _splits_before_spaces(tokenizer)
        self._tokenizer = tokenizer
        self._id_bytes = token_byte_lengths
        self._id_type = id_type
        self._by_rank = build_rank_encoder(ranks) if ranks else None
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._unusual = "|".join(
            [_NEEDS_NORMALISATION_PATTERN, *map(re.escape, added_tokens)]
        )
        self._words = self._ids = pa.array([], pa.binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct, non-empty words, encoding any cache misses."""
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        data, offsets = arrays.to_byte_buffer(words)
        batchable = (
            _is_space_or_newline(data[offsets[:-1]])
            & _ends_non_whitespace_char(data)[offsets[1:] - 1]
            & self.by_word
        )
        needs_tokenizer = pc.match_substring_regex(
            words.view(pa.string()), self._unusual
        )
        use_rank_encoder = ~needs_tokenizer.to_numpy(zero_copy_only=False) & (
            self._by_rank is not None
        )
        for mask, encode in (
            (
                batchable & use_rank_encoder,
                partial(self._encode_chained, self._ids_by_rank),
            ),
            (
                batchable & ~use_rank_encoder,
                partial(self._encode_chained, self._ids_of),
            ),
            (~batchable, self._encode_apart),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            if not len(misses):
                continue
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
        return self._ids.take(cache_indices)

    def _encode_chained(
        self, encode: Callable[[bytes], np.ndarray], words: pa.Array
    ) -> pa.Array:
        """Encode concatenated words in batches, with one tokenizer call per batch.

        Each word must start with whitespace and end with non-whitespace. The ids are split back
        into words using the byte length of each token.
        """
        data, offsets = arrays.to_byte_buffer(words)
        batches = np.split(data, offsets[_WORDS_PER_CALL:-1:_WORDS_PER_CALL])
        ids = np.concatenate([encode(batch.tobytes()) for batch in batches])
        token_offsets = arrays.lengths_to_offsets(self._id_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids_of(word.as_py()).tobytes() for word in words], pa.binary()
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)

    def _ids_by_rank(self, text: bytes) -> np.ndarray:
        return self._by_rank.encode_to_numpy(text.decode()).astype(self._id_type)


def _build_vocabulary_tables(definition: str, end_id: int) -> tuple:
    """Return the merge ranks and each token's byte length, hash and word-continuation flag."""
    tokenizer = _load(definition)
    n_ids = max(tokenizer.get_vocab().values()) + 1
    by_word = _splits_before_spaces(tokenizer)
    token_byte_lengths = np.array(
        [len(tokenizer.id_to_token(n) or "") for n in range(n_ids)]
    )

    decoded = [tokenizer.decode([n]) for n in range(n_ids)] + [""] * (
        end_id + 1 - n_ids
    )
    normalised = ["".join(filter(_is_letter, text)).lower() for text in decoded]
    hashes = np.array([zlib.crc32(text.encode()) for text in normalised], np.uint32)
    continues_word = np.array([by_word and _is_letter(text[:1]) for text in decoded])
    hashes[end_id], continues_word[end_id] = 0, False
    return (
        extract_merge_ranks(tokenizer) if by_word else None,
        token_byte_lengths,
        hashes,
        continues_word,
    )


def _load(definition: str) -> Tokenizer:
    # Spark runs one task per core, so the tokenizer's own threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.lstrip or t.rstrip or re.search(r"[\s.,]", t.content)
            for t in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before whitespace or a trailing "." or ","."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _is_space_or_newline(data[1:]) & _ends_non_whitespace_char(data)[:-1]
    )
    punct_offsets = (
        np.flatnonzero(
            is_boundary[2:] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    prev_lower = data[punct_offsets - 1] | 0x20
    is_boundary[punct_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
        True
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Flag bytes that end a known non-whitespace character: visible ASCII or U+00C0-07FF."""
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return mask


def _is_letter(character: str) -> bool:
    """Check for an alphanumeric character or U+FFFD, which partial-character tokens decode to."""
    return character.isalnum() or character == "\N{REPLACEMENT CHARACTER}"
