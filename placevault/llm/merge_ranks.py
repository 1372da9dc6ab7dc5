"""Convert a ``tokenizers`` byte-level BPE vocabulary to merge ranks for the much faster ``tiktoken``.

``tokenizers`` merges the pair that comes first in its merge list, while ``tiktoken`` merges the pair
whose concatenated bytes have the lowest id. The two are equivalent if ids increase along the merge
list and every token's bytes encode to that single token. Other vocabularies are not converted.
"""

import json
from itertools import pairwise

import tiktoken
from tokenizers import Tokenizer, models

# The split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level BPE maps printable bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_BY_CODE_POINT = dict(enumerate(_NON_PRINTABLE_BYTES, start=256))
_ALPHABET = [
    chr(code)
    for code in range(256 + len(_NON_PRINTABLE_BYTES))
    if code not in _NON_PRINTABLE_BYTES
]


def extract_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each byte and merged token to its id, or return None if tokenization could differ."""
    model = tokenizer.model
    if not isinstance(model, models.BPE) or model.dropout or model.ignore_merges:
        return None
    if model.continuing_subword_prefix or model.end_of_word_suffix:
        return None
    model_config = json.loads(tokenizer.to_str())["model"]
    vocab = model_config["vocab"]
    merged_tokens = ["".join(pair) for pair in model_config["merges"]]
    is_compatible = (
        all(char in vocab for char in _ALPHABET)
        and all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        and all(len(model.tokenize(token)) == 1 for token in merged_tokens)
    )
    if not is_compatible:
        return None
    return {
        token.translate(_BYTE_BY_CODE_POINT).encode("latin-1"): vocab[token]
        for token in _ALPHABET + merged_tokens
    }


def build_rank_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoder, valid only for texts without the tokenizer's added tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
