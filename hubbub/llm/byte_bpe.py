"""Byte-level BPE for Arrow batches. Words repeat often, so each task caches the token IDs of each distinct word."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hubbub.llm.batches import split_strings, flatten_strings, concat_lists

# The pre-tokenisation pattern that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_CACHE_SIZE = 500_000
_MAX_PLAIN_WORD_LENGTH = 256


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file and validate that it defines a byte-level BPE that does not modify the input text."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["model"]["type"] != "BPE" or config["normalizer"] or not is_supported:
        raise ValueError(f"{path} is not a byte-level BPE without normalisation")
    return definition


class BatchEncoder:
    """Produces the same token IDs as ``tokenizers`` with ``add_special_tokens=False``, many times faster."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        byte_decoder = _build_byte_alphabet()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        # Fall back to tokenizers where needed: tiktoken may classify rare characters differently and lacks added tokens.
        added_patterns = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._unusual = "|".join([r"[^\x{0}-\x{52F}]", *added_patterns])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offset into them."""
        data, offsets = flatten_strings(texts)
        words = split_strings(data, offsets, _find_word_starts(data))
        encoded = words.values.dictionary_encode()
        return concat_lists(
            self._ids_of(encoded.dictionary).take(encoded.indices),
            words.offsets.to_numpy(),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._merged(uncached_words.cast(pa.large_string()))]
        )
        return self._ids.take(cache_indices)

    def _merged(self, words: pa.Array) -> pa.Array:
        too_long = pc.greater(pc.binary_length(words), _MAX_PLAIN_WORD_LENGTH)
        fallback_mask = pc.or_(too_long, pc.match_substring_regex(words, self._unusual))
        fast_encode = self._merger.encode_ordinary
        fallback_encode = self._tokenizer.encode
        pairs = zip(
            words.to_numpy(zero_copy_only=False),
            fallback_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        ids = [
            (
                fallback_encode(word, add_special_tokens=False).ids
                if use_fallback
                else fast_encode(word)
            )
            for word, use_fallback in pairs
        ]
        return pa.array(ids, self._ids.type)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the pre-tokenisation pattern always splits, regardless of context.

    These are a space or newline after a visible character, and a comma or full stop after a letter.
    """
    previous, current = data[1:-1], data[2:]
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    after_visible = (previous - np.uint8(0x21) < 0x5E) | (
        data[:-2] - np.uint8(0xC3) < 0x1D
    )
    start_mask = np.zeros(len(data), bool)
    start_mask[2:] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    start_mask[2:] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    return start_mask


def _build_byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files back to their bytes (space and non-printable Latin-1)."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))
