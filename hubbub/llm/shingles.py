"""Word shingling and MinHash signatures for the texts in an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hubbub.llm.batches import lengths_to_offsets, find_run_boundaries

SKETCH_TOKENS = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024
_MAX_MATRIX_CELLS = 4 * 2**20


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words. Tokenization splits
    on ASCII whitespace and lowercases only A to Z.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    for start, end in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        word_hashes = hashes[start:end]
        num_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
        shingles = word_hashes[:num_shingles].copy()
        for shift in range(1, min(width, len(word_hashes))):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[shift : shift + num_shingles]
        shingles.sort()
        yield shingles[find_run_boundaries(shingles)[:-1]]


def generate_hash_multipliers(
    count: int, dtype: type[np.unsignedinteger]
) -> np.ndarray:
    """Generate ``count`` odd multipliers, each defining a permutation of the ``dtype`` hash space."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    ).astype(dtype)


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a nonempty shingle set, with one value per permutation.

    The probability that two signatures match at a given position is the Jaccard similarity of their sets.
    """
    values = shingles.astype(multipliers.dtype)
    chunks = (
        values[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(values), _SHINGLES_PER_BATCH)
    )
    return np.min(
        [np.multiply.outer(multipliers, chunk).min(axis=1) for chunk in chunks], axis=0
    )


def compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32),
        [len(shingles) for shingles in shingle_sets],
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_boundaries(shingles[order]))
    set_ids = set_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    chunk_size = _MAX_MATRIX_CELLS // len(shingle_sets)
    sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(shingle_sets), len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes
