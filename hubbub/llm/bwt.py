"""Build and merge per-shard Burrows-Wheeler transforms (BWTs) for the strings within one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hubbub.llm.batches import lengths_to_offsets, find_run_boundaries

# Each byte is encoded as its value plus one, reserving zero for the end-of-shard sentinel.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of the byte array ``text``. The first row is the empty suffix."""
    symbols = np.zeros(len(text) + 1, np.uint16)
    symbols[:-1] = text
    symbols[:-1] += 1
    suffix_array = _build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, indexed consecutively across shards, by their first ``depth`` symbols.

    Return the interleave and a lower bound on each row's longest common prefix (LCP) with the previous row: ``depth``
    if they share that many symbols, and otherwise at least half of the true length.

    Only the BWTs are read. Rows with equal prefixes so far form a block. Each pass splits blocks by the blocks of the
    rows further ahead in the text, which doubles or increments the depth. Row order within a shard never changes,
    so each pass merges one sorted run per shard in linear time, without re-sorting any suffixes.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    next_row = np.concatenate(
        [offset + np.argsort(bwt, kind="stable") for offset, bwt in zip(offsets, bwts)]
    )
    first_symbols = np.concatenate(bwts)[next_row]
    lcp = np.zeros(len(first_symbols), np.int32)

    def refine_blocks(
        keys: np.ndarray, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        interleave = np.argsort(keys, kind="stable")
        keys = keys[interleave]
        is_block_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        np.maximum(lcp, ~is_block_start * np.int32(prefix_length), out=lcp)
        blocks = np.empty(len(keys), np.int64)
        blocks[interleave] = np.cumsum(is_block_start)
        return interleave, blocks

    prefix_length, lookahead_row = 1, next_row
    interleave, blocks = refine_blocks(first_symbols, prefix_length)
    for bit in f"{depth:b}"[1:]:
        prefix_length *= 2
        interleave, blocks = refine_blocks(
            blocks << 32 | blocks[lookahead_row], prefix_length
        )
        lookahead_row = lookahead_row[lookahead_row]
        if bit == "1":
            prefix_length += 1
            interleave, blocks = refine_blocks(
                blocks << 32 | first_symbols[lookahead_row], prefix_length
            )
            lookahead_row = next_row[lookahead_row]
    return interleave, lcp


def find_repeat_starts(
    shards: Sequence[np.ndarray], weights: Sequence[np.ndarray], length: int
) -> list[np.ndarray]:
    """Return a boolean mask per shard marking the start of each ``length``-byte substring that occurs more than once.

    ``weights`` gives the number of occurrences each position represents, and must be 0 where no full substring starts.
    """
    bwts, suffix_arrays = zip(*map(transform, shards))
    interleave, lcp = merge_bwts(bwts, length)
    row_weights = np.concatenate(
        [
            np.append(shard_weights, 0)[order]
            for shard_weights, order in zip(weights, suffix_arrays)
        ]
    )[interleave]
    intervals = np.cumsum(lcp < length)
    is_repeated = np.empty(len(row_weights), bool)
    is_repeated[interleave] = (row_weights > 0) & (
        np.bincount(intervals, row_weights)[intervals] > 1
    )

    masks = [np.empty(len(order), bool) for order in suffix_arrays]
    for mask, order, offset in zip(
        masks,
        suffix_arrays,
        lengths_to_offsets([len(order) for order in suffix_arrays]),
    ):
        mask[order] = is_repeated[offset : offset + len(order)]
    return [mask[:-1] for mask in masks]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + len(symbols)]

    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][order]
        bounds = find_run_boundaries(keys[order])
        sizes = np.diff(bounds)
        ranks[suffixes] = np.repeat(tied[bounds[:-1]], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
