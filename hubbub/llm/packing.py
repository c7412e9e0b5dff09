"""Pack tokenised documents into training sequences with minimum bin slack (MBS) bin packing.

A document is split into chunks only if it is longer than a sequence. The packing depends only on the histogram of chunk
lengths, which has at most ``capacity`` rows regardless of corpus size. The resulting plan specifies which lengths share
a sequence and how often; chunks are then assigned to slots by their rank in a distributed sort.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from hubbub.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
)
from hubbub.llm.byte_bpe import BatchEncoder, read_tokenizer_definition
from hubbub.llm.corpus import text_or_empty
from hubbub.operators.ranking import with_global_row_number
from hubbub.scratch import broadcast_if_small, staged

CAPACITY = 2048
END_ID = 1

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_place",
    "end_place",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack its chunks into sequences of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (zero-based), ``offset`` (contiguous from 0) and ``ids`` (little-endian uint32). A null or empty
    text yields only the end id. Duplicate rows are packed separately.
    """
    chunks = _tokenize_and_split(
        docs, read_tokenizer_definition(tokenizer_path), capacity, end_id
    )
    chunks = staged(chunks.withColumn("piece", monotonically_increasing_id()))
    length_counts = dict(chunks.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )

    sort_columns = ["length", "doc_id", "start", "piece"]
    rank = col("place") - col("first_place")
    assignments = (
        with_global_row_number(chunks.select(sort_columns), sort_columns)
        .join(broadcast(slots), "length")
        .filter((rank >= 0) & (col("place") < col("end_place")))
        .select(
            "piece",
            (
                col("first_sequence") + call_function("div", rank, col("per_sequence"))
            ).alias("sequence_id"),
            (col("first_offset") + rank % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )
    packed = chunks.join(broadcast_if_small(staged(assignments)), "piece")
    return packed.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunk ``lengths`` (for attention masks) and concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("filled")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    n_bytes = (
        when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
        * _TOKEN_ID_DTYPE.itemsize
    )
    padded = rpad(
        ids, n_bytes.cast("int"), lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    )
    return grouped.select(
        "sequence_id", col("parts.length").alias("lengths"), padded.alias("ids")
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of chunk lengths) and their repeat counts, covering all of ``length_counts``.

    Each pattern takes the longest remaining chunk plus the chunks that best fill the remaining capacity.
    """
    remaining = Counter(length_counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _find_best_fill(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _find_best_fill(
    lengths: list[int], remaining: Mapping[int, int], free_space: int
) -> Counter[int]:
    """Return the chunk lengths whose sum is closest to ``free_space`` without exceeding it.

    Solves subset sum with a bitset in which bit *n* is set if *n* is a reachable sum. Long chunks are tried first,
    which saves the short ones for gaps that only they can fill.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        history.append((length, reachable))
        for _ in range(min(remaining[length], free_space // length)):
            reachable |= (reachable << length) & mask
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            pattern[length] += 1
    return pattern


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map ranges of chunk row numbers (one-based, ordered by length) to sequences and offsets."""
    lengths = sorted(length_counts)
    next_row_number = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=1),
        )
    )
    rows, sequence_id = [], 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            start = next_row_number[length]
            next_row_number[length] += count * repeats
            rows.append(
                (length, start, next_row_number[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_definition: str, capacity: int, end_id: int
) -> DataFrame:
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches, "text"):
            encoder = encoder or BatchEncoder(broadcast_definition.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            row_indices = np.repeat(np.arange(len(n_tokens)), n_chunks)
            starts = (
                np.arange(len(row_indices)) - lengths_to_offsets(n_chunks)[row_indices]
            ) * capacity
            lengths = np.minimum(n_tokens[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": n_tokens[row_indices],
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
