from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from hubbub.llm.bwt import merge_bwts, transform
from hubbub.llm.queries import repeated_passages
from hubbub.llm.repeats import remove_repeated_substrings
from tests.helpers import sort_rows, collect_records, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    write_documents_table,
    generate_text,
    read_stored_texts,
)


def repeated_passages_reference(rows, min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[n : n + min_length])
        for text in texts
        for n in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for n in range(len(text) - min_length + 1):
            if window_counts[hash(text[n : n + min_length])] > 1:
                removal_mask[n : n + min_length] = b"\1" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return sort_rows(results)


def removed(spark, rows, *options) -> list[tuple]:
    records = collect_records(
        remove_repeated_substrings(make_documents_df(spark, rows), *options)
    )
    return sort_rows(
        (r.doc_id, r.n_bytes, [tuple(span.values()) for span in r.removed], r.kept)
        for r in records
    )


@pytest.mark.parametrize("depth", [1, 2, 7, 25])
def test_merge_bwts_sorts_rotations_and_bounds_common_prefix_lengths(depth):
    rng = np.random.default_rng(depth)
    shards = [
        rng.choice(np.array([0, 1, 255], np.uint8), size, p=[0.8, 0.1, 0.1])
        for size in (0, 1, 90, 200)
    ]
    bwts, suffix_arrays = zip(*map(transform, shards))
    cycles = [[*(shard.astype(int) + 1), 0] * (depth + 1) for shard in shards]
    prefixes = [
        cycle[start : start + depth]
        for cycle, suffix_array in zip(cycles, suffix_arrays)
        for start in suffix_array
    ]
    interleave, lcp_bounds = merge_bwts(bwts, depth)
    assert interleave.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    for prev_row, row, lcp_bound in zip(interleave, interleave[1:], lcp_bounds[1:]):
        exact_lcp = len(commonprefix([prefixes[prev_row], prefixes[row]]))
        assert exact_lcp / 2 <= lcp_bound <= exact_lcp and (lcp_bound == depth) == (
            exact_lcp == depth
        )


def test_matches_sliding_window_reference_on_sample_and_edge_cases(
    spark, small_dir, tmp_path
):
    passage = generate_text(200, 1).encode("ascii", "ignore").decode()
    synthetic_rows = [
        (20, f"<{passage[:400]}>"),
        (21, f"[{passage[:400]}]"),
        (22, f"<{passage[500:899]}> [{passage[500:899]}]"),
        (23, "z" * 400),
        (24, "y" * 401),
        (25, "é😀" * 20_000),
        (26, generate_text(100, 2) + "|" + generate_text(100, 2)),
    ]
    rows = [*EDGE_CASE_ROWS, *synthetic_rows, *read_stored_texts(small_dir)]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in repeated_passages_reference(
            rows, 400
        )
    ]
    assert collect_rows(
        repeated_passages(spark, write_documents_table(spark, rows, tmp_path))
    ) == sort_rows(expected)


@pytest.mark.parametrize("size", [1, 13, 24])
def test_removes_overlapping_and_periodic_repeats(spark, size):
    rng = random.Random(size)
    rows = [
        (n, "".join(rng.choices(["a", "b", "ab", "aaa"], k=rng.randrange(60))))
        for n in range(60)
    ]
    rows.append((60, "".join(rng.choices("cd", k=60_000))))
    assert removed(spark, rows, size) == repeated_passages_reference(rows, size)


def test_splitting_skewed_anchors_preserves_matches(spark):
    shared_passage = generate_text(30, 0)
    rows = [
        (
            n,
            f"{generate_text(15, n % 150 + 1)} {mutate_text(shared_passage, n % 2, n)} {generate_text(15, 1000 + n)}",
        )
        for n in range(200)
    ]
    assert removed(spark, rows, 120, 3) == repeated_passages_reference(rows, 120)


def test_handles_empty_input(spark):
    assert removed(spark, []) == []
