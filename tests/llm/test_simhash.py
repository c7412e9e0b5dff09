from __future__ import annotations

import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, explode

from hubbub.llm.queries import fingerprint_neighbours
from hubbub.llm.simhash import (
    fingerprint_documents,
    fingerprint_similarity,
    find_near_fingerprints,
    with_neighbor_counts,
)
from hubbub.scratch import staged
from tests.helpers import make_df, sort_rows, collect_records, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents_table,
    read_stored_texts,
)
from tests.test_physical_plans import physical_plan


def simhash_reference(text: str | None) -> str:
    terms = set(
        regex.findall(
            r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N} \t-\r]+", (text or "").lower()
        )
    )
    fingerprint = ""
    for half in (b"high", b"low"):
        seed = xxhash.xxh64_intdigest(half, 42)
        weighted_hashes = [
            (xxhash.xxh64_intdigest(term.encode(), seed), min(len(term), 12))
            for term in terms
        ]
        bits = [
            sum(
                weight if term_hash >> bit & 1 else -weight
                for term_hash, weight in weighted_hashes
            )
            > 0
            for bit in range(64)
        ]
        fingerprint += (
            f"{sum(bit << position for position, bit in enumerate(bits)):016x}"
        )
    return fingerprint


def hamming_distance(left: str, right: str) -> int:
    return (int(left, 16) ^ int(right, 16)).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    expected = sort_rows(
        (doc_id, simhash_reference(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_rows(fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS)))
        == expected
    )


@pytest.mark.parametrize("radius, blocks, cell_size", [(6, 8, 512), (3, 5, 7)])
def test_finds_each_pair_within_hamming_radius_once(spark, radius, blocks, cell_size):
    rng = random.Random(8)
    centers = [0, 2**128 - 1, rng.getrandbits(128)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(8)))
        for _ in range(300)
    )
    fingerprints = {f"{rng.choice(centers) ^ mask:032x}" for mask in flip_masks}
    neighbors_df = find_near_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint string"),
        radius,
        blocks,
        cell_size,
    )
    expected = sorted(
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if 0 < hamming_distance(left, right) <= radius
    )
    assert (
        collect_rows(neighbors_df.select("fingerprint", explode("near.fingerprint")))
        == expected
    )


def test_similarity_is_fraction_of_matching_bits(spark):
    pairs_df = make_df(
        spark,
        [("0" * 32, f"{2**bits - 1:032x}") for bits in (0, 1, 64, 128)],
        "one string, other string",
    )
    assert collect_rows(
        pairs_df.select(fingerprint_similarity(col("one"), col("other")))
    ) == [(0.0,), (0.5,), (127 / 128,), (1.0,)]


def test_neighbor_counts_match_all_pairs_comparison(spark, sample_dir, tmp_path):
    rows = [*EDGE_CASE_ROWS, *read_stored_texts(sample_dir)]
    records = collect_records(
        fingerprint_neighbours(spark, write_documents_table(spark, rows, tmp_path))
    )
    assert sort_rows((row.doc_id,) for row in records) == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    for row in records:
        neighbor_ids = [
            other.doc_id
            for other in records
            if hamming_distance(row.fingerprint, other.fingerprint) <= 6
        ]
        assert (row.n_near, row.first_near_id) == (
            len(neighbor_ids) - 1,
            min(set(neighbor_ids) - {None}),
        )


def test_neighbor_search_does_not_broadcast_small_inputs(spark, monkeypatch):
    fingerprints_df = staged(
        fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    plans = []
    df_class = type(fingerprints_df)
    original_write = type(fingerprints_df).write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    plans.append(physical_plan(with_neighbor_counts(fingerprints_df)))
    assert "BroadcastExchange" not in "".join(plans)


def test_empty_table_produces_no_fingerprints(spark, tmp_path):
    assert (
        collect_rows(
            fingerprint_neighbours(spark, write_documents_table(spark, [], tmp_path))
        )
        == []
    )
