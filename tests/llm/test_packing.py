from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hubbub.llm.byte_bpe import BatchEncoder, read_tokenizer_definition
from hubbub.llm.corpus import resolve_tokenizer_path
from hubbub.llm.packing import assemble_sequences, pack_documents, plan_sequences
from hubbub.llm.queries import BYTE_BPE_FILE, packed_pieces
from tests.helpers import sort_rows, collect_records
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents_table,
    generate_text,
    read_stored_texts,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


def test_batch_encoding_matches_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(5)
    fragments = [
        *"ab Z9.,'!\n\t\r\x00\x1c\x85\xa0éжΩ中😀 ",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [tokenizer.decode([n]) for n in range(tokenizer.get_vocab_size())]
    texts += [
        " " * 100_000 + "x",
        *(f"a{chr(code)}1 {chr(code)}." for code in range(0x600)),
    ]
    encoder = BatchEncoder(read_tokenizer_definition(path))
    for batch in (texts[:2000], texts[1000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            encoding.ids for encoding in expected
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(20))
def test_each_sequence_minimizes_slack_given_remaining_pieces(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(rng.sample(range(1, 51), 7), k=12))
    for pattern, repeats in plan_sequences(dict(remaining), 50):
        *rest, longest = sorted(remaining.elements())
        subset_sums = {
            longest + sum(subset)
            for n in range(len(rest) + 1)
            for subset in combinations(rest, n)
        }
        assert sum(pattern.elements()) == max(
            total for total in subset_sums if total <= 50
        )
        remaining.subtract(list(pattern.elements()) * repeats)
    assert not any(remaining.values())


def test_packs_every_token_once_into_nearly_full_sequences(
    spark, sample_dir, tmp_path, path
):
    tokenizer = Tokenizer.from_file(path)
    rows = [*EDGE_CASE_ROWS, *read_stored_texts(sample_dir)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    pieces = collect_records(
        packed_pieces(spark, write_documents_table(spark, rows, tmp_path))
    )
    assert sort_rows(
        (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
    ) == sort_rows(expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in sequence_pieces]
            and total_length <= 2048
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(piece.length for piece in pieces) > 0.995 * 2048 * len(sequences)


def test_pads_sequences_unless_length_is_power_of_two(spark, path):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "a b c d e"), (2, "a b c")]), path, capacity=8
    )
    actual = [
        (r.lengths, np.frombuffer(r.ids, "<u4").tolist())
        for r in collect_records(assemble_sequences(pieces_df, 8, 7))
    ]
    assert sorted(actual) == [
        ([4], [64, 275, 269, 1]),
        ([6], [64, 275, 269, 288, 304, 1, 7, 7]),
    ]


def test_packs_equal_length_documents_and_empty_input(spark, path):
    pieces = collect_records(
        pack_documents(
            make_documents_df(spark, [(n, generate_text(30, 1)) for n in range(500)]),
            path,
        )
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 500
    assert collect_records(pack_documents(make_documents_df(spark, []), path)) == []
