from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hubbub.llm import sentence_pieces
from hubbub.llm.corpus import resolve_tokenizer_path
from hubbub.llm.queries import PIECE_MODEL_FILE, sentence_piece_ids
from hubbub.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.helpers import sort_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents_table,
    read_stored_texts,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, sample_dir, tmp_path, path
):
    processor = SentencePieceProcessor(model_file=path)
    rows = [*EDGE_CASE_ROWS, *read_stored_texts(sample_dir)]
    expected = [
        (
            doc_id,
            len(ids := processor.encode(text or "")),
            ids,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
    ]
    assert collect_rows(
        sentence_piece_ids(spark, write_documents_table(spark, rows, tmp_path))
    ) == sort_rows(expected)


def test_word_join_matches_sentencepiece_on_ties_rare_characters_and_long_words(
    spark, path
):
    processor = SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    pieces = [processor.id_to_piece(n) for n in range(259, len(processor))]
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(3000)]
    texts += [
        "".join(rng.choices([*"aael=-.* \n", "   ", "𐍈", "中"], k=40))
        for _ in range(1000)
    ]
    texts += [
        unit * n + suffix
        for unit in " a=-"
        for n in [*range(70), 255, 256, 5000]
        for suffix in ("", "x")
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, enumerate(texts)), path, common_words=20
    )
    assert collect_rows(encoded_df) == list(enumerate(processor.encode(texts)))


def test_deduplicates_rows_before_assembly_to_avoid_shard_skew(
    spark, path, monkeypatch
):
    processor = SentencePieceProcessor(model_file=path)
    original_assemble = sentence_pieces._assembled
    row_counts = []

    def assemble_spy(texts_df, *args):
        row_counts.append(texts_df.count())
        return original_assemble(texts_df, *args)

    monkeypatch.setattr(sentence_pieces, "_assembled", assemble_spy)
    rows = (
        [(None, "over and over")] * 3000
        + [(1, None)] * 3000
        + [(1, "same id"), (2, "over and over")]
    )
    expected = sort_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    )
    assert collect_rows(encode_pieces(make_documents_df(spark, rows), path)) == expected
    assert sum(row_counts) == len(set(rows))


def test_decoding_skips_control_ids_and_replaces_invalid_utf8(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    ids = [
        [1, *processor.encode("hi there"), 2],
        [processor.piece_to_id("<0xE4>")],
        [],
        None,
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(list(enumerate(ids)), "n int, ids array<int>"), path
    )
    assert collect_rows(decoded_df.select("n", "text")) == list(
        enumerate(["hi there", "�", "", ""])
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_token_ids(spark, path, rows):
    assert collect_rows(encode_pieces(make_documents_df(spark, rows), path)) == [
        (doc_id, []) for doc_id, _ in rows
    ]
