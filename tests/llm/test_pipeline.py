"""Test the corpus pipeline end to end. The insults and the credential in this file are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from hubbub.llm.corpus import resolve_tokenizer_path
from hubbub.llm.queries import BYTE_BPE_FILE
from hubbub.scratch import written
from hubbub.sources.tables import table_path
from tests.helpers import make_df, sort_rows, collect_records, collect_rows
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting
from tests.llm.texts import mutate_text, write_documents_table, generate_text

CLEAN = [(n, generate_text(100, n)) for n in range(200)] + [
    (None, generate_text(100, 200)),
    (201, None),
    (202, generate_text(9000, 202)),
]
TOXIC = [(300 + n, insulting(300 + n)) for n in range(50)]
DUPLICATES = [CLEAN[0], (400, CLEAN[1][1]), (401, "")]
NEAR_DUPLICATES = [
    (500, mutate_text(CLEAN[2][1], 1, 1)),
    (501, mutate_text(CLEAN[2][1], 2, 2)),
]
LEAK = (600, "my password: Tr0ub4dor.and.3 ok")
MASKED = (600, "my password: [SECRET] ok")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = write_documents_table(
        spark,
        [*CLEAN, *TOXIC, *DUPLICATES, *NEAR_DUPLICATES, LEAK],
        tmp_path_factory.mktemp("corpus"),
    )
    labels = [(doc_id, 0) for doc_id, _ in CLEAN[:150]] + [
        (doc_id, 1) for doc_id, _ in TOXIC[:40]
    ]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(table_path(data_dir, "labels"))
    return data_dir


def test_each_cleaning_stage_returns_expected_rows_and_preserves_schema(
    spark, corpus_dir
):
    expected = {
        "toxicity": [*CLEAN, *DUPLICATES, *NEAR_DUPLICATES, LEAK],
        "exact_dedup": [*CLEAN, *NEAR_DUPLICATES, LEAK],
        "near_dedup": [*CLEAN, LEAK],
        "secret_scan": [*CLEAN, MASKED],
    }
    docs_df = spark.read.parquet(table_path(corpus_dir, "documents")).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        expected_rows = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected[name]
        ]
        assert collect_rows(docs_df.select("doc_id", "text", "n_chars")) == sort_rows(
            expected_rows
        )


def test_packed_token_ids_decode_to_cleaned_documents(spark, corpus_dir):
    ids_by_doc = {}
    for piece in sorted(
        collect_records(corpus_pipeline.run(spark, corpus_dir)),
        key=lambda piece: piece.start,
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {doc_id: text or "" for doc_id, text in [*CLEAN, MASKED]}


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    data_dir = write_documents_table(spark, [], tmp_path)
    make_df(spark, [], LABEL_SCHEMA).write.parquet(table_path(data_dir, "labels"))
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []
