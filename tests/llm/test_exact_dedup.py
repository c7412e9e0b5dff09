from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql.functions import sha2

from hubbub.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from hubbub.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.helpers import arrow_table, sort_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents_table,
    read_stored_texts,
)


def exact_duplicates_reference(rows) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents", arrow_table(rows, "doc_id bigint, text string")
        )
        return sort_rows(connection.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_matches_sql_on_sample_and_edge_case_rows(spark, sample_dir, tmp_path):
    _, longest_text = EDGE_CASE_ROWS[-1]
    rows = [
        *EDGE_CASE_ROWS,
        *read_stored_texts(sample_dir),
        (11, longest_text.replace(" ", "\n\t")),
        (12, f"{longest_text}x"),
    ]
    assert collect_rows(
        exact_duplicates(spark, write_documents_table(spark, rows, tmp_path))
    ) == exact_duplicates_reference(rows)


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_distinguishes_texts_sharing_hot_blocks_and_prefixes(spark, block_bytes):
    rng = random.Random(6)
    rows = [
        (
            n,
            (
                "abé abé ab"
                if n % 3 == 0
                else "".join(rng.choices("aé ", k=rng.randrange(9)))
            ),
        )
        for n in range(3000)
    ]
    actual = find_exact_duplicates(
        make_documents_df(spark, rows), block_bytes, lambda text: sha2(text, 256)
    )
    assert collect_rows(actual) == exact_duplicates_reference(rows)


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "ab"),
        (4, "a\tb"),
        (5, "c"),
        (5, "c"),
        (None, "c"),
        (None, "d"),
        (6, None),
        (7, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated.select("doc_id", "text")) == [
        (None, "d"),
        (3, "a b"),
        (5, "c"),
        (6, None),
    ]
    assert collect_rows(drop_exact_duplicates(make_documents_df(spark, []))) == []
