from __future__ import annotations

import re
from itertools import combinations

import pytest

from hubbub.llm.chosen_path import SearchConfig
from hubbub.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from hubbub.llm.queries import near_duplicates
from tests.helpers import sort_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    write_documents_table,
    generate_text,
    read_stored_texts,
)


def near_duplicates_reference(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for _, text in rows
    ]
    shingle_sets = [
        {b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    roots = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and roots[i] != roots[j]
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
        ):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return sort_rows(
        (rows[n][0], len(shingle_sets[n]), rows[roots[n]][0], roots[n] == n)
        for n in range(len(rows))
    )


def test_matches_all_pairs_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    words = [f"w{n}" for n in range(200)]
    threshold_rows = [
        (5000, " ".join(words[:104])),
        (5001, " ".join(words[:79])),
        (5002, " ".join(words[26:104])),
    ]
    short_rows = [
        (5003, "Two words"),
        (5004, "two\tWORDS "),
        (5005, "words two"),
        (5006, "É"),
        (5007, "é"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *threshold_rows,
        *short_rows,
        *((100 + n, text) for n, text in read_stored_texts(sample_dir)),
    ]
    assert collect_rows(
        near_duplicates(spark, write_documents_table(spark, rows, tmp_path))
    ) == near_duplicates_reference(rows)


def test_handles_large_clusters_chains_and_shared_passages_with_small_nodes_and_cells(
    spark, monkeypatch
):
    monkeypatch.setattr("hubbub.llm.components._STORED_BYTES_FOR_A_TASK", 0)
    monkeypatch.setattr("hubbub.scratch._STORED_BYTES_TO_BROADCAST", -1)
    original = generate_text(150, 0)
    passage = generate_text(40, 1)
    texts = [mutate_text(original, n % 8, n) for n in range(300)]
    texts += [
        mutate_text(f"{passage} {generate_text(110, 2 + n // 2)}", 2, n)
        for n in range(300)
    ]
    texts.append(generate_text(150, 1000))
    for n in range(40):
        texts.append(mutate_text(texts[-1], 3, n))
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SearchConfig(small_node=40, cell_shingles=8000)
    )
    assert collect_rows(result_df) == near_duplicates_reference(rows)


def test_drop_near_duplicates_keeps_first_row_per_component_with_all_columns(spark):
    text = generate_text(200, 3)
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (2, text),
            (3, mutate_text(text, 1, 1)),
            (None, text),
            (4, ""),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, text),
        (4, ""),
        (5, None),
    ]
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_higher_recall_requires_more_trees():
    assert (
        SearchConfig(recall=0.9).trees
        < SearchConfig().trees
        < SearchConfig(recall=0.99999).trees
    )
    with pytest.raises(ValueError):
        SearchConfig(recall=1)
