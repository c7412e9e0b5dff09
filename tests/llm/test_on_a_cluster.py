"""Test the operators' physical plans with broadcast joins disabled and their recovery from executor loss."""

from __future__ import annotations

import re

import pytest

from hubbub.llm import queries
from hubbub.session import configured
from tests.helpers import collect_rows
from tests.test_lost_executors import losing_shuffle_files
from tests.test_physical_plans import (
    NO_BROADCAST_SETTINGS,
    UNSCALABLE_PATTERNS,
    physical_plan,
)

NATIVE_QUERIES = [
    queries.license_findings,
    queries.exact_duplicates,
    queries.fingerprint_neighbours,
]
ARROW_QUERIES = [
    queries.packed_pieces,
    queries.repeated_passages,
    queries.near_duplicates,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + ARROW_QUERIES)
def test_results_are_unchanged_with_shuffle_joins_and_lost_shuffle_files(
    spark, small_dir, monkeypatch, query
):
    baseline = collect_rows(query(spark, small_dir))
    write_plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: write_plans.append(physical_plan(df)) or original_write(df)
        ),
    )
    monkeypatch.setattr("hubbub.scratch._STORED_BYTES_TO_BROADCAST", -1)
    with configured(spark, NO_BROADCAST_SETTINGS), losing_shuffle_files(spark):
        result_df = query(spark, small_dir)
        assert collect_rows(result_df) == baseline != []

    plans = "\n".join([*write_plans, physical_plan(result_df)])
    assert [
        name
        for name, pattern in UNSCALABLE_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []
    assert bool(re.search("Python|Pandas|Arrow", plans)) == (query in ARROW_QUERIES)
