"""Test every plan against its reference SQL and on empty tables."""

from __future__ import annotations

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hubbub.plans.catalog import all_plans
from hubbub.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_matches_sql

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
PLANS = all_plans()
STATEMENTS = {
    name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.mark.parametrize("name", [name for name in PLANS if STATEMENTS[name]])
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_documented_columns_on_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    [doc_line] = [
        line
        for line in QUERY_DOCS_PATH.read_text().splitlines()
        if line.startswith(f"| `{name}` |")
    ]
    assert doc_line.endswith(f"| {', '.join(result_df.columns)} |")
    rows = result_df.collect()
    if name == "serving_schema_setup":
        assert [row.n_rows for row in rows] == [0] * 6
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name",
    [
        "stream_archive_messages",
        "stream_live_engagement",
        "batch_layer_job",
        "incremental_top_words",
    ],
)
def test_plan_reads_multi_file_tables(spark, awkward_dir, tmp_path, name):
    for table in SCHEMAS:
        arrow_table = pq.read_table(table_path(awkward_dir, table))
        pq.write_to_dataset(
            arrow_table,
            table_path(tmp_path, table),
            max_rows_per_file=250,
            row_group_size=250,
        )
    assert_matches_sql(PLANS[name](spark, str(tmp_path)), STATEMENTS[name], awkward_dir)
