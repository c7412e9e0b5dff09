"""Helpers for building small inputs and comparing results. All chat data in the tests is synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hubbub.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path

START = datetime(2025, 3, 1, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def floor_time(ts: datetime, minutes: int) -> datetime:
    return ts - (ts - EPOCH) % timedelta(minutes=minutes)


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def collect_records(df: DataFrame) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def read_stored_records(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read a table's rows without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def make_payload(
    ts: datetime | None, channel, author, content, **json_options
) -> bytes:
    timestamp = ts and ts.strftime("%Y-%m-%d %H:%M:%S")
    message = {
        "timestamp": timestamp,
        "channel": channel,
        "author": author,
        "content": content,
    }
    return json.dumps(message, **json_options).encode()


def tokenize(content: str | None) -> list[str]:
    return re.findall(r"[^\t-\r ]+", content or "")


def count_words(messages, stop_words=()) -> Counter:
    """Count occurrences per channel and word, given (channel, content) pairs."""
    return Counter(
        (channel, word)
        for channel, content in messages
        for word in tokenize(content)
        if channel is not None and word.lower() not in stop_words
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        relation = connection.sql(sql)
        dtypes = [
            {"varchar": "string", "integer": "int"}.get(dtype.id, dtype.id)
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, dtypes))
        expected = sort_rows(
            [
                value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                for value in row
            ]
            for row in relation.fetchall()
        )
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert list(actual_row) == approx_row
