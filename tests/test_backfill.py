"""Test backfill shuffles, output rows and file layout. The usernames and messages in this file are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hubbub.jobs.backfill import backfill
from hubbub.session import configured
from hubbub.sources.archive import open_archives
from tests.helpers import (
    EPOCH,
    at,
    floor_time,
    make_df,
    sort_rows,
    tokenize,
    collect_rows,
)
from tests.test_physical_plans import physical_plan

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
EDGE_CASE_MESSAGES = [
    *[(at(1), "room", "ann", "The hi\thi ")] * 2,
    (at(2), None, "ann", "hi"),
    (at(3), "room", None, "hi"),
    (at(4), "room", "bob", None),
    (at(5), "room", "bob", " "),
    (at(6), None, None, "hi"),
    (at(seconds=-0.5), "room", "ann", "hi"),
    (EPOCH - timedelta(seconds=1), "room", "ann", "early"),
    (None, "room", "ann", "timeless"),
]
FLOOD_MESSAGES = [(at(1), "room", f"fan{n}", f"wow word{n}") for n in range(4000)]


def run_backfill(spark, archive_dir, messages):
    archives = open_archives(spark, str(archive_dir))
    with configured(spark, SMALL_PARTITION_SETTINGS):
        backfill(
            make_df(spark, messages),
            make_df(spark, [("the",)], "word string"),
            archives,
        )
    return archives


def rows_per_file(table_dir) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")]


def test_word_and_user_counts_are_each_written_with_one_shuffle(
    spark, tmp_path, monkeypatch
):
    df_class, write_plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: write_plans.append(physical_plan(df)) or original_write(df)
        ),
    )
    run_backfill(spark, tmp_path, EDGE_CASE_MESSAGES)
    assert [
        plan.count("Exchange ")
        for plan in write_plans
        if re.search(r"\b(freq|msgcount)#", plan)
    ] == [1, 1]


@pytest.mark.parametrize(
    "messages",
    [
        [],
        EDGE_CASE_MESSAGES[-1:],
        EDGE_CASE_MESSAGES,
        EDGE_CASE_MESSAGES + FLOOD_MESSAGES,
    ],
    ids=["none", "timeless", "odd", "flood"],
)
def test_window_counts_handle_null_empty_and_duplicate_messages_with_and_without_skew(
    spark, tmp_path, messages
):
    def count_by_window(occurrences) -> list[tuple]:
        counts = Counter(
            (channel, name, floor_time(ts, 5))
            for ts, channel, name in occurrences
            if ts
        )
        return sort_rows(
            (*key, n, start, start + timedelta(minutes=5))
            for (*key, start), n in counts.items()
        )

    archives = run_backfill(spark, tmp_path, messages)
    word_occurrences = [
        (ts, channel, word)
        for ts, channel, _, text in messages
        for word in tokenize(text)
        if word.lower() != "the"
    ]
    assert collect_rows(archives["word_windows"].read()) == count_by_window(
        word_occurrences
    )
    assert collect_rows(archives["user_windows"].read()) == count_by_window(
        message[:3] for message in messages
    )


def test_skewed_channel_window_is_split_across_tasks(spark, tmp_path):
    run_backfill(spark, tmp_path, FLOOD_MESSAGES)
    for table_name in ("word_windows", "user_windows"):
        assert max(rows_per_file(tmp_path / table_name)) < len(FLOOD_MESSAGES) / 3


def test_tasks_write_to_few_date_partitions(spark, tmp_path):
    days = 20
    run_backfill(
        spark,
        tmp_path,
        [
            (at(10 * n), f"room{n % 7}", f"fan{n}", f"word{n}")
            for n in range(144 * days)
        ],
    )
    for table_name in ("word_windows", "user_windows"):
        assert days <= len(rows_per_file(tmp_path / table_name)) < 4 * days
