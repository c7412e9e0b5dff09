"""Tests for retention and erasure: idempotency, interrupted runs and file deletion.

All usernames and messages in this file are synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from hubbub.jobs.erasure import erase_authors
from hubbub.jobs.retention import RetentionManager
from hubbub.jobs.store_upkeep import restore_tables
from hubbub.sources.archive import RAW_MESSAGES, USER_WINDOWS, Archive, open_archives
from hubbub.sources.files import Manifests
from hubbub.sources.store import MSGPERUSER, MSGPERUSER_BATCH, FolderStore
from tests.helpers import at, make_df, sort_rows, collect_rows

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def find_files_containing(directory: Path, text: str) -> list[Path]:
    return [
        file
        for file in directory.rglob("*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


def test_messages_are_retained_or_summarised_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    messages = [
        (at(days=day), "room", "ann", f"day{day} the end") for day in range(3)
    ] + [(None, "room", "ann", "x")]
    archive = Archive(spark, f"{tmp_path}/messages", RAW_MESSAGES, keep_versions=1)
    archive.take_over(make_df(spark, messages))
    retention = RetentionManager(
        archive, f"{tmp_path}/summaries", make_df(spark, [("the",)], "word string")
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Manifests, "publish", MagicMock(side_effect=ConnectionError))
        retention.expire(THIRD)
    assert (
        collect_rows(archive.read()),
        collect_rows(retention.read("day_users")),
    ) == (sort_rows(messages), [])

    for _ in range(2):
        retention.expire(SECOND)
    assert collect_rows(archive.read()) == sort_rows(messages[1:])
    assert find_files_containing(tmp_path / "messages", "day0") == []

    archive.append(make_df(spark, [(at(), "room", "ann", "end")]))
    retention.expire(SECOND)
    assert collect_rows(retention.read("day_words")) == [
        ("room", FIRST, "day0", 1),
        ("room", FIRST, "end", 2),
    ]
    assert collect_rows(retention.read("day_counts")) == [("room", FIRST, 4)]


@pytest.mark.parametrize("same_run", [True, False])
def test_erased_authors_remain_only_in_reported_files_from_earlier_runs(
    spark, tmp_path, same_run
):
    def open_storage():
        return open_archives(spark, f"{tmp_path}/archives", 1), FolderStore(
            spark, f"{tmp_path}/store", purge=True
        )

    archives, store = open_storage()
    counters = [
        ("room", author, n) for n, author in enumerate(["a", "b", "c", "Eve ", None], 1)
    ]
    archives["raw_messages"].take_over(
        make_df(
            spark,
            [(at(days=n), channel, author, "") for channel, author, n in counters],
        )
    )
    archives["user_windows"].take_over(
        make_df(spark, [(*row, at(), at(5)) for row in counters], USER_WINDOWS.schema)
    )
    restore_tables(
        store,
        dict.fromkeys(
            [MSGPERUSER, MSGPERUSER_BATCH],
            make_df(spark, counters[1:], MSGPERUSER.schema),
        ),
    )
    if not same_run:
        archives, store = open_storage()

    for _ in range(2):
        reported_dirs = erase_authors(
            make_df(spark, [(" EVE",), (None,)], "author string"), archives, store
        )
        assert collect_rows(archives["raw_messages"].read().select("author")) == [
            (None,),
            ("a",),
            ("b",),
            ("c",),
        ]
        assert collect_rows(store.read(MSGPERUSER_BATCH)) == counters[:3]
    residual_dirs = {
        str(file.parent) for file in find_files_containing(tmp_path, "eve")
    }
    assert (
        residual_dirs <= set(reported_dirs)
        and bool(residual_dirs) == bool(reported_dirs) != same_run
    )
