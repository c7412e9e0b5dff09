"""Tests for the output and rerun behaviour of batch jobs that write data.

All names and messages in this file are synthetic.
"""

from __future__ import annotations

import json
from datetime import date

import pytest

from hubbub.jobs import producer
from hubbub.jobs.backfill import backfill
from hubbub.jobs.batch_layer import run_batch_layer
from hubbub.jobs.counters import open_minute_counters, open_word_counters
from hubbub.jobs.daily_top_words import DailyTopWords
from hubbub.jobs.quarantine import ValidationResult
from hubbub.operators.messages import MESSAGE_COLUMNS, decode
from hubbub.plans import layers
from hubbub.sources.archive import open_archives
from hubbub.sources.files import Manifests
from hubbub.sources.store import WORDFREQ, WORDFREQ_BATCH, FolderStore
from hubbub.sources.tables import MINUTE_COUNT_SCHEMA, RECORD_SCHEMA, WORD_WINDOW_SCHEMA
from hubbub.sources.topic import FolderTopic
from tests.helpers import (
    at,
    make_df,
    sort_rows,
    make_payload,
    collect_rows,
    read_stored_records,
)

DAYS = [date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 3)]


def test_producer_publishes_messages_for_top_channels_of_first_poll(spark, data_dir):
    matching_polls = [
        poll
        for poll in read_stored_records(data_dir, "broadcast_polls")
        if (poll.game_id, poll.lang) == ("509658", "en")
    ]
    first_poll_ts = min(poll.polled_at for poll in matching_polls)
    ranked_channels = sorted(
        (poll.viewer_count is None, -(poll.viewer_count or 0), poll.user_name.lower())
        for poll in matching_polls
        if poll.polled_at == first_poll_ts
    )
    top_channels = list(dict.fromkeys(channel for *_, channel in ranked_channels))[:10]
    expected = sort_rows(
        (row.ts.strftime("%Y-%m-%d %H:%M:%S"), row.channel, row.author, row.content)
        for row in read_stored_records(data_dir, "chat_messages")
        if row.channel in top_channels
        and row.author is not None
        and row.ts is not None
        and row.ts >= first_poll_ts
    )
    actual = collect_rows(layers.producer_publish_job(spark, data_dir))
    assert [row[:4] for row in actual] == expected != []
    assert all(
        json.loads(row[4])
        == dict(zip(["timestamp", "channel", "author", "content"], row))
        for row in actual
    )


@pytest.mark.parametrize("topic_format", ["text", "parquet"])
def test_category_language_and_channel_count_are_configurable(
    spark, tmp_path, topic_format
):
    polls_df = make_df(
        spark,
        [
            (at(0), "Big", "1", "en", 99),
            (at(5), "B", "1", "de", 7),
            (at(5), "A", "1", "de", 7),
            (at(5), "C", "1", "de", None),
        ],
        "polled_at timestamp, user_name string, game_id string, lang string, viewer_count int",
    )
    messages = [
        (at(minute), channel, "ann", " hi\n")
        for minute in (4, 5)
        for channel in ("a", "b", "c", "big")
    ]
    topic = FolderTopic(str(tmp_path), topic_format)
    producer.publish_top_channels(
        make_df(spark, messages),
        polls_df,
        topic,
        producer.ChannelSelection("1", "de", channels=1),
    )
    assert collect_rows(decode(topic.read(spark)).select(*MESSAGE_COLUMNS)) == [
        (at(5), "a", "ann", " hi\n")
    ]


def test_every_record_is_accepted_or_quarantined_with_raw_payload(spark, tmp_path):
    # The invalid payloads are synthetic.
    payloads = [
        make_payload(at(), "room", "ann", None),
        b"\x80\xc3(",
        make_payload(at(), "room", None, "hi"),
        None,
    ]
    validation = ValidationResult(spark, str(tmp_path))
    for _ in range(2):
        validation.run(
            make_df(
                spark,
                [
                    (record_id, at(), payload)
                    for record_id, payload in enumerate(payloads)
                ],
                RECORD_SCHEMA,
            )
        )
    assert collect_rows(validation.accepted()) == [(0, at(), "room", "ann", None)]
    assert collect_rows(validation.quarantined()) == list(
        zip([1, 2, 3], ["malformed", "no_author", "no_payload"], payloads[1:])
    )


def test_backfill_overwrites_selected_day_for_batch_layer(spark, tmp_path):
    def make_messages_df(content: str):
        return make_df(
            spark, [(at(days=day), "room", "ann", content) for day in (0, 1)]
        )

    archives = open_archives(spark, str(tmp_path))
    stop_words_df = make_df(spark, [("the",)], "word string")
    backfill(make_messages_df("the old"), stop_words_df, archives)
    backfill(make_messages_df("the new new"), stop_words_df, archives, DAYS[1:2])
    assert collect_rows(archives["minute_counts"].read()) == [
        ("room", at(), 2),
        ("room", at(days=1), 3),
    ]

    store = FolderStore(spark, f"{tmp_path}/store")
    run_batch_layer(archives, store)
    assert collect_rows(store.read(WORDFREQ_BATCH)) == [
        ("room", "new", 2),
        ("room", "old", 1),
    ]


def test_late_minute_counts_rewrite_only_affected_partitions_once(spark, tmp_path):
    counters = open_minute_counters(spark, str(tmp_path))
    existing_rows = [("room", at(), 1), ("room", at(2), 1), ("room", at(days=1), 2)]
    late_rows = [("room", at(), 0), ("room", at(1), 5), (None, at(), 9)]
    counters.add(make_df(spark, existing_rows, MINUTE_COUNT_SCHEMA), "history")
    unaffected_partition = counters.table.snapshot().manifest.folders["2025-03-02"]
    for _ in range(2):
        counters.add(make_df(spark, late_rows, MINUTE_COUNT_SCHEMA), "late")
    assert collect_rows(counters.read()) == [
        ("room", at(), 1, "updated"),
        ("room", at(1), 5, "inserted"),
        ("room", at(2), 1, "kept"),
        ("room", at(days=1), 2, "kept"),
    ]
    assert (
        counters.table.snapshot().manifest.folders["2025-03-02"] == unaffected_partition
    )


def test_upsert_is_atomic_and_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise ConnectionError

    counters = open_word_counters(spark, str(tmp_path))
    counts_df = make_df(spark, [("room", "hi", 2)], WORDFREQ.schema)
    counters.add(counts_df, "monday")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Manifests, "publish", fail_publish)
        counters.add(counts_df, "tuesday")
    assert collect_rows(counters.read()) == [("room", "hi", 2, "inserted")]
    for batch_id in ("tuesday", "monday", "tuesday"):
        counters.add(counts_df, batch_id)
    assert collect_rows(counters.read()) == [("room", "hi", 4, "updated")]


def test_daily_top_words_resumes_from_first_unprocessed_day(spark, tmp_path):
    daily_peaks = [
        (0, "a", "x", 5),
        (0, "a", "y", 2),
        (0, "a", "z", 1),
        (0, "b", "x", 1),
        (1, "a", "z", 3),
        (1, "a", "x", 1),
        (2, "b", "y", 4),
    ]
    archive = open_archives(spark, str(tmp_path))["word_windows"]
    windows = [
        (channel, word, freq, at(days=day), at(5, days=day))
        for day, channel, word, freq in daily_peaks
    ]
    archive.replace_days(make_df(spark, windows, WORD_WINDOW_SCHEMA), DAYS)
    assert [file.split("/")[-2] for file in archive.read(DAYS[1:2]).inputFiles()] == [
        "day=2025-03-02"
    ]

    job = DailyTopWords(spark, f"{tmp_path}/top", size=2)
    assert [job.run(archive, through=DAYS[0]), job.run(archive), job.run(archive)] == [
        DAYS[:1],
        DAYS[1:],
        [],
    ]
    assert collect_rows(job.read()) == [
        (DAYS[0], "a", 1, "x", 5),
        (DAYS[0], "a", 2, "y", 2),
        (DAYS[0], "b", 1, "x", 1),
        (DAYS[1], "a", 1, "x", 5),
        (DAYS[1], "a", 2, "z", 3),
        (DAYS[2], "b", 1, "y", 4),
        (DAYS[2], "b", 2, "x", 1),
    ]
