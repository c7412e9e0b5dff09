"""Tests for the speed layer across runs: window finalisation, late data, restarts, crash recovery and failures.

All usernames and messages in this file are synthetic.
"""

from __future__ import annotations

import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from hubbub.jobs.backfill import backfill
from hubbub.jobs.batch_layer import run_both_layers
from hubbub.jobs.store_upkeep import restore_tables
from hubbub.session import configured
from hubbub.sources.archive import open_archives
from hubbub.sources.store import (
    BATCH_TABLES,
    MSGPERUSER,
    SPEED_TABLES,
    CatalogStore,
    FolderStore,
)
from hubbub.sources.topic import KafkaTopic
from hubbub.streaming.replay import replay_arrivals
from hubbub.streaming.runner import LostCheckpointError, StreamGroup
from hubbub.streaming.speed_layer import OUTPUTS, SERVING_OUTPUTS, SpeedLayer
from tests.helpers import at, make_df, make_payload, collect_rows


@pytest.fixture
def layer(spark, feed, tmp_path):
    return SpeedLayer(
        feed.topic,
        FolderStore(spark, f"{tmp_path}/store"),
        open_archives(spark, f"{tmp_path}/archives"),
    )


def make_message(
    minutes: int, seconds: int, content: str = "hello", author: str | None = "ann"
) -> tuple:
    return (at(minutes, seconds), "room", author, content)


LATE_DATA_SCENARIO = [
    ([make_message(0, 10, "two words")], []),
    ([make_message(0, 50), make_message(1, 5)], []),
    ([make_message(2, 0)], [("room", at(0), 3)]),
    ([make_message(0, 59, "much too late"), make_message(1, 0)], [("room", at(0), 3)]),
    ([make_message(3, 30)], [("room", at(0), 3), ("room", at(1), 2)]),
]


@pytest.mark.parametrize("read_once", [False, True])
def test_window_is_archived_once_and_late_messages_are_dropped(
    spark, feed, layer, read_once
):
    layer = replace(layer, read_once=read_once)
    for batch, expected in LATE_DATA_SCENARIO:
        feed.publish(batch)
        layer.run(spark, feed.options, ["minute_counts", "wordcount"])
        assert collect_rows(layer.read("minute_counts")) == expected
    assert collect_rows(layer.read("wordcount")) == [
        *expected,
        ("room", at(2), 1),
        ("room", at(3), 1),
    ]


def test_same_late_messages_are_dropped_without_restarts(spark, feed, layer):
    for batch, _ in LATE_DATA_SCENARIO:
        feed.publish(batch)
    rate_limited_layer = replace(
        layer, topic=replace(feed.topic, options={"maxFilesPerTrigger": "1"})
    )
    rate_limited_layer.run(spark, feed.options, ["minute_counts"])
    assert collect_rows(layer.read("minute_counts")) == LATE_DATA_SCENARIO[-1][1]


def test_each_micro_batch_logs_dropped_row_count(spark, feed, layer, caplog):
    for batch, _ in LATE_DATA_SCENARIO:
        feed.publish(batch)
    rate_limited_layer = replace(
        layer, topic=replace(feed.topic, options={"maxFilesPerTrigger": "1"})
    )
    with caplog.at_level(logging.INFO, "hubbub"):
        rate_limited_layer.run(spark, feed.options, ["wordcount"])
    assert re.findall(r"(\d+) dropped as late", caplog.text) == [
        "0",
        "0",
        "0",
        "1",
        "0",
    ]


def test_running_counts_resume_after_restart(spark, feed, layer):
    for count in (3, 2, 0):
        feed.publish([make_message(0, 0)] * count)
        layer.run(spark, feed.options, ["msgperuser"])
    assert collect_rows(layer.store.read(MSGPERUSER)) == [
        ("room", "ann", 3),
        ("room", "ann", 5),
    ]


@pytest.mark.parametrize("read_once", [False, True])
def test_micro_batch_retry_after_crash_is_idempotent(spark, feed, layer, read_once):
    layer = replace(layer, read_once=read_once)
    feed.publish(
        [
            make_message(0, 0, "the first  one"),
            make_message(0, 1, author=None),
            (None, None, None, "lost"),
        ]
    )
    layer.run(spark, feed.options)
    feed.publish([make_message(9, 0)])
    layer.run(spark, replace(feed.options, flush=False))
    feed.publish([make_message(9, 1)])
    layer.run(spark, replace(feed.options, flush=False))
    before_crash = {output: collect_rows(layer.read(output)) for output in OUTPUTS}
    assert before_crash["wordfreq"] == [
        ("room", "first", 1),
        ("room", "hello", 3),
        ("room", "one", 1),
    ]
    assert before_crash["user_windows"] == [
        ("room", None, 1, at(0), at(5)),
        ("room", "ann", 1, at(0), at(5)),
    ]

    feed.crash_before_last_commit()
    layer.run(spark, feed.options)
    assert {
        output: collect_rows(layer.read(output)) for output in OUTPUTS
    } == before_crash


def test_rejects_new_checkpoints_for_archive_with_committed_batches(
    spark, feed, layer, tmp_path
):
    feed.publish([make_message(0, 0)])
    layer.run(spark, feed.options, ["messages"])
    with pytest.raises(LostCheckpointError):
        layer.run(
            spark, replace(feed.options, checkpoints=f"{tmp_path}/other"), ["messages"]
        )


def test_rejects_new_checkpoints_for_serving_counters_before_any_stream_starts(
    spark, feed, layer, tmp_path
):
    feed.publish([make_message(0, 0)] * 5)
    layer.run(spark, feed.options, ["msgperuser"])
    new_options = replace(feed.options, checkpoints=f"{tmp_path}/other")
    for _ in range(2):
        with pytest.raises(LostCheckpointError, match="msgperuser"):
            replace(layer, start="latest").run(spark, new_options)
    assert not list(tmp_path.glob("other/*/offsets"))

    layer.store.create(reset=True)
    layer.run(spark, new_options, ["msgperuser"])
    with pytest.raises(LostCheckpointError):
        layer.run(spark, feed.options, ["msgperuser"])


def test_existing_store_with_custom_columns_is_adopted_once_and_only_on_request(
    spark, feed, layer, tmp_path
):
    spark.sql(f"CREATE NAMESPACE taken_over LOCATION '{tmp_path}/existing'")
    store = CatalogStore(
        spark,
        "taken_over",
        column_names={"ts": "timestamp", "author": "user", "freq": "count"},
    )
    keys = dict(zip(SPEED_TABLES, [at(0), "hello", "ann"]))
    restore_tables(
        store,
        {
            table: make_df(
                spark, [("room", keys[table], n) for n in (2, 5)], table.schema
            )
            for table in keys
        },
    )
    feed.publish([make_message(0, 0)])
    with pytest.raises(LostCheckpointError):
        replace(layer, store=store).run(spark, feed.options, SERVING_OUTPUTS)
    for take_over in (True, True, False):
        feed.publish([make_message(0, 0)])
        replace(layer, store=store, take_over=take_over).run(
            spark, feed.options, SERVING_OUTPUTS
        )
        feed.crash_before_last_commit()
    for table, columns in zip(
        keys, ["timestamp wordcount", "word count", "user msgcount"]
    ):
        assert collect_rows(store.current(table)) == [("room", keys[table], 9)]
        panel_df = spark.sql(store.panel_statement(table))
        assert (panel_df.columns[1:], collect_rows(panel_df)) == (
            columns.split(),
            [("room", keys[table], 9)],
        )


def test_rejects_source_change_for_started_output(spark, feed, layer):
    feed.publish([make_message(0, 0)])
    layer.run(spark, feed.options, ["msgperuser"])
    with pytest.raises(ValueError, match="count messages twice"):
        replace(layer, read_once=True).run(spark, feed.options, ["msgperuser"])


def test_interrupted_replay_resumes_from_next_batch(spark, feed, layer, monkeypatch):
    arrivals = [
        (at(60 * hour), make_payload(*message))
        for hour, (batch, _) in enumerate(LATE_DATA_SCENARIO)
        for message in batch
    ]
    records_df = make_df(spark, arrivals, "arrived_at timestamp, payload binary")
    catch_up = StreamGroup.catch_up
    should_succeed = iter([True, True, True, False])

    def flaky_catch_up(streams):
        assert len(spark.streams.active) == 2
        run_ids.update(query.runId for query in spark.streams.active)
        if not next(should_succeed):
            raise ConnectionError
        catch_up(streams)

    run_ids = set()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StreamGroup, "catch_up", flaky_catch_up)
        replay_arrivals(records_df, layer, feed.options, ["minute_counts", "messages"])
    assert len(run_ids) == 2
    for _ in range(2):
        replay_arrivals(records_df, layer, feed.options, ["minute_counts", "messages"])
        assert collect_rows(layer.read("minute_counts")) == LATE_DATA_SCENARIO[-1][1]
        assert layer.read("messages").count() == len(arrivals)


def test_starting_from_latest_skips_history_on_first_run_only(spark, feed, layer):
    layer = replace(layer, start="latest")
    for content in ("history", "second", "third"):
        feed.publish([make_message(0, 0, content)])
        layer.run(spark, feed.options, ["messages"])
    assert collect_rows(layer.read("messages").select("content")) == [
        ("second",),
        ("third",),
    ]


@pytest.mark.parametrize("read_once", [False, True])
def test_live_run_serves_new_messages_and_stops_when_one_output_fails(
    spark, feed, layer, monkeypatch, read_once
):
    trigger_interval = timedelta(milliseconds=200)
    fast_layer = replace(
        layer,
        read_once=read_once,
        minute_refresh=trigger_interval,
        refresh=trigger_interval,
    )
    layer.store.create()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            fast_layer.run,
            spark,
            replace(feed.options, live=True),
            ["messages", "msgperuser"],
        )
        try:
            feed.publish([make_message(0, 0)])
            deadline = time.monotonic() + 60
            while not collect_rows(layer.read("msgperuser")):
                assert time.monotonic() < deadline and not future.done()
        finally:
            monkeypatch.setattr(
                layer.store,
                "record_changes",
                MagicMock(side_effect=OSError("store is down")),
            )
            feed.publish([make_message(0, 1)])
        with pytest.raises(StreamingQueryException, match="store is down"):
            future.result(60)
    assert spark.streams.active == []


def test_minute_counts_trigger_every_minute_and_other_outputs_every_five(
    spark, feed, layer, monkeypatch
):
    trigger_seconds = {}

    def record_trigger_interval(streams, name, writer, refresh, **_):
        trigger_seconds[name] = refresh.seconds

    monkeypatch.setattr(StreamGroup, "start", record_trigger_interval)
    layer.run(spark, replace(feed.options, live=True))
    assert trigger_seconds == dict.fromkeys(OUTPUTS, 300) | {
        "wordcount": 60,
        "minute_counts": 60,
    }


def test_batch_layer_reads_only_committed_files_and_is_idempotent(spark, feed, layer):
    feed.publish(
        [
            make_message(0, 0, "hi hi"),
            make_message(1, 0, "hi", "bob"),
            make_message(7, 0),
        ]
    )
    run_both_layers(spark, layer, feed.options)
    first_results = [collect_rows(layer.store.read(table)) for table in BATCH_TABLES]
    assert first_results == [
        [("room", at(0), 2)],
        [("room", "hi", 3)],
        [("room", "ann", 1), ("room", "bob", 1)],
    ]

    minute_archive = layer.archives["minute_counts"]
    uncommitted_df = make_df(spark, [("room", at(0), 99)], minute_archive.layout.schema)
    uncommitted_df.write.mode("append").parquet(f"{minute_archive.path}/day=2025-03-01")
    run_both_layers(spark, layer, feed.options)
    assert [
        collect_rows(layer.store.read(table)) for table in BATCH_TABLES
    ] == first_results


def test_stream_continues_appending_after_compaction_and_backfill(spark, feed, layer):
    minutes_per_day = 24 * 60
    outputs = ["minute_counts", "messages"]
    for batch in (
        [make_message(0, 0), make_message(minutes_per_day, 0)],
        [make_message(0, 30, "came late")],
    ):
        feed.publish(batch)
        layer.run(spark, feed.options, outputs)
        layer.archives["messages"].compact()
    assert collect_rows(layer.read("minute_counts")) == [("room", at(0), 1)]

    backfill(
        layer.read("messages"),
        make_df(spark, [], "word string"),
        layer.archives,
        [date(2025, 3, 1)],
    )
    feed.publish([make_message(minutes_per_day + 5, 0)])
    layer.run(spark, feed.options, outputs)
    assert collect_rows(layer.read("minute_counts")) == [
        ("room", at(0), 3),
        ("room", at(minutes_per_day), 1),
    ]
    assert layer.read("messages").count() == 4


def test_writes_one_file_for_late_partition_and_many_for_current_partition(
    spark, feed, layer, tmp_path
):
    for batch in range(4):
        feed.publish(
            [
                make_message(0, batch),
                *[make_message(24 * 60, 0, f"{batch} {n**7}") for n in range(2000)],
            ]
        )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        layer.run(spark, feed.options, ["messages"])
    n_late_files, n_current_files = (
        len(list(day.glob("*.parquet")))
        for day in sorted(tmp_path.glob("archives/messages/day=*"))
    )
    assert n_late_files == 1 < n_current_files
    assert layer.read("messages").count() == 4 * 2001


def test_kafka_stream_uses_configured_starting_offsets():
    session = MagicMock()
    KafkaTopic("broker:9092", "chat", {"minPartitions": "64"}).stream(
        session, "latest", "unused"
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "chat",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


def test_kafka_record_ids_are_unique_across_partitions(spark):
    session = MagicMock()
    kafka_rows = [(0, 7, at(0), b"first"), (1, 7, at(1), b"second")]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    session.read.format().options().load.return_value = make_df(
        spark, kafka_rows, schema
    )
    records_df = KafkaTopic("broker:9092", "chat").read(session)
    assert records_df.columns == ["record_id", "arrived_at", "payload"]
    assert collect_rows(records_df) == [
        (7, at(0), b"first"),
        (2**47 + 7, at(1), b"second"),
    ]
