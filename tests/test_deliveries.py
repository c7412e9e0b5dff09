"""Processing a stream in batches, restarting after each, must match a single run over the full backlog."""

from __future__ import annotations

import random
from itertools import batched

import pytest

from hubbub.operators.messages import decode, preprocess, words
from hubbub.plans import layers, live
from hubbub.sources.archive import Archive, open_archives
from hubbub.sources.store import FolderStore
from hubbub.sources.tables import POLL_SCHEMA, RECORD_SCHEMA, read_table
from hubbub.sources.topic import FolderTopic
from hubbub.streaming.engagement import ENGAGEMENT, archive_engagement
from hubbub.streaming.filters import DISTINCT_MESSAGES, archive_distinct_messages
from hubbub.streaming.floods import FloodAlerts
from hubbub.streaming.sessions import SESSIONS, archive_sessions
from hubbub.streaming.speed_layer import SpeedLayer
from hubbub.streaming.top_words import Leaderboard
from tests.helpers import EPOCH, assert_matches_sql, read_stored_records

NUM_BATCHES = 4


def split_into_batches(
    data_dir: str, table: str, time_column: str | None = None
) -> list[list[tuple]]:
    """Split a table into batches, ordered randomly or by ``time_column`` with up to 110 seconds of random delay."""
    rng = random.Random(8)

    def simulate_arrival_time(row) -> float:
        event_time = (time_column and getattr(row, time_column)) or EPOCH
        return event_time.timestamp() + rng.uniform(0, 110)

    rows = [
        tuple(vars(row).values())
        for row in sorted(
            read_stored_records(data_dir, table), key=simulate_arrival_time
        )
    ]
    return [list(batch) for batch in batched(rows, len(rows) // NUM_BATCHES + 1)]


@pytest.mark.parametrize("read_once", [False, True])
def test_running_counts_are_order_independent(
    spark, feed, awkward_dir, tmp_path, read_once
):
    layer = SpeedLayer(
        topic=FolderTopic(f"{tmp_path}/records", "parquet"),
        store=FolderStore(spark, f"{tmp_path}/store"),
        archives=open_archives(spark, f"{tmp_path}/archives"),
        stop_words=read_table(spark, awkward_dir, "stop_words"),
        read_once=read_once,
    )
    for batch in split_into_batches(awkward_dir, "chat_wire"):
        feed.add(batch, "records", RECORD_SCHEMA)
        layer.run(spark, feed.options, ["wordfreq", "msgperuser", "messages"])
    assert_matches_sql(
        layer.read("wordfreq"), layers.STREAM_SERVE_WORD_FREQ_SQL, awkward_dir
    )
    assert_matches_sql(
        layer.read("msgperuser"), layers.STREAM_SERVE_USER_COUNTS_SQL, awkward_dir
    )
    assert_matches_sql(
        layer.read("messages"), layers.STREAM_ARCHIVE_MESSAGES_SQL, awkward_dir
    )


def test_leaderboard_is_order_independent(spark, feed, awkward_dir, tmp_path):
    leaderboard = Leaderboard(spark, f"{tmp_path}/out")
    stop_words_df = read_table(spark, awkward_dir, "stop_words")
    for batch in split_into_batches(awkward_dir, "chat_wire"):
        records_df = feed.add(batch, "records", RECORD_SCHEMA)
        leaderboard.run(
            words(preprocess(decode(records_df)), stop_words_df), feed.options
        )
    assert_matches_sql(
        leaderboard.read(), live.STREAM_TOP_WORDS_LEADERBOARD_SQL, awkward_dir
    )


def test_flood_alerts_and_deduplication_are_order_independent(
    spark, feed, awkward_dir, tmp_path
):
    alerts = FloodAlerts(spark, f"{tmp_path}/floods")
    archive = Archive(spark, f"{tmp_path}/out", DISTINCT_MESSAGES)
    for messages, records in zip(
        split_into_batches(awkward_dir, "chat_messages"),
        split_into_batches(awkward_dir, "chat_wire"),
    ):
        alerts.run(feed.add(messages), feed.options)
        archive_distinct_messages(
            feed.add(records, "records", RECORD_SCHEMA), archive, feed.options
        )
    assert_matches_sql(alerts.read(), live.STREAM_FLOOD_ALERTS_SQL, awkward_dir)
    assert_matches_sql(archive.read(), live.STREAM_DEDUP_MESSAGES_SQL, awkward_dir)


def test_floods_and_sessions_span_batches(spark, feed, awkward_dir, tmp_path):
    alerts = FloodAlerts(spark, f"{tmp_path}/floods")
    session_archive = Archive(spark, f"{tmp_path}/visits", SESSIONS)
    for batch in split_into_batches(awkward_dir, "chat_messages", "ts"):
        messages_df = feed.add(batch)
        alerts.run(messages_df, feed.options)
        archive_sessions(messages_df, session_archive, feed.options)
    assert_matches_sql(alerts.read(), live.STREAM_FLOOD_ALERTS_SQL, awkward_dir)
    assert_matches_sql(
        session_archive.read(), live.STREAM_CHATTER_SESSIONS_SQL, awkward_dir
    )


def test_engagement_joins_messages_and_polls_across_batches(
    spark, feed, awkward_dir, tmp_path
):
    archive = Archive(spark, f"{tmp_path}/out", ENGAGEMENT)
    message_batches = split_into_batches(awkward_dir, "chat_messages", "ts")
    for messages, polls in zip(
        message_batches,
        split_into_batches(awkward_dir, "broadcast_polls", "polled_at"),
        strict=True,
    ):
        archive_engagement(
            feed.add(messages),
            feed.add(polls, "polls", POLL_SCHEMA),
            archive,
            feed.options,
        )
    assert_matches_sql(archive.read(), live.STREAM_LIVE_ENGAGEMENT_SQL, awkward_dir)
