"""Test the other streaming applications against brute-force results, with restarts and crashes between batches.

All names and messages in this module are synthetic test data.
"""

from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hubbub.jobs.producer import ChannelSelection, publish_top_channels_stream
from hubbub.operators.messages import decode, preprocess, words
from hubbub.plans import live
from hubbub.sources.archive import Archive
from hubbub.streaming.activity import SlidingActivity
from hubbub.streaming.engagement import ENGAGEMENT, archive_engagement
from hubbub.streaming.filters import DISTINCT_MESSAGES, archive_distinct_messages
from hubbub.streaming.floods import FloodAlerts
from hubbub.streaming.runner import LostCheckpointError
from hubbub.streaming.sessions import SESSIONS, archive_sessions
from hubbub.streaming.top_words import HeavyHitters, Leaderboard
from tests.helpers import (
    EPOCH,
    at,
    count_words,
    floor_time,
    make_df,
    sort_rows,
    collect_rows,
    read_stored_records,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_resent_messages_are_deduplicated_after_restart(spark, feed, out):
    first_msg = (at(), "room", "ann", "hi")
    null_content_msg = (at(), "room", "ann", None)
    later_msg = (at(0, 1), "room", "ann", "hi")
    archive = Archive(spark, out, DISTINCT_MESSAGES)
    for batch in (
        [first_msg, first_msg, null_content_msg, (at(days=3), "room", None, "hi")],
        [first_msg, null_content_msg, later_msg],
    ):
        feed.publish(batch)
        feed.publish(batch)
        archive_distinct_messages(
            feed.topic.stream(spark, "earliest", feed.options.checkpoints),
            archive,
            feed.options,
        )
        feed.crash_before_last_commit()
    assert collect_rows(archive.read()) == sort_rows(
        [first_msg, null_content_msg, later_msg]
    )


def test_messages_are_archived_exactly_once_despite_clock_skew(spark, feed, out):
    normal_msg, future_msg, next_msg, epoch_msg = [
        (ts, "room", "ann", "hi") for ts in (at(), at(days=30), at(1), EPOCH)
    ]
    archive = Archive(spark, out, DISTINCT_MESSAGES)
    for batch in (
        [normal_msg, future_msg],
        [next_msg, epoch_msg],
        [normal_msg, epoch_msg, future_msg],
    ):
        feed.publish(batch)
        archive_distinct_messages(
            feed.topic.stream(spark, "earliest", feed.options.checkpoints),
            archive,
            feed.options,
        )
        archive.compact()
    assert collect_rows(archive.read()) == [epoch_msg, normal_msg, next_msg, future_msg]


def test_leaderboard_retains_counts_for_words_outside_top_n(spark, feed, out):
    leaderboard = Leaderboard(spark, out, size=2)
    steps = [
        ("a a a b b c", [("a", 3), ("b", 2)]),
        ("c c d", [("a", 3), ("c", 3)]),
        ("b b", [("b", 4), ("a", 3)]),
    ]
    feed.add([(None, "quiet", None, "once"), (None, None, None, "nowhere")])
    for content, top_words in steps:
        leaderboard.run(
            words(preprocess(feed.add([(None, "room", None, content)])), None),
            feed.options,
        )
        expected = [
            ("room", rank, *entry) for rank, entry in enumerate(top_words, start=1)
        ]
        assert collect_rows(leaderboard.read()) == [("quiet", 1, "once", 1), *expected]
        feed.crash_before_last_commit()


def test_missing_or_stale_checkpoint_raises(spark, feed, out, tmp_path):
    heavy_hitters = HeavyHitters(spark, out)
    for batch_id in range(3):
        stream = words(preprocess(feed.add([(None, "room", None, "hi")])), None)
        heavy_hitters.run(stream, feed.options)
        shutil.copytree(feed.options.checkpoints, tmp_path / f"backup{batch_id}")
        with pytest.raises(LostCheckpointError):
            heavy_hitters.run(
                stream, replace(feed.options, checkpoints=str(tmp_path / "other"))
            )
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        heavy_hitters.run(
            stream, replace(feed.options, checkpoints=str(tmp_path / "backup0"))
        )


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: Counter, min_share: float
) -> None:
    channel_totals = Counter(channel for channel, _ in exact_counts.elements())
    assert {
        key for key, n in exact_counts.items() if n > min_share * channel_totals[key[0]]
    } <= {row[:2] for row in actual}
    for channel, word, freq, channel_words in actual:
        assert channel_words == channel_totals[channel]
        assert (
            exact_counts[channel, word]
            >= min_share / 2 * channel_words
            >= exact_counts[channel, word] - freq
            >= 0
        )


def test_heavy_hitters_stay_within_error_bounds_and_capacity(spark, feed, out):
    rng = random.Random(5)
    heavy_hitters, sent_words = HeavyHitters(spark, out, capacity=20), []
    # One word is frequent in the first batch, one in the last, and one is never a top word in any single batch.
    for injected_words in (["early"] * 250, [], [], ["late"] * 250):
        transient_words = [
            f"fad{len(sent_words)}_{i}" for i in range(3) for _ in range(70)
        ]
        rare_words = [f"rare{rng.randrange(900)}" for _ in range(150)]
        batch = [
            ("room", word)
            for word in [
                *injected_words,
                *transient_words,
                *rare_words,
                *["steady"] * 60,
            ]
        ]
        batch += [("flat", word) for word in rare_words]
        sent_words += batch
        messages_df = feed.add([(None, channel, None, word) for channel, word in batch])
        heavy_hitters.run(words(preprocess(messages_df), None), feed.options)
        feed.crash_before_last_commit()
        assert_heavy_hitters(
            collect_rows(heavy_hitters.read(0.1)), count_words(sent_words), 0.1
        )
        assert (
            max(
                Counter(
                    row[0] for row in collect_rows(heavy_hitters.summaries().read())
                ).values()
            )
            <= 21
        )
    assert {row[1] for row in collect_rows(heavy_hitters.read(0.1))} == {
        "early",
        "late",
        "steady",
    }


def test_heavy_hitters_stay_within_error_bounds_on_stored_messages(spark, data_dir):
    messages = [
        (row.channel, row.content)
        for row in read_stored_records(data_dir, "chat_messages")
    ]
    exact_counts = count_words(
        messages, {row.word for row in read_stored_records(data_dir, "stop_words")}
    )
    assert_heavy_hitters(
        collect_rows(live.approx_stream_heavy_words(spark, data_dir)),
        exact_counts,
        0.01,
    )


def test_sliding_windows_count_distinct_authors_across_batches(spark, feed, out):
    rng = random.Random(2)
    activity = SlidingActivity(spark, out)
    authors_by_window = defaultdict(list)
    for start in range(0, 100, 20):
        batch = [
            (
                at(rng.uniform(start - 1.9, start + 20)),
                rng.choice("ab"),
                rng.choice(["ann", "bob", "cy", None]),
                "",
            )
            for _ in range(25)
        ]
        activity.run(feed.add(batch), feed.options)
        feed.crash_before_last_commit()
        for ts, channel, author, _ in batch:
            for offset_minutes in range(0, 30, 5):
                authors_by_window[
                    channel, floor_time(ts, 5) - timedelta(minutes=offset_minutes)
                ].append(author)
    assert collect_rows(activity.read()) == sort_rows(
        (
            channel,
            start,
            start + timedelta(minutes=30),
            len(authors),
            len(set(authors) - {None}),
        )
        for (channel, start), authors in authors_by_window.items()
    )


def test_open_session_survives_restart_and_is_emitted_once(spark, feed, out):
    archive = Archive(spark, out, SESSIONS)
    session = ("room", "ann", at(0), at(10), 2)
    steps = [
        ("ann", at(0), []),
        ("ann", at(10), []),
        ("bob", at(21, 59), []),
        ("bob", at(22), [session]),
        ("ann", at(23), [session]),
    ]
    for author, ts, expected in steps:
        archive_sessions(feed.add([(ts, "room", author, "")]), archive, feed.options)
        assert collect_rows(archive.read()) == expected


def test_engagement_waits_for_slower_stream_watermark(spark, feed, out):
    archive = Archive(spark, out, ENGAGEMENT)
    schema = "polled_at timestamp, user_name string, viewer_count int"
    messages_df = feed.add(
        [
            (at(1), "room", None, None),
            (at(2), "unpolled", None, None),
            (at(60), "room", None, None),
        ]
    )
    polls_df = feed.add(
        [(at(0), "Room", 2), (at(0), "Silent", 9), (at(6, 59), "Room", 1)],
        "polls",
        schema,
    )
    archive_engagement(messages_df, polls_df, archive, feed.options)
    assert collect_rows(archive.read()) == []

    feed.add([(at(3), "room", None, None)])
    feed.add([(at(4), "Room", 4), (at(7), "Room", 1)], "polls", schema)
    archive_engagement(messages_df, polls_df, archive, feed.options)
    assert collect_rows(archive.read()) == [
        ("room", at(0), 4, 2, 0.5),
        ("silent", at(0), 9, 0, 0.0),
    ]


def test_active_burst_state_survives_restart(spark, feed, out):
    alerts = FloodAlerts(spark, out, threshold=4)
    steps = [
        ([0, 10, 20], []),
        ([30], []),
        ([15], [("room", "ann", at(0, 20), at(0, 30), 4)]),
        ([900] * 5, [("room", "ann", at(0, 20), at(15), 5)]),
    ]
    for seconds, expected in steps:
        alerts.run(
            feed.add([(at(0, second), "room", "ann", "spam") for second in seconds]),
            feed.options,
        )
        assert collect_rows(alerts.read()) == expected
        feed.crash_before_last_commit()


def test_later_event_time_in_another_channel_does_not_expire_burst(
    spark, feed, out, tmp_path
):
    alerts = FloodAlerts(spark, out)
    spam = [(at(0, second), "room", "ann", "spam") for second in range(-6, 6)]
    for batch in (
        [
            *spam[:6],
            (at(3), "ahead", "bob", "hi"),
            (EPOCH.replace(year=1), "unset", "cy", ""),
        ],
        spam[6:],
    ):
        messages_df = feed.add(batch)
        alerts.run(messages_df, feed.options)
    assert collect_rows(alerts.read()) == [("room", "ann", at(0, 3), at(0, 5), 12)]
    with pytest.raises(LostCheckpointError):
        alerts.run(
            messages_df, replace(feed.options, checkpoints=str(tmp_path / "other"))
        )


@pytest.mark.parametrize(
    ("category", "language", "channel"),
    [(None, None, "any"), ("1", None, "game"), (None, "de", "lang")],
)
def test_streaming_producer_resumes_with_same_channels_and_no_duplicates(
    spark, feed, category, language, channel
):
    schema = "polled_at timestamp, user_name string, game_id string, lang string, viewer_count int"
    polls = [
        (at(), "Any", None, None, 9),
        (at(), "Game", "1", "en", 5),
        (at(), "Lang", "2", "de", 5),
    ]
    expected = []
    for minute in (1, 2):
        messages_df = feed.add(
            [(at(minute), name, "ann", "hi") for name in ("any", "game", "lang", "new")]
        )
        publish_top_channels_stream(
            messages_df,
            make_df(spark, polls, schema),
            feed.topic,
            feed.options,
            ChannelSelection(category, language, 1),
        )
        feed.crash_before_last_commit()
        polls.append((at(), "New", "1", "de", 99))
        expected.append((at(minute), channel))
    assert (
        collect_rows(decode(feed.topic.read(spark)).select("ts", "channel")) == expected
    )
