"""Streaming applications outside the speed layer, each processing a table as a single backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators.messages import decode, preprocess, words
from hubbub.plans import sql_parts as sql
from hubbub.plans.workspace import Workspace
from hubbub.sources.tables import read_table, stream_table
from hubbub.streaming import filters
from hubbub.streaming.activity import SlidingActivity
from hubbub.streaming.engagement import ENGAGEMENT, archive_engagement
from hubbub.streaming.floods import FloodAlerts
from hubbub.streaming.sessions import SESSIONS, archive_sessions
from hubbub.streaming.top_words import HeavyHitters, Leaderboard

_KEYED_SQL = f"(SELECT * FROM {sql.MESSAGES} WHERE ts IS NOT NULL AND channel IS NOT NULL AND author IS NOT NULL)"


def stream_channel_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded topic records for channels on the allowlist.

    The allowlist is maintained manually, so names are trimmed and lowercased, and duplicate entries add no rows.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.archive(filters.WATCHED_MESSAGES)
    allowlist = read_table(spark, data_dir, "watched_channels")
    records = stream_table(spark, data_dir, "chat_wire")
    filters.archive_watched(records, allowlist, archive, workspace.backlog("chat_wire"))
    return archive.read()


STREAM_CHANNEL_ALLOWLIST_SQL = f"""
    SELECT record_id, ts, channel, author, content FROM {sql.RECORDS}
    WHERE channel IN (SELECT lower(trim(user_name, ' ')) FROM watched_channels)
"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages.

    The deduplication key is timestamp, channel, author and content. Records with a null timestamp, channel or
    author are dropped.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.archive(filters.DISTINCT_MESSAGES)
    filters.archive_distinct_messages(
        stream_table(spark, data_dir, "chat_wire"),
        archive,
        workspace.backlog("chat_wire"),
    )
    return archive.read()


STREAM_DEDUP_MESSAGES_SQL = f"""
    SELECT DISTINCT ts, channel, author, content FROM {sql.RECORDS}
    WHERE ts IS NOT NULL AND channel IS NOT NULL AND author IS NOT NULL
"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid records to the dead-letter archive and return their arrival times and rejection reasons."""
    workspace = Workspace(spark, data_dir)
    archive = workspace.archive(filters.DEAD_LETTERS)
    filters.archive_dead_letters(
        stream_table(spark, data_dir, "chat_wire"),
        archive,
        workspace.backlog("chat_wire"),
    )
    return archive.read().drop("payload")


STREAM_DEAD_LETTERS_SQL = f"SELECT record_id, arrived_at, reason FROM {sql.REJECTED}"


def stream_top_words_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the five most frequent words per channel.

    Streaming DataFrames do not support ranking, so a stored leaderboard is refreshed from the counts updated in
    each micro-batch.
    """
    workspace = Workspace(spark, data_dir)
    leaderboard = Leaderboard(spark, workspace.path("leaderboard"))
    messages = preprocess(decode(stream_table(spark, data_dir, "chat_wire")))
    leaderboard.run(
        words(messages, read_table(spark, data_dir, "stop_words")),
        workspace.backlog("chat_wire"),
    )
    return leaderboard.read()


STREAM_TOP_WORDS_LEADERBOARD_SQL = (
    f"SELECT * FROM {sql.top_k(sql.word_counts(sql.RECORDS), 'word', 'freq', 5)}"
)


def approx_stream_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words above 1% of a channel's word count) using a fixed number of counters.

    Exact running counts require unbounded state. These estimates undercount by less than 0.4% of the channel's
    total word count.
    """
    workspace = Workspace(spark, data_dir)
    heavy_hitters = HeavyHitters(spark, workspace.path("heavy_words"))
    messages = preprocess(stream_table(spark, data_dir, "chat_messages"))
    heavy_hitters.run(
        words(messages, read_table(spark, data_dir, "stop_words")),
        workspace.backlog("chat_messages"),
    )
    return heavy_hitters.read()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct chatters per channel in thirty-minute windows sliding every five minutes.

    Open windows are included so the result reflects current activity. Counts are exact.
    Live runs default to a two-minute watermark delay for late messages.
    """
    workspace = Workspace(spark, data_dir)
    activity = SlidingActivity(spark, workspace.path("activity"))
    activity.run(
        decode(stream_table(spark, data_dir, "chat_wire")),
        workspace.backlog("chat_wire"),
    )
    return activity.read()


STREAM_SLIDING_ACTIVITY_SQL = f"""
    SELECT channel, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS msgcount,
           count(DISTINCT author) AS chatters
    FROM (SELECT channel, author, {sql.bucket(5)} - to_minutes(unnest(range(0, 30, 5))) AS window_start
          FROM {sql.RECORDS} WHERE ts IS NOT NULL AND channel IS NOT NULL)
    GROUP BY ALL
"""


def stream_chatter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by channel and author and return the closed sessions.

    A gap of more than ten minutes ends a session, which is emitted after a two-minute watermark delay.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.archive(SESSIONS)
    archive_sessions(
        stream_table(spark, data_dir, "chat_messages"),
        archive,
        workspace.backlog("chat_messages"),
    )
    return archive.read()


STREAM_CHATTER_SESSIONS_SQL = f"""
    WITH flagged AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY channel, author ORDER BY ts) + INTERVAL 10 MINUTE AS opens
        FROM {_KEYED_SQL}),
    visits AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel, author ORDER BY ts) AS visit FROM flagged)
    SELECT channel, author, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS msgcount
    FROM visits GROUP BY channel, author, visit HAVING last_ts + INTERVAL 12 MINUTE <= (SELECT max(ts) FROM flagged)
"""


def stream_live_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per viewer for each closed five-minute window in which a channel was polled.

    Messages and polls are both streams. A live channel with no messages appears with a count of zero.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.archive(ENGAGEMENT)
    messages = stream_table(spark, data_dir, "chat_messages")
    polls = stream_table(spark, data_dir, "broadcast_polls")
    archive_engagement(messages, polls, archive, workspace.backlog("chat_messages"))
    return archive.read()


STREAM_LIVE_ENGAGEMENT_SQL = f"""
    WITH chat AS (
        SELECT channel, {sql.bucket(5)} AS window_start, count(*) AS n, max(ts) AS newest
        FROM {sql.MESSAGES} WHERE channel IS NOT NULL GROUP BY ALL),
    polled AS (
        SELECT channel, {sql.bucket(5, "polled_at")} AS window_start, max(viewer_count) AS viewers,
               max(polled_at) AS newest
        FROM {sql.POLLS} WHERE viewer_count IS NOT NULL GROUP BY ALL)
    SELECT channel, window_start, viewers, coalesce(n, 0) AS msgcount,
           CASE WHEN viewers > 0 THEN msgcount / viewers END AS engagement
    FROM polled LEFT JOIN chat USING (channel, window_start)
    WHERE window_start + INTERVAL 7 MINUTE <= (SELECT max(newest) FROM chat)
      AND window_start + INTERVAL 7 MINUTE <= (SELECT max(newest) FROM polled)
"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag authors who sent at least ten messages to one channel within thirty seconds.

    Flooding distorts the user rankings. ``peak`` is the maximum message count in any thirty-second window.
    """
    workspace = Workspace(spark, data_dir)
    alerts = FloodAlerts(spark, workspace.path("floods"))
    alerts.run(
        stream_table(spark, data_dir, "chat_messages"),
        workspace.backlog("chat_messages"),
    )
    return alerts.read()


STREAM_FLOOD_ALERTS_SQL = f"""
    SELECT channel, author, min(ts) AS first_ts, max(ts) AS last_ts, max(burst) AS peak
    FROM (SELECT *, count(*) OVER (
              PARTITION BY channel, author ORDER BY epoch_us(ts)
              RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS burst
          FROM {_KEYED_SQL})
    WHERE burst >= 10 GROUP BY channel, author
"""
