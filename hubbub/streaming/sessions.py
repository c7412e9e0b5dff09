"""Sessionization: group an author's messages in a channel into periods of continuous activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window

from hubbub.functions.clock import TEN_MINUTES, to_interval, shift_timestamp
from hubbub.operators.counts import WINDOW_LATENESS
from hubbub.operators.messages import filter_not_null
from hubbub.sources.archive import Archive, ArchiveLayout
from hubbub.streaming.runner import RunOptions, StreamGroup

SESSIONS = ArchiveLayout(
    "sessions",
    "channel string, author string, first_ts timestamp, last_ts timestamp, msgcount bigint",
    "first_ts",
)

# Exactly 2,000 years. The watermark starts at the epoch and would drop earlier sessions. Sessionization needs
# the gaps between timestamps preserved, so all event times are shifted forward. Progress reports show the shift.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def sessionize(
    messages: DataFrame,
    gap: timedelta = TEN_MINUTES,
    lateness: timedelta = WINDOW_LATENESS,
) -> DataFrame:
    """Return one row per session. Inactivity longer than ``gap`` ends it; a stream emits it ``lateness`` later."""
    events = filter_not_null(messages, "ts", "channel", "author").withColumn(
        "event_time", shift_timestamp("ts", _EVENT_TIME_OFFSET)
    )
    return (
        events.withWatermark("event_time", to_interval(lateness))
        .groupBy("channel", "author", session_window("event_time", to_interval(gap)))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("msgcount"),
        )
        .drop("session_window")
    )


def archive_sessions(
    messages: DataFrame,
    archive: Archive,
    options: RunOptions,
    gap: timedelta = TEN_MINUTES,
) -> None:
    """Archive each session once it has closed."""
    with StreamGroup(messages.sparkSession, options) as streams:
        streams.to_archive(sessionize(messages, gap), archive)
