"""Real-time engagement (messages per viewer), computed from the chat and viewer poll streams."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hubbub.functions.clock import FIVE_MINUTES
from hubbub.operators.counts import WINDOW_LATENESS, aggregate_by_window, with_watermark
from hubbub.operators.joins import union_by_name
from hubbub.operators.messages import filter_not_null
from hubbub.operators.polls import per_viewer, with_channel
from hubbub.sources.archive import Archive, ArchiveLayout
from hubbub.sources.files import Location
from hubbub.streaming.runner import RunOptions, StreamGroup

ENGAGEMENT = ArchiveLayout(
    "engagement",
    "channel string, window_start timestamp, viewers int, msgcount bigint, engagement double",
    "window_start",
)


def archive_engagement(
    messages_df: DataFrame,
    polls_df: DataFrame,
    archive: Archive,
    options: RunOptions,
    width: timedelta = FIVE_MINUTES,
    lateness: timedelta = WINDOW_LATENESS,
) -> None:
    """Archive one row per channel and closed window in which it was polled, even if it had no messages.

    The streams are unioned into one aggregation, which keeps a single state row per channel and window, whereas a
    join would buffer every message. Each stream has its own watermark, and a window closes once both have passed it.
    """
    valid_polls_df = with_channel(
        filter_not_null(polls_df, "viewer_count")
    ).withColumnRenamed("polled_at", "ts")
    inputs = {
        "chat": filter_not_null(messages_df, "channel").select("channel", "ts"),
        "polls": valid_polls_df.select("channel", "ts", "viewer_count"),
    }
    heartbeats = _WatermarkHeartbeats(
        Location(
            messages_df.sparkSession,
            f"{options.checkpoints}/{archive.layout.name}-newest",
        )
    )
    windows_df = aggregate_by_window(
        union_by_name(
            [
                with_watermark(heartbeats.attach(name, df), lateness)
                for name, df in inputs.items()
            ]
        ),
        ["channel"],
        width,
        F.max("viewer_count").alias("viewers"),
        count_if(col("viewer_count").isNull()).alias("msgcount"),
    )
    engagement_df = (
        filter_not_null(windows_df, "viewers")
        .drop("window_end")
        .withColumn("engagement", per_viewer("msgcount", "viewers"))
    )
    with StreamGroup(messages_df.sparkSession, options) as streams:
        query = streams.to_archive(engagement_df, archive)
    heartbeats.leave(query)


class _WatermarkHeartbeats:
    """Persists each input's maximum event time across runs.

    A checkpoint stores only the minimum of the watermarks. Without a heartbeat, e.g. after a crash, the input
    that was ahead blocks all windows from closing until it receives new data.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        folder.make_folder()
        reader = folder.spark.readStream.schema("chat bigint, polls bigint").option(
            "pathGlobFilter", "*.json"
        )
        self._stream = reader.json(folder.path)

    def attach(self, input_name: str, df: DataFrame) -> DataFrame:
        """Union the input with its timestamp-only heartbeat rows and observe its maximum event time."""
        combined_df = union_by_name(
            [df, self._stream.select(timestamp_micros(input_name).alias("ts"))]
        )
        return combined_df.observe(
            input_name, zeroifnull(F.max(unix_micros("ts"))).alias("newest")
        )

    def leave(self, query: StreamingQuery) -> None:
        """Save the maximum event time that a finished query observed for each input."""
        max_event_times: dict[str, int] = {}
        for progress in query.recentProgress:
            for input_name, metrics in progress.observedMetrics.items():
                max_event_times[input_name] = max(
                    max_event_times.get(input_name, 0), metrics["newest"]
                )
        if max_event_times:
            (self._folder / f"{uuid.uuid4().hex}.json").publish_json(max_event_times)
