"""Publish captured messages to the topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    timestamp_micros,
    unix_micros,
)

from hubbub.functions.clock import SECOND
from hubbub.operators.messages import encode, filter_not_null
from hubbub.operators.polls import with_channel
from hubbub.sources.files import Location
from hubbub.sources.topic import Topic
from hubbub.streaming.runner import RunOptions, StreamGroup


@dataclass(frozen=True)
class ChannelSelection:
    """Criteria for a producer's channels. Defaults to the ten most watched English channels in the talk category.

    Set ``category`` or ``language`` to None to disable that filter.
    """

    category: str | None = "509658"
    language: str | None = "en"
    channels: int = 10

    def made_from(self, polls: DataFrame) -> dict[str, int]:
        """Map the most watched channels in the earliest matching poll to that poll's timestamp in microseconds."""
        for column, value in [("game_id", self.category), ("lang", self.language)]:
            if value is not None:
                polls = polls.filter(col(column) == value)
        first_poll = with_channel(
            polls.filter(col("polled_at") == polls.select(F.min("polled_at")).scalar())
        )
        viewer_counts = first_poll.groupBy("channel", "polled_at").agg(
            F.max("viewer_count").alias("viewers")
        )
        top_channels = viewer_counts.orderBy(
            desc_nulls_last("viewers"), "channel"
        ).limit(self.channels)
        return dict(top_channels.select("channel", unix_micros("polled_at")).collect())


def publish_top_channels(
    messages: DataFrame,
    polls: DataFrame,
    topic: Topic,
    selection: ChannelSelection = ChannelSelection(),
) -> None:
    """Publish the selected channels' messages from the poll timestamp onward, skipping those with a null author."""
    topic.publish(_build_channel_records(messages, selection.made_from(polls)))


def publish_top_channels_stream(
    messages: DataFrame,
    polls: DataFrame,
    topic: Topic,
    options: RunOptions,
    selection: ChannelSelection = ChannelSelection(),
) -> None:
    """Publish a stream of messages as `publish_top_channels` does, resuming from the last checkpoint.

    The first non-empty channel selection is persisted and reused by all later runs. Until then, no messages are read.
    """
    channels_file = Location(
        messages.sparkSession, f"{options.checkpoints}/channels.json"
    )
    if channels := (
        channels_file.read_json()
        if channels_file.exists()
        else selection.made_from(polls)
    ):
        records = _build_channel_records(
            messages, channels_file.settle(lambda: channels)
        )
        with StreamGroup(messages.sparkSession, options) as streams:
            streams.start("producer", topic.stream_writer(records), SECOND)


def republish(messages: DataFrame, topic: Topic) -> None:
    """Replay stored messages unchanged so that the speed layer can reprocess them."""
    topic.publish(encode(messages))


def _build_channel_records(messages: DataFrame, joined_at: dict[str, int]) -> DataFrame:
    """Encode the selected channels' messages. The channel list is small, so it is pushed down as a scan filter."""
    start_ts = timestamp_micros(lit(min(joined_at.values(), default=0)))
    return encode(
        filter_not_null(
            messages.filter(
                col("channel").isin(list(joined_at)) & (col("ts") >= start_ts)
            ),
            "author",
        )
    )
