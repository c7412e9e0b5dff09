"""Streaming filters that archive watched-channel messages, deduplicated messages, or dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubbub.operators.messages import (
    MESSAGE_COLUMNS,
    decode,
    filter_not_null,
    filter_watched_channels,
    validate,
)
from hubbub.scratch import staging
from hubbub.sources.archive import Archive, ArchiveLayout
from hubbub.sources.tables import MESSAGE_SCHEMA, RECORD_SCHEMA
from hubbub.streaming.runner import RunOptions, StreamGroup

WATCHED_MESSAGES = ArchiveLayout(
    "watched_messages", f"record_id bigint, {MESSAGE_SCHEMA}", "ts"
)
DISTINCT_MESSAGES = ArchiveLayout("distinct_messages", MESSAGE_SCHEMA, "ts")
DEAD_LETTERS = ArchiveLayout(
    "dead_letters", f"{RECORD_SCHEMA}, reason string", "arrived_at"
)


def archive_watched(
    records_df: DataFrame, watched_df: DataFrame, archive: Archive, options: RunOptions
) -> None:
    """Archive the decoded records of the channels listed in ``watched_df``."""
    messages_df = decode(records_df).select("record_id", *MESSAGE_COLUMNS)
    with StreamGroup(records_df.sparkSession, options) as streams:
        streams.to_archive(
            filter_watched_channels(messages_df, watched_df), archive, stateless=True
        )


def archive_distinct_messages(
    records_df: DataFrame, archive: Archive, options: RunOptions
) -> None:
    """Archive messages that have a timestamp, channel and author, deduplicated on their decoded fields.

    The archive acts as the deduplication state: each batch is anti-joined against it, reading only the relevant times.
    Duplicates of any age are therefore detected, late messages are never dropped, and batch retries are idempotent.
    """

    def append_new_messages(batch_df: DataFrame, _: int) -> None:
        with staging(batch_df.sparkSession, "first-copies") as stage:
            distinct_df = stage(batch_df.distinct())
            archived_df = archive.around(distinct_df)
            join_conditions = [
                distinct_df[name].eqNullSafe(archived_df[name])
                for name in MESSAGE_COLUMNS
            ]
            archive.append(distinct_df.join(archived_df, join_conditions, "left_anti"))

    messages_df = filter_not_null(
        decode(records_df).select(*MESSAGE_COLUMNS), "ts", "channel", "author"
    )
    with StreamGroup(records_df.sparkSession, options) as streams:
        streams.start(
            archive.layout.name,
            messages_df.writeStream.foreachBatch(append_new_messages),
        )


def archive_dead_letters(
    records_df: DataFrame, archive: Archive, options: RunOptions
) -> None:
    """Archive raw records that are missing a timestamp, channel or author, along with the rejection reason."""
    rejected_df = filter_not_null(validate(records_df), "reason").select(
        "record_id", "arrived_at", "payload", "reason"
    )
    with StreamGroup(records_df.sparkSession, options) as streams:
        streams.to_archive(rejected_df, archive, stateless=True)
