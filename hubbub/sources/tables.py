"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "ts timestamp, channel string, author string, content string"
RECORD_SCHEMA = "record_id bigint, arrived_at timestamp, payload binary"
POLL_SCHEMA = (
    "broadcast_id bigint, polled_at timestamp, user_name string, game_id string, lang string, "
    "viewer_count int, started_at timestamp, title string"
)
MINUTE_COUNT_SCHEMA = "channel string, ts timestamp, wordcount bigint"
WORD_WINDOW_SCHEMA = "channel string, word string, freq bigint, window_start timestamp, window_end timestamp"
USER_WINDOW_SCHEMA = "channel string, author string, msgcount bigint, window_start timestamp, window_end timestamp"

SCHEMAS = {
    "chat_messages": MESSAGE_SCHEMA,
    "chat_wire": RECORD_SCHEMA,
    "broadcast_polls": POLL_SCHEMA,
    "watched_channels": "user_name string",
    "stop_words": "word string",
    "minute_archive": MINUTE_COUNT_SCHEMA,
    "word_archive": WORD_WINDOW_SCHEMA,
    "user_archive": USER_WINDOW_SCHEMA,
    "wordcount_store": "channel string, ts timestamp, wordcount bigint",
    "wordfreq_store": "channel string, word string, freq bigint",
    "msgperuser_store": "channel string, author string, msgcount bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Return the table's path as a glob, since streaming file sources reject a plain path to a single file."""
    return table_path(data_dir, f"{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_pattern(data_dir, name))
