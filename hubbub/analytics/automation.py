"""Reports on automated chat activity: bot commands, links, and likely bot accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lower,
    when,
)

from hubbub.functions import text
from hubbub.functions.clock import utc_day
from hubbub.operators.messages import filter_not_null

COMMAND_PREFIX = "?"


def count_command_usage(
    preprocessed: DataFrame, prefix: str = COMMAND_PREFIX
) -> DataFrame:
    """Count calls and distinct authors per channel and bot command."""
    candidates = preprocessed.filter(col("content").startswith(prefix))
    calls = filter_not_null(
        candidates.withColumn("command", text.command("content", prefix)),
        "channel",
        "command",
    )
    return calls.groupBy("channel", "command").agg(
        count("*").alias("calls"), count_distinct("author").alias("n_authors")
    )


def count_links_by_host(messages: DataFrame) -> DataFrame:
    """Count links per UTC day and host. A few authors posting to many channels suggests a spam campaign."""
    links = filter_not_null(messages, "ts").withColumn(
        "host", explode(text.link_hosts("content"))
    )
    return links.groupBy(utc_day("ts").alias("day"), lower("host").alias("host")).agg(
        count("*").alias("links"),
        count_distinct("author").alias("n_authors"),
        count_distinct("channel").alias("n_channels"),
    )


def find_likely_bots(
    messages: DataFrame,
    min_messages: int = 20,
    min_channels: int = 5,
    min_share: float = 0.5,
) -> DataFrame:
    """Find authors active in many channels whose share of duplicate or link messages is at least ``min_share``.

    These accounts displace real users in activity rankings and create overlap between unrelated audiences.
    """
    grouped_counts = (
        filter_not_null(messages, "channel", "author", "content")
        .select("author", "channel", "content")
        .groupingSets(
            [["author", "channel"], ["author", "content"]],
            "author",
            "channel",
            "content",
        )
        .agg(count("*").alias("copies"))
    )
    message_count = F.sum(when(col("channel").isNotNull(), col("copies")))
    link_message_count = F.sum(
        when(array_size(text.link_hosts("content")) > 0, col("copies")).otherwise(0)
    )
    author_stats = grouped_counts.groupBy("author").agg(
        message_count.alias("msgcount"),
        count("channel").alias("n_channels"),
        ((message_count - count("content")) / message_count).alias("repeat_share"),
        (link_message_count / message_count).alias("link_share"),
    )
    is_widely_active = (col("msgcount") >= min_messages) & (
        col("n_channels") >= min_channels
    )
    return author_stats.filter(
        is_widely_active & (greatest("repeat_share", "link_share") >= min_share)
    )
