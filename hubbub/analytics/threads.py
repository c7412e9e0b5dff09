"""Reconstruct conversation threads within a channel by tracing replies back to their root message."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from hubbub.functions.clock import TEN_MINUTES, to_micros
from hubbub.operators.graphs import find_roots
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.operators.messages import MESSAGE_COLUMNS, filter_not_null
from hubbub.operators.timeline import with_rolling_measures
from hubbub.scratch import written

_REPLY_PATTERN = r"\A\s*+@([A-Za-z0-9_]+)"
_WAITS_PER_BLOCK = 12


def build_threads(
    messages: DataFrame, max_reply_delay: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return the root message of each thread with replies, plus ``msgcount``, ``n_people``, ``depth`` and ``last_ts``.

    A message starting with '@name' replies to that user's latest earlier message in the channel, if it is at most
    ``max_reply_delay`` old and by a different author. Messages with null fields are skipped, and duplicates count once.
    """
    addressee = nullif(lower(regexp_extract("content", _REPLY_PATTERN, 1)), lit(""))
    nodes = written(
        filter_not_null(messages.select(*MESSAGE_COLUMNS), *MESSAGE_COLUMNS)
        .distinct()
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "person": lower("author"),
                "addressee": addressee,
            }
        )
    )
    replies = find_roots(_link_replies(nodes, max_reply_delay)).join(
        nodes.select("node", "person", "ts"), "node"
    )
    roots = nodes.withColumnRenamed("node", "root").join(replies, "root", "left_semi")
    root_message = struct("channel", "ts", "author", "content").alias("first")
    by_participant = union_by_name(
        [replies, roots.select("root", "person", "ts", root_message)]
    ).groupBy("root", "person")
    max_aggs = [F.max(name).alias(name) for name in ("first", "depth", "ts")]
    return (
        by_participant.agg(count("*").alias("msgcount"), *max_aggs)
        .groupBy("root")
        .agg(
            F.sum("msgcount").alias("msgcount"), count("*").alias("n_people"), *max_aggs
        )
        .select("first.*", "msgcount", "n_people", "depth", col("ts").alias("last_ts"))
    )


def _link_replies(nodes: DataFrame, max_reply_delay: timedelta) -> DataFrame:
    """Return each reply's ``node`` and ``parent``. Timestamp ties go to the first parent in (author, content) order."""
    lookback_micros = to_micros(max_reply_delay)
    join_keys = ["channel", "person", "at"]
    timestamped = nodes.withColumn("at", unix_micros("ts"))
    replies = timestamped.filter(col("addressee") != col("person")).withColumn(
        "person", col("addressee")
    )
    candidate_parents = timestamped.groupBy(*join_keys).agg(
        min_by("node", struct("author", "content")).alias("spoke")
    )

    def get_previous_message(window: WindowSpec) -> dict[str, Column]:
        message = when(col("spoke").isNotNull(), struct("at", "spoke"))
        return {
            "before": F.max(message).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
        }

    events = union_by_name([candidate_parents, replies.select(*join_keys).distinct()])
    lagged = with_rolling_measures(
        events,
        ["channel", "person"],
        "at",
        lookback_micros,
        lookback_micros * _WAITS_PER_BLOCK,
        get_previous_message,
    )
    matches = lagged.filter(
        col("spoke").isNull() & (col("at") - col("before.at") <= lookback_micros)
    )
    return skew_join(replies, matches, join_keys).select(
        "node", col("before.spoke").alias("parent")
    )
