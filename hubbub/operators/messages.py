"""Parse topic records into messages and tokenise them. All transformations support batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    struct,
    trim,
    when,
)

from hubbub.functions import text, wire
from hubbub.functions.clock import parse_utc
from hubbub.operators.joins import skew_join

MESSAGE_COLUMNS = ("ts", "channel", "author", "content")
_MAX_FILTERED_WORDS = 5_000


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(reduce(and_, [col(column).isNotNull() for column in columns]))


def encode(messages: DataFrame) -> DataFrame:
    """Serialise each message to a JSON ``payload``."""
    return messages.select(wire.to_payload().alias("payload"))


def decode(records: DataFrame) -> DataFrame:
    """Parse ``payload``, adding the message columns and ``is_object``. Unparseable values become null without raising."""
    message = col("_message")
    fields = struct(
        parse_utc(message["timestamp"]).alias("ts"),
        *[
            wire.field_text(message[name]).alias(name)
            for name in ("channel", "author", "content")
        ],
        message.isNotNull().alias("is_object"),
    )
    # Exploding a single-element array stops the optimizer from inlining the expression into later projections and filters.
    return (
        records.withColumn(
            "_parsed", explode(array(wire.parse_with_envelope(col("payload"))))
        )
        .withColumn("_message", wire.unwrap_envelope(col("_parsed")))
        .select(*records.columns, inline(array(fields)))
    )


def validate(records: DataFrame) -> DataFrame:
    """Decode records and add ``reason``: the first failed payload or key field check, or null if valid."""
    reason = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "no_payload")
        .when(~col("is_object"), "malformed")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("channel").isNull(), "no_channel")
        .when(col("author").isNull(), "no_author")
    )
    return decode(records).withColumn("reason", reason).drop("is_object")


def preprocess(messages: DataFrame) -> DataFrame:
    """Select the message columns, normalise whitespace in ``content`` and add ``word_count``."""
    cleaned_df = messages.select(*MESSAGE_COLUMNS).withColumn(
        "content", text.normalize_whitespace("content")
    )
    return cleaned_df.withColumn("word_count", text.word_count("content"))


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, columns: Sequence[str] = ("word",)
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or, when lowercased, matches a ``word`` in ``stop_words``.

    Lists of up to `_MAX_FILTERED_WORDS` use an ``isin`` filter, so word counts can be partially aggregated
    before the first shuffle. Longer lists fall back to an anti join.
    """
    stop_words = filter_not_null(stop_words, "word").select("word")
    stop_word_list = [word for (word,) in stop_words.take(_MAX_FILTERED_WORDS + 1)]
    df = filter_not_null(df, *columns)
    for column in columns:
        if len(stop_word_list) <= _MAX_FILTERED_WORDS:
            df = df.filter(~lower(column).isin(stop_word_list))
        else:
            lowercased_df = df.withColumn("_lower", lower(column))
            df = skew_join(
                lowercased_df, stop_words.toDF("_lower"), ["_lower"], "left_anti"
            ).drop("_lower")
    return df


def words(preprocessed: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Explode messages into one row per ``word`` occurrence with ts, channel and author, excluding stop words."""
    occurrences = preprocessed.select(
        "ts",
        "channel",
        "author",
        explode(text.split_on_spaces("content")).alias("word"),
    )
    occurrences = occurrences.filter(col("word") != "")
    return (
        occurrences
        if stop_words is None
        else remove_stop_words(occurrences, stop_words)
    )


def filter_watched_channels(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep messages whose channel matches a trimmed, lowercased ``user_name`` in ``watchlist``."""
    channels = watchlist.select(lower(trim("user_name")).alias("channel")).distinct()
    return skew_join(messages, channels, ["channel"], "left_semi")
