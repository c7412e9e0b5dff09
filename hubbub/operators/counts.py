"""Core chat metrics: words per minute, word frequencies and messages per author.

Each supports batch and streaming DataFrames. ``lateness`` is the watermark delay: how long a window stays open
after its end, relative to the latest event time seen. It is ignored in batch mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_millis,
    window,
    zeroifnull,
)

from hubbub.functions.clock import (
    FIVE_MINUTES,
    MINUTE,
    to_interval,
    shift_timestamp,
    window_start,
)
from hubbub.operators.joins import union_by_name
from hubbub.operators.messages import filter_not_null

MINUTE_LATENESS = timedelta(minutes=1)
WINDOW_LATENESS = timedelta(minutes=2)


def with_watermark(df: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop rows with a null ``ts`` and add a watermarked ``event_time`` column.

    The initial watermark is the epoch, so rows from an unset clock would be considered late in the
    first micro-batch. To avoid this, ``event_time`` is ``ts`` clamped to at least 1 ms after the epoch.
    """
    event_time = greatest("ts", timestamp_millis(lit(1)))
    return (
        filter_not_null(df, "ts")
        .withColumn("event_time", event_time)
        .withWatermark("event_time", to_interval(lateness))
    )


def aggregate_by_window(
    df: DataFrame, keys: Sequence[str], width: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate `with_watermark` output by ``keys`` and tumbling window, adding ``window_start`` and ``window_end``."""
    event_time_window = (
        [window("event_time", to_interval(width))] if df.isStreaming else []
    )
    totals = df.groupBy(
        *keys, window_start("ts", width).alias("window_start"), *event_time_window
    ).agg(*measures)
    return totals.drop("window").withColumn(
        "window_end", shift_timestamp("window_start", width)
    )


def words_per_minute(
    preprocessed: DataFrame, lateness: timedelta = MINUTE_LATENESS
) -> DataFrame:
    """Sum word counts per channel and minute; ``ts`` is the start of the minute."""
    total = F.sum(coalesce("word_count", lit(0))).alias("wordcount")
    minute_totals = aggregate_by_window(
        with_watermark(preprocessed, lateness), ["channel"], MINUTE, total
    )
    return minute_totals.select("channel", col("window_start").alias("ts"), "wordcount")


def word_counts(words: DataFrame) -> DataFrame:
    """Count occurrences per channel and word over all time."""
    return words.groupBy("channel", "word").agg(count("*").alias("freq"))


def word_windows(
    words: DataFrame,
    width: timedelta = FIVE_MINUTES,
    lateness: timedelta = WINDOW_LATENESS,
) -> DataFrame:
    """Count occurrences per channel, word and window."""
    windows = aggregate_by_window(
        with_watermark(words, lateness),
        ["channel", "word"],
        width,
        count("*").alias("freq"),
    )
    return windows.select("channel", "word", "freq", "window_start", "window_end")


def user_counts(messages: DataFrame) -> DataFrame:
    """Count messages per channel and author over all time."""
    return messages.groupBy("channel", "author").agg(count("*").alias("msgcount"))


def user_windows(
    messages: DataFrame,
    width: timedelta = FIVE_MINUTES,
    lateness: timedelta = WINDOW_LATENESS,
) -> DataFrame:
    """Count messages per channel, author and window."""
    windows = aggregate_by_window(
        with_watermark(messages, lateness),
        ["channel", "author"],
        width,
        count("*").alias("msgcount"),
    )
    return windows.select("channel", "author", "msgcount", "window_start", "window_end")


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and total per table name (``target``) and channel from (channel, amount) tables."""
    amounts = [
        df.toDF("channel", "amount").withColumn("target", lit(name))
        for name, df in tables.items()
    ]
    grouped = union_by_name(amounts).groupBy("target", "channel")
    return grouped.agg(
        count("*").alias("n_rows"), F.sum(zeroifnull("amount")).alias("total")
    )
