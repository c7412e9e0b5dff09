"""Chat volume reports: word and message totals (the batch layer serves peaks instead) and spike detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from hubbub.functions.clock import (
    DAY,
    MINUTE,
    TEN_MINUTES,
    window_index,
    window_start_from_index,
    window_start,
)
from hubbub.operators.counts import user_counts, word_counts
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import filter_not_null, preprocess, words
from hubbub.operators.ranking import most_frequent, top_k
from hubbub.operators.timeline import with_rolling_measures


def sum_words_by_window(
    minute_counts: DataFrame, width: timedelta = TEN_MINUTES
) -> DataFrame:
    """Sum word counts per channel and window. Archived minutes are deduplicated by keeping the highest count."""
    valid_counts = filter_not_null(minute_counts, "channel").filter(
        col("wordcount") >= 0
    )
    deduplicated = valid_counts.groupBy("channel", "ts").agg(
        F.max("wordcount").alias("wordcount")
    )
    return deduplicated.groupBy("channel", window_start("ts", width).alias("ts")).agg(
        F.sum("wordcount").alias("wordcount"), count("*").alias("n_minutes")
    )


def top_users(messages: DataFrame, k: int = 3) -> DataFrame:
    """Return each channel's top ``k`` authors by total message count."""
    return most_frequent(
        user_counts(filter_not_null(messages, "channel", "author")),
        "author",
        "msgcount",
        k,
    )


def top_words(occurrences: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's top ``k`` words by total frequency."""
    return most_frequent(
        word_counts(filter_not_null(occurrences, "channel")), "word", "freq", k
    )


def merge_layer_counts(
    archived_windows: DataFrame, events: DataFrame, item_col: str, measure_col: str
) -> DataFrame:
    """Sum archived window counts and events newer than the archive, per channel and ``item_col`` (author or word).

    Archived windows are deduplicated. If the archive is empty, every event with a timestamp counts as recent.
    """
    archived = (
        filter_not_null(archived_windows, "channel", item_col)
        .groupBy("channel", item_col, "window_start")
        .agg(F.max(measure_col).alias("archived"))
        .select("channel", item_col, "archived", lit(0).alias("recent"))
    )
    archive_end = archived_windows.select(F.max("window_end")).scalar()
    recent = (
        filter_not_null(events, "channel", item_col)
        .filter(col("ts") >= coalesce(archive_end, col("ts")))
        .select("channel", item_col, lit(0).alias("archived"), lit(1).alias("recent"))
    )
    return (
        archived.unionByName(recent)
        .groupBy("channel", item_col)
        .agg(F.sum("archived").alias("archived"), F.sum("recent").alias("recent"))
        .withColumn(measure_col, col("archived") + col("recent"))
    )


def detect_spikes(
    messages: DataFrame,
    lookback_minutes: int = 10,
    factor: int = 3,
    min_messages: int = 5,
) -> DataFrame:
    """Find minutes with at least ``min_messages`` messages and at least ``factor`` times the channel's trailing mean."""
    minute_counts = (
        filter_not_null(messages, "ts", "channel")
        .groupBy("channel", window_index("ts", MINUTE).alias("minute"))
        .agg(count("*").alias("msgcount"))
    )
    rolling_counts = with_rolling_measures(
        minute_counts,
        ["channel"],
        "minute",
        reach=lookback_minutes,
        block=DAY // MINUTE,
        measures=lambda window: {
            "before": F.sum("msgcount").over(window.rangeBetween(-lookback_minutes, -1))
        },
    )
    is_spike = (col("msgcount") >= min_messages) & (
        col("msgcount") * lookback_minutes >= col("before") * factor
    )
    return rolling_counts.filter(is_spike).select(
        "channel",
        window_start_from_index(col("minute"), MINUTE).alias("ts"),
        "msgcount",
        (col("before") / lookback_minutes).alias("baseline"),
    )


def get_top_spike_words(
    messages: DataFrame, stop_words: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` words by distinct author count for each spike found by `detect_spikes`."""
    by_minute = filter_not_null(messages, "author").withColumn(
        "ts", window_start("ts", MINUTE)
    )
    spike_words = words(
        preprocess(
            skew_join(
                by_minute, detect_spikes(messages), ["channel", "ts"], "left_semi"
            )
        ),
        stop_words,
    )
    author_counts = spike_words.groupBy("channel", "ts", "word").agg(
        count_distinct("author").alias("n_authors")
    )
    ranked = top_k(author_counts, ["channel", "ts"], [desc("n_authors"), "word"], k)
    return ranked.select("channel", "ts", "place", "word", "n_authors")
