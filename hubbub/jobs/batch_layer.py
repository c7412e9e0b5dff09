"""The batch layer: aggregate the three window archives and write the results to the serving store.

All three results are peaks, not totals: the busiest minute in each ten-minute window, and the highest five-minute
count for each author and word. Peaks are unaffected by duplicate archived windows. For totals see `analytics.volume`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubbub.functions.clock import TEN_MINUTES, window_start
from hubbub.operators.messages import filter_not_null
from hubbub.operators.ranking import most_frequent
from hubbub.session import run_concurrently
from hubbub.sources.archive import Archive
from hubbub.sources.store import (
    MSGPERUSER_BATCH,
    WORDCOUNT_BATCH,
    WORDFREQ_BATCH,
    ServingStore,
)
from hubbub.streaming.runner import RunOptions
from hubbub.streaming.speed_layer import WINDOW_ARCHIVES, SpeedLayer

TOP_USERS = 3
TOP_WORDS = 5


def get_peak_minutes(
    minute_counts: DataFrame, width: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return the maximum per-minute word count for each channel and window; ``ts`` is the window start."""
    return compute_peaks(
        minute_counts.withColumn("ts", window_start("ts", width)), "ts", "wordcount"
    )


def get_peak_users(user_windows: DataFrame, count: int = TOP_USERS) -> DataFrame:
    """Return each channel's top authors, ranked by their maximum message count in a single window."""
    return most_frequent(
        compute_peaks(user_windows, "author", "msgcount"), "author", "msgcount", count
    )


def get_peak_words(word_windows: DataFrame, count: int = TOP_WORDS) -> DataFrame:
    """Return each channel's top words, ranked by their maximum frequency in a single window."""
    return most_frequent(
        compute_peaks(word_windows, "word", "freq"), "word", "freq", count
    )


def compute_peaks(windows: DataFrame, dimension: str, measure: str) -> DataFrame:
    """Return the maximum ``measure`` per channel and ``dimension``, skipping rows where any of the three is null."""
    return (
        filter_not_null(windows, "channel", dimension, measure)
        .groupBy("channel", dimension)
        .agg(F.max(measure).alias(measure))
    )


def run_batch_layer(
    archives: Mapping[str, Archive],
    store: ServingStore,
    top_users: int = TOP_USERS,
    top_words: int = TOP_WORDS,
) -> None:
    """Append the three rollups to the batch serving tables. Reruns are idempotent."""
    store.create()
    rollups = {
        WORDCOUNT_BATCH: get_peak_minutes(archives["minute_counts"].read()),
        MSGPERUSER_BATCH: get_peak_users(archives["user_windows"].read(), top_users),
        WORDFREQ_BATCH: get_peak_words(archives["word_windows"].read(), top_words),
    }
    run_concurrently(
        store.spark, lambda table: store.append(table, rollups[table]), rollups
    )


def run_both_layers(
    spark: SparkSession, speed_layer: SpeedLayer, options: RunOptions
) -> None:
    """Archive the topic's windows that have closed since the last run, then run the batch layer."""
    if options.live:
        raise ValueError(
            "The batch layer starts when the stream has caught up, which a live run never does."
        )
    speed_layer.run(spark, options, WINDOW_ARCHIVES)
    run_batch_layer(speed_layer.archives, speed_layer.store)
