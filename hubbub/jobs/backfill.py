"""Rebuild the window archives from stored messages, including late messages that the stream dropped."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubbub.functions.clock import (
    FIVE_MINUTES,
    MINUTE,
    is_on_days,
    window_index,
    utc_day,
    window_start,
)
from hubbub.operators import counts
from hubbub.operators.messages import filter_not_null, preprocess, words
from hubbub.session import configured, run_concurrently
from hubbub.sources.archive import Archive
from hubbub.sources.versioned import partition_by_day

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_SAMPLES_PER_PARTITION_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# Counts can be about twice the size of the input text, and a task holds three copies: partial, final and sorted.
_EXPANSION_FACTOR = 6
# Typical word size, including the trailing space.
_BYTES_PER_WORD = 6


def backfill(
    messages: DataFrame,
    stop_words: DataFrame,
    archives: Mapping[str, Archive],
    days: Collection[date] | None = None,
) -> None:
    """Overwrite the given UTC days (default: all days with messages) in the three window archives.

    No window spans midnight, so each day depends only on its own messages. Only backfill days that the stream has
    finished processing: any window it closes later is appended alongside the rebuilt one.

    Per-word and per-author counts are about as large as the messages or larger, and would be shuffled twice: to
    aggregate and to partition by day. The messages are therefore shuffled instead, once per aggregation. Only skewed
    windows that are too large for one task are aggregated before their shuffle.
    """
    if days is None:
        days = [
            date.fromisoformat(day)
            for day in partition_by_day("ts").values_in(filter_not_null(messages, "ts"))
        ]
    else:
        messages = messages.filter(is_on_days("ts", days))
    archives["minute_counts"].replace_days(
        counts.words_per_minute(preprocess(messages)), days
    )

    spark = messages.sparkSession
    partition_conf = _build_partition_conf(spark)
    skewed_windows = _find_skewed_windows(
        archives["minute_counts"].read(days),
        int(partition_conf[_ADVISORY_PARTITION_SIZE_CONF]),
    )
    is_skewed = window_index("ts", FIVE_MINUTES).isin(skewed_windows)
    non_skewed_messages = messages.filter(~is_skewed)

    def count_words_per_window(df: DataFrame) -> DataFrame:
        return counts.word_windows(words(preprocess(df), stop_words))

    aggregations = {
        "word_windows": (
            count_words_per_window,
            _repartition_by_window(
                filter_not_null(non_skewed_messages, "content"), "channel"
            ),
        ),
        "user_windows": (
            counts.user_windows,
            _repartition_by_window(non_skewed_messages, "channel", "author"),
        ),
    }

    def rebuild_archive(name: str) -> None:
        aggregate, repartitioned = aggregations[name]
        window_counts = aggregate(repartitioned)
        if skewed_windows:
            skewed_counts = aggregate(messages.filter(is_skewed)).withColumn(
                "day", utc_day("window_start")
            )
            window_counts = window_counts.union(
                skewed_counts.hint("rebalance", "day").drop("day")
            )
        archives[name].replace_days(window_counts, days, gathered=True)

    with configured(spark, partition_conf):
        run_concurrently(spark, rebuild_archive, aggregations)


def _repartition_by_window(messages: DataFrame, *keys: str) -> DataFrame:
    """Truncate ``ts`` to five-minute windows and range-partition by window. Large windows are split by ``keys``."""
    window = window_start("ts", FIVE_MINUTES)
    return messages.withColumn("ts", window).repartitionByRange(window, *keys)


def _find_skewed_windows(minute_counts: DataFrame, task_bytes: int) -> list[int]:
    """Return the indices of five-minute windows where a channel would exceed ``task_bytes`` at its peak per-minute rate."""
    max_words_per_minute = task_bytes // _BYTES_PER_WORD // (FIVE_MINUTES // MINUTE)
    skewed_windows = (
        minute_counts.filter(col("wordcount") > max_words_per_minute)
        .select(window_index("ts", FIVE_MINUTES))
        .distinct()
    )
    return [index for (index,) in skewed_windows.collect()]


def _build_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Build settings that split each shuffle partition `_EXPANSION_FACTOR` ways, since text expands during aggregation."""
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    per_partition_conf = {
        key: parse_bytes(spark.conf.get(key))
        for key in (_ADVISORY_PARTITION_SIZE_CONF, _MIN_PARTITION_SIZE_CONF)
    }
    per_partition_conf[_SAMPLES_PER_PARTITION_CONF] = int(
        spark.conf.get(_SAMPLES_PER_PARTITION_CONF)
    )
    return {_INITIAL_PARTITIONS_CONF: str(num_partitions * _EXPANSION_FACTOR)} | {
        key: str(max(value // _EXPANSION_FACTOR, 1))
        for key, value in per_partition_conf.items()
    }
