"""Pipeline health checks: data quality, late data, ingestion gaps, state growth, and layer reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    length,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from hubbub.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    TEN_MINUTES,
    floor_div,
    to_micros,
    shift_timestamp,
    window_index,
    window_start_from_index,
    utc_day,
)
from hubbub.operators.counts import MINUTE_LATENESS, WINDOW_LATENESS
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.operators.messages import (
    MESSAGE_COLUMNS,
    filter_not_null,
    preprocess,
    words,
)
from hubbub.operators.polls import with_channel
from hubbub.operators.timeline import with_cumulative_measures
from hubbub.scratch import checkpoint

# Maximum message length allowed by the chat client.
MAX_MESSAGE_LENGTH = 500


def find_layer_mismatches(wordcount: DataFrame, minute_counts: DataFrame) -> DataFrame:
    """Find minutes where a channel's word count differs between the serving table and the archive."""
    store_count = col("store_count")
    archive_count = col("archive_count")
    combined = union_by_name(
        [
            wordcount.withColumnRenamed("wordcount", "store_count"),
            filter_not_null(minute_counts, "channel", "wordcount").withColumnRenamed(
                "wordcount", "archive_count"
            ),
        ]
    )
    per_minute = combined.groupBy("channel", "ts").agg(
        F.max(store_count).cast("bigint").alias("store_count"),
        F.max(archive_count).alias("archive_count"),
    )
    status = (
        when(archive_count.isNull(), "store_only")
        .when(store_count.isNull(), "archive_only")
        .when(store_count > archive_count, "store_higher")
        .otherwise("archive_higher")
    )
    return per_minute.filter(~store_count.eqNullSafe(archive_count)).withColumn(
        "status", status
    )


def compute_quality_metrics(
    messages: DataFrame, max_length: int = MAX_MESSAGE_LENGTH
) -> DataFrame:
    """Count missing values and blank, overlong and duplicate messages per UTC day."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    distinct_messages = messages.groupBy(*MESSAGE_COLUMNS).agg(
        count("*").alias("copies")
    )
    return distinct_messages.groupBy(utc_day("ts").alias("day")).agg(
        F.sum("copies").alias("n_rows"),
        count_where(coalesce("channel", lit("")) == "").alias("no_channel"),
        count_where(coalesce("author", lit("")) == "").alias("no_author"),
        count_where(col("content").isNull()).alias("null_content"),
        count_where(~col("content").rlike(r"\S")).alias("blank_content"),
        count_where(length("content") > max_length).alias("overlong"),
        F.sum(col("copies") - 1).alias("repeats"),
    )


def count_late_messages(
    decoded: DataFrame,
    minute_lateness: timedelta = MINUTE_LATENESS,
    window_lateness: timedelta = WINDOW_LATENESS,
) -> DataFrame:
    """Count the messages per channel that the one-minute and five-minute windows would drop as late."""
    return (
        _count_by_lateness(decoded, ["channel"])
        .groupBy("channel")
        .agg(
            F.sum("n").alias("n_messages"),
            _sum_dropped("overdue_1m", lit(to_micros(minute_lateness))).alias(
                "late_1m"
            ),
            _sum_dropped("overdue_5m", lit(to_micros(window_lateness))).alias(
                "late_5m"
            ),
        )
    )


def count_drops_by_watermark(
    decoded: DataFrame,
    delay_minutes: Sequence[int] = (0, 1, 2, 5, 10, 30, 60, 360, 1440),
) -> DataFrame:
    """Count the total messages each window size would drop for each watermark delay in ``delay_minutes``."""
    delay_micros = col("wait_minutes").cast("bigint") * to_micros(MINUTE)
    return (
        _count_by_lateness(decoded, [])
        .withColumn("wait_minutes", explode(lit(list(delay_minutes))))
        .groupBy("wait_minutes")
        .agg(
            F.sum("n").alias("n_messages"),
            _sum_dropped("overdue_1m", delay_micros).alias("late_1m"),
            _sum_dropped("overdue_5m", delay_micros).alias("late_5m"),
        )
    )


def _count_by_lateness(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return message counts ``n`` with how many microseconds the watermark was past their window's end on arrival.

    Assumes each stream triggers once per window width of arrival time. The watermark, before any delay is
    applied, is the maximum event time across all earlier micro-batches.
    """
    minute_counts = checkpoint(
        filter_not_null(decoded, "ts")
        .groupBy(
            *keys,
            window_index("arrived_at", MINUTE).alias("arrival"),
            window_index("ts", MINUTE).alias("sent"),
        )
        .agg(count("*").alias("n"), F.max(unix_micros("ts")).alias("newest"))
    )
    max_event_times = minute_counts.groupBy("arrival").agg(
        F.max("newest").alias("newest")
    )
    # A five-minute micro-batch uses the watermark of its first minute.
    five_minute_batch = Window.partitionBy(
        floor_div(col("arrival"), FIVE_MINUTES // MINUTE)
    ).orderBy("arrival")
    watermarks = with_cumulative_measures(
        max_event_times, "arrival", "max", {"mark_1m": "newest"}
    ).select(
        "arrival", "mark_1m", first("mark_1m").over(five_minute_batch).alias("mark_5m")
    )

    def compute_lateness(watermark_col: str, width: timedelta) -> Column:
        return col(watermark_col) - (
            floor_div(col("sent"), width // MINUTE) + 1
        ) * to_micros(width)

    return skew_join(minute_counts, watermarks, ["arrival"]).withColumns(
        {
            "overdue_1m": compute_lateness("mark_1m", MINUTE),
            "overdue_5m": compute_lateness("mark_5m", FIVE_MINUTES),
        }
    )


def _sum_dropped(lateness_col: str, delay_micros: Column) -> Column:
    return F.sum(when(col(lateness_col) >= delay_micros, col("n")).otherwise(0))


def find_chat_gaps(
    messages: DataFrame,
    polls: DataFrame,
    gap_threshold: timedelta = TEN_MINUTES,
    min_viewers: int = 50,
    min_polls: int = 2,
) -> DataFrame:
    """Find chat gaps longer than ``gap_threshold`` in which at least ``min_polls`` polls reached ``min_viewers``.

    Such a gap cannot fit inside one window of that width, so each channel is aggregated to one row per window:
    its first and last message times, and poll counts relative to those times.
    """
    message_bounds = (
        filter_not_null(messages, "ts", "channel")
        .groupBy("channel", window_index("ts", gap_threshold).alias("slot"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    eligible_polls = (
        with_channel(polls.filter(col("viewer_count") >= min_viewers))
        .select("channel", "polled_at")
        .distinct()
    )
    window_stats = (
        message_bounds.join(
            eligible_polls.withColumn("slot", window_index("polled_at", gap_threshold)),
            ["channel", "slot"],
            "full",
        )
        .groupBy("channel", "slot", "first_ts", "last_ts")
        .agg(
            count("polled_at").alias("polls"),
            count_if(col("polled_at") >= col("first_ts")).alias("from_first"),
            count_if(col("polled_at") > col("last_ts")).alias("after_last"),
        )
    )
    by_time = Window.partitionBy("channel").orderBy("slot")
    active_windows = filter_not_null(
        window_stats.withColumn("polls_so_far", F.sum("polls").over(by_time)),
        "first_ts",
    )
    polls_before_gap = lag(col("polls_so_far") - col("after_last")).over(by_time)
    gaps = active_windows.select(
        "channel",
        lag("last_ts").over(by_time).alias("gap_start"),
        col("first_ts").alias("gap_end"),
        (col("polls_so_far") - col("from_first") - polls_before_gap).alias(
            "live_polls"
        ),
    )
    return gaps.filter(
        (col("gap_end") > shift_timestamp("gap_start", gap_threshold))
        & (col("live_polls") >= min_polls)
    )


def compute_counter_growth(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count new and cumulative word and author state keys in the running counts for each hour with messages."""
    valid_messages = filter_not_null(messages, "ts", "channel")

    def get_first_occurrences(df: DataFrame, item_col: str, flag_col: str) -> DataFrame:
        return (
            df.groupBy("channel", item_col)
            .agg(F.min("ts").alias("ts"))
            .select("ts", lit(1).alias(flag_col))
        )

    events = union_by_name(
        [
            valid_messages.select("ts"),
            get_first_occurrences(
                words(preprocess(valid_messages), stop_words), "word", "new_words"
            ),
            get_first_occurrences(
                filter_not_null(valid_messages, "author"), "author", "new_authors"
            ),
        ]
    )
    hourly_counts = events.groupBy(window_index("ts", HOUR).alias("hour")).agg(
        count("new_words").alias("new_words"), count("new_authors").alias("new_authors")
    )
    return with_cumulative_measures(
        hourly_counts,
        "hour",
        "sum",
        {"old_words": "new_words", "old_authors": "new_authors"},
    ).select(
        window_start_from_index(col("hour"), HOUR).alias("hour_start"),
        "new_words",
        "new_authors",
        (col("new_words") + zeroifnull("old_words")).alias("all_words"),
        (col("new_authors") + zeroifnull("old_authors")).alias("all_authors"),
    )
