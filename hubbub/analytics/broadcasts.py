"""Reports combining chat with live broadcast polls: engagement, viewership, categories and languages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from hubbub.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    TEN_MINUTES,
    to_micros,
    shift_timestamp,
    window_index,
    window_start_from_index,
    utc_day,
)
from hubbub.operators.joins import interval_join
from hubbub.operators.messages import filter_not_null
from hubbub.operators.polls import per_viewer, with_channel
from hubbub.operators.timeline import with_rolling_measures, with_previous

POLL_INTERVAL = FIVE_MINUTES
UNKNOWN = "unknown"


def compute_engagement(
    messages: DataFrame,
    polls: DataFrame,
    width: timedelta = FIVE_MINUTES,
    lookback_windows: int = 3,
) -> DataFrame:
    """Compute messages per viewer for each channel and window that has messages.

    The viewer count comes from the latest poll in the last ``lookback_windows`` windows, including the current one.
    """
    chat_stats = (
        filter_not_null(messages, "ts", "channel")
        .groupBy("channel", window_index("ts", width).alias("slot"))
        .agg(count("*").alias("msgcount"), count_distinct("author").alias("chatters"))
    )
    poll_window = window_index("polled_at", width)
    viewer_counts = (
        with_channel(filter_not_null(polls, "viewer_count"))
        .withColumn(
            "slot", explode(sequence(poll_window, poll_window + lookback_windows - 1))
        )
        .groupBy("channel", "slot")
        .agg(
            F.max(struct("polled_at", "viewer_count"))["viewer_count"].alias("viewers")
        )
    )
    return chat_stats.join(viewer_counts, ["channel", "slot"], "left").select(
        "channel",
        window_start_from_index(col("slot"), width).alias("window_start"),
        "msgcount",
        "chatters",
        "viewers",
        per_viewer("msgcount", "viewers").alias("engagement"),
    )


def summarize_broadcasts(polls: DataFrame) -> DataFrame:
    """Return one row per broadcast with its channel, start and end times, and peak and mean viewer counts."""
    per_poll = (
        with_channel(polls)
        .groupBy("broadcast_id", "polled_at")
        .agg(
            F.min("channel").alias("channel"),
            F.min("started_at").alias("started_at"),
            F.max("viewer_count").alias("viewers"),
        )
    )
    return per_poll.groupBy("broadcast_id").agg(
        F.min("channel").alias("channel"),
        coalesce(F.min("started_at"), F.min("polled_at")).alias("began"),
        shift_timestamp(F.max("polled_at"), POLL_INTERVAL).alias("ended"),
        F.max("viewers").alias("peak_viewers"),
        avg("viewers").alias("mean_viewers"),
    )


def summarize_broadcasts_with_chat(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Extend `summarize_broadcasts` with the channel's message and chatter counts during each broadcast.

    A message is compared only with its channel's broadcasts on the same day, and counts once for each one it falls in.
    """
    broadcasts = summarize_broadcasts(polls)
    intervals = broadcasts.select("broadcast_id", "channel", "began", "ended")
    chat_stats = (
        interval_join(
            messages.select("channel", "ts", "author"),
            intervals,
            ["channel"],
            "began",
            "ended",
            DAY,
        )
        .groupBy("broadcast_id")
        .agg(count("*").alias("msgcount"), count_distinct("author").alias("chatters"))
    )
    return broadcasts.join(chat_stats, "broadcast_id", "left").fillna(
        0, ["msgcount", "chatters"]
    )


def compute_viewer_changes(
    polls: DataFrame, smoothing_window: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each broadcast's viewer count per poll, the change since its previous poll, and a rolling mean."""
    per_poll = (
        filter_not_null(polls, "viewer_count")
        .groupBy("broadcast_id", "polled_at")
        .agg(F.max("viewer_count").alias("viewers"))
    )
    viewer_deltas = with_previous(
        per_poll, ["broadcast_id"], ["polled_at", "viewers"], DAY
    ).select(
        "broadcast_id",
        "polled_at",
        "viewers",
        (col("viewers").cast("bigint") - col("previous.viewers")).alias("gained"),
        unix_micros("polled_at").alias("at"),
    )
    lookback_micros = to_micros(smoothing_window) - 1
    return with_rolling_measures(
        viewer_deltas,
        ["broadcast_id"],
        "at",
        lookback_micros,
        block=to_micros(DAY),
        measures=lambda window: {
            "mean_30m": avg("viewers").over(window.rangeBetween(-lookback_micros, 0))
        },
    ).drop("at")


def count_category_switches(polls: DataFrame) -> DataFrame:
    """Count switches between each pair of categories, with the mean viewer change at the next poll.

    Polls without a category or viewer count are ignored. If a broadcast has several rows in one poll, the one
    with the most viewers is used, with ties broken by the greatest ``game_id``.
    """
    per_poll = (
        filter_not_null(polls, "viewer_count")
        .filter(col("game_id") != "")
        .groupBy("broadcast_id", "polled_at")
        .agg(F.max(struct("viewer_count", "game_id")).alias("listing"))
        .select("broadcast_id", "polled_at", "listing.*")
    )
    viewer_delta = col("viewer_count").cast("bigint") - col("previous.viewer_count")
    return (
        with_previous(
            per_poll, ["broadcast_id"], ["polled_at", "game_id", "viewer_count"], DAY
        )
        .filter(col("previous.game_id") != col("game_id"))
        .groupBy(
            col("previous.game_id").alias("from_game"), col("game_id").alias("to_game")
        )
        .agg(count("*").alias("switches"), avg(viewer_delta).alias("mean_gained"))
    )


def compute_watch_time(polls: DataFrame) -> DataFrame:
    """Compute hours broadcast, hours watched and peak concurrent viewers per category and UTC day.

    Each poll represents one `POLL_INTERVAL`. A broadcast duplicated in a poll counts once, with its highest viewer count.
    """
    hours_per_poll = POLL_INTERVAL / HOUR
    return (
        polls.groupBy(_fill_unknown("game_id"), "polled_at", "broadcast_id")
        .agg(greatest(F.max("viewer_count"), lit(0)).alias("viewers"))
        .groupBy("game_id", "polled_at")
        .agg(count("*").alias("live"), F.sum("viewers").alias("viewers"))
        .groupBy("game_id", utc_day("polled_at").alias("day"))
        .agg(
            (F.sum("live") * hours_per_poll).alias("hours_live"),
            (F.sum("viewers") * hours_per_poll).alias("hours_watched"),
            F.max("viewers").alias("peak_viewers"),
        )
    )


def build_listing_intervals(polls: DataFrame, valid_for: timedelta) -> DataFrame:
    """Build non-overlapping validity intervals for each channel's category and language.

    A poll is valid for ``valid_for`` (inclusive) or until the channel's next poll, whichever comes first.
    """
    listing = struct(_fill_unknown("game_id"), _fill_unknown("lang"))
    per_poll = (
        with_channel(polls)
        .groupBy("channel", "polled_at")
        .agg(F.min(listing).alias("listing"))
    )
    # Order by the negated timestamp so that lag() returns the next poll.
    with_next_poll = with_rolling_measures(
        per_poll.withColumn("countdown", -unix_micros("polled_at")),
        ["channel"],
        "countdown",
        reach=to_micros(valid_for),
        block=to_micros(DAY),
        measures=lambda window: {"next_poll": lag("polled_at").over(window)},
    )
    expiry = shift_timestamp("polled_at", valid_for + timedelta(microseconds=1))
    return with_next_poll.select(
        "channel", "listing.*", "polled_at", least("next_poll", expiry).alias("until")
    )


def build_category_rollup(
    messages: DataFrame, polls: DataFrame, valid_for: timedelta = TEN_MINUTES
) -> DataFrame:
    """Count messages, chatters and channels by category and language as of the message time, with subtotals.

    Distinct counts are not additive, so each subtotal is computed from the underlying rows. Messages are
    pre-aggregated to one row per listing, channel and author, so the cube expands only those rows.
    """
    valid_messages = filter_not_null(messages, "ts", "channel").select(
        "channel", "ts", "author"
    )
    enriched = interval_join(
        valid_messages,
        build_listing_intervals(polls, valid_for),
        ["channel"],
        "polled_at",
        "until",
        valid_for,
        "left",
    )
    author_counts = (
        enriched.fillna(UNKNOWN, ["game_id", "lang"])
        .groupBy("game_id", "lang", "channel", "author")
        .count()
    )
    level = element_at(
        lit(["both", "game", "lang", "all"]), grouping_id().cast("int") + 1
    )
    return (
        author_counts.cube("game_id", "lang")
        .agg(
            level.alias("level"),
            F.sum("count").alias("msgcount"),
            count_distinct("author").alias("chatters"),
            count_distinct("channel").alias("n_channels"),
        )
        .fillna("*", ["game_id", "lang"])
        .select("level", "game_id", "lang", "msgcount", "chatters", "n_channels")
    )


def _fill_unknown(column: str) -> Column:
    return when(col(column) != "", col(column)).otherwise(UNKNOWN).alias(column)
