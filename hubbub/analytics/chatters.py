"""Chatter analytics: activity profiles, retention, message concentration, and channel transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from hubbub.functions.clock import MINUTE, shift_timestamp, utc_day
from hubbub.operators.counts import user_counts
from hubbub.operators.messages import filter_not_null
from hubbub.operators.timeline import with_previous


def build_author_profiles(messages: DataFrame) -> DataFrame:
    """Return one row per author with activity counts, first and last message times, and most used channel."""
    valid_messages = filter_not_null(messages, "channel", "author").withColumn(
        "day", utc_day("ts")
    )
    # Aggregate by (author, channel) and (author, day) in one pass. The per-day rows have a null channel.
    partial_aggs = valid_messages.groupingSets(
        [["author", "channel"], ["author", "day"]], "author", "channel", "day"
    ).agg(
        count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    is_channel_row = col("channel").isNotNull()
    author_stats = partial_aggs.groupBy("author").agg(
        F.sum(when(is_channel_row, col("n"))).alias("msgcount"),
        count("channel").alias("n_channels"),
        count("day").alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min(
            when(is_channel_row, struct((-col("n")).alias("negated"), "channel"))
        ).alias("home"),
    )
    home_columns = {
        "home_channel": col("home.channel"),
        "home_share": -col("home.negated") / col("msgcount"),
    }
    return author_stats.withColumns(home_columns).drop("home")


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute daily retention per channel, with cohorts defined by the day of each author's first message there."""
    cohort_activity = (
        filter_not_null(messages, "ts", "channel", "author")
        .select("channel", "author", utc_day("ts").alias("day"))
        .distinct()
        .withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("channel", "author"))
        )
        .groupBy(
            "channel", "cohort_day", datediff("day", "cohort_day").alias("days_later")
        )
        .agg(count("*").alias("active"))
    )
    # Every member is active on the cohort's first day, so the maximum active count is the cohort size.
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("channel", "cohort_day"))
    )
    retention = (col("active") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "channel", "cohort_day", "days_later", "cohort_size", "active", retention
    )


def compute_daily_turnover(messages: DataFrame) -> DataFrame:
    """Break down each UTC day's active chatters across all channels.

    Active chatters are ``newcomers``, ``retained`` from the previous day, or ``returned`` after a longer gap.
    ``lapsed`` counts the previous day's chatters who are now inactive. Days with no active chatters are omitted.
    """
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("author").orderBy("day"))
    )
    active_days = (
        filter_not_null(messages, "ts", "author")
        .select("author", utc_day("ts").alias("day"))
        .distinct()
    )
    gap_counts = (
        active_days.withColumn("pause", gap_days).groupBy("day", "pause").count()
    )

    # Emit each group twice: once for its own day and once as the next day's previous-day baseline.
    exploded = gap_counts.withColumn("today", explode(lit([True, False])))

    def count_chatters(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_today = col("today")
    retained = count_chatters(is_today & (col("pause") == 1))
    daily_stats = exploded.groupBy(
        when(is_today, col("day")).otherwise(date_add("day", 1)).alias("day")
    ).agg(
        count_chatters(is_today).alias("active"),
        count_chatters(is_today & col("pause").isNull()).alias("newcomers"),
        retained.alias("retained"),
        count_chatters(is_today & (col("pause") > 1)).alias("returned"),
        (count_chatters(~is_today) - retained).alias("lapsed"),
    )
    return daily_stats.filter(col("active") > 0)


def compute_author_concentration(messages: DataFrame) -> DataFrame:
    """Compute the top three authors' message share and the Gini coefficient over all authors, per channel.

    Both are derived from a histogram of messages per author. It has at most about sqrt(2 * messages) rows,
    which avoids sorting authors or comparing them pairwise, even in the largest channel.
    """
    histogram = (
        user_counts(filter_not_null(messages, "channel", "author"))
        .groupBy("channel", col("msgcount").alias("each"))
        .agg(count("*").alias("authors"))
    )
    by_count_desc = Window.partitionBy("channel").orderBy(desc("each"))
    cumulative_authors = F.sum("authors").over(by_count_desc)
    total_authors = F.sum("authors").over(
        by_count_desc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = histogram.withColumns(
        {
            "busier": cumulative_authors - col("authors"),
            "quieter": total_authors - cumulative_authors,
        }
    )

    bin_messages = col("each") * col("authors")
    top3_author_count = greatest(least(3 - col("busier"), col("authors")), lit(0))
    pairwise_diff_sum = F.sum(
        bin_messages.cast("decimal(18,0)") * (col("quieter") - col("busier"))
    ).cast("double")
    return ranked.groupBy("channel").agg(
        F.sum("authors").alias("chatters"),
        F.sum(bin_messages).alias("msgcount"),
        (F.sum(col("each") * top3_author_count) / F.sum(bin_messages)).alias(
            "top3_share"
        ),
        (pairwise_diff_sum / F.sum("authors") / F.sum(bin_messages)).alias("gini"),
    )


def count_channel_transitions(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count transitions and distinct authors per channel pair, from each author's consecutive messages within ``max_gap``."""
    lagged = with_previous(
        filter_not_null(messages, "ts", "channel", "author"),
        ["author"],
        ["ts", "channel"],
        MINUTE,
    )
    is_transition = (col("previous.channel") != col("channel")) & (
        col("ts") <= shift_timestamp("previous.ts", max_gap)
    )
    return (
        lagged.filter(is_transition)
        .groupBy(
            col("previous.channel").alias("from_channel"),
            col("channel").alias("to_channel"),
        )
        .agg(count("*").alias("moves"), count_distinct("author").alias("n_authors"))
    )
