"""Regression models on five-minute chat windows: estimate viewer counts and forecast the next window's word count.

Both models work in log space because channel sizes differ by orders of magnitude. They train on the windows
before ``cutoff`` and predict the rest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    log1p,
    pmod,
    unix_micros,
    zeroifnull,
)

from hubbub.functions.clock import (
    DAY,
    FIVE_MINUTES,
    to_micros,
    window_index,
    window_start_from_index,
)
from hubbub.models.training import fit_linear, inverse_log1p
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import filter_not_null, preprocess
from hubbub.operators.polls import with_channel
from hubbub.operators.timeline import with_rolling_measures
from hubbub.scratch import checkpoint

# Lookback lengths, in windows, for the rolling activity features.
_LOOKBACKS = (1, 3, 12)
# Shrinkage prior: a channel's offset gets half weight at this many training windows.
_OFFSET_PRIOR = 3


def estimate_viewers(
    messages: DataFrame, polls: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return predicted and polled viewer counts for each test window that has both messages and a poll.

    The prediction is a regression on current and recent chat activity, plus a per-channel offset fitted on
    the training residuals to account for differences in audience engagement.
    """
    activity = _with_rolling_activity(
        _aggregate_windows(messages, count_distinct("author").alias("chatters"))
    )
    viewer_counts = (
        with_channel(polls.filter(col("viewer_count") >= 0))
        .groupBy("channel", window_index("polled_at", FIVE_MINUTES).alias("slot"))
        .agg(F.max("viewer_count").alias("viewers"))
    )
    examples = checkpoint(activity.join(viewer_counts, ["channel", "slot"]))
    cutoff_index = window_index(lit(cutoff), FIVE_MINUTES)
    train_df = examples.filter(col("slot") < cutoff_index)

    base_prediction = fit_linear(
        train_df, [log1p("chatters"), *_activity_features()], log1p("viewers")
    )
    residual_sum = F.sum(
        (log1p("viewers") - base_prediction).cast("decimal(12,6)")
    ).cast("double")
    offsets = train_df.groupBy("channel").agg(
        (residual_sum / (count("*") + _OFFSET_PRIOR)).alias("offset")
    )
    return skew_join(
        examples.filter(col("slot") >= cutoff_index), offsets, ["channel"], "left"
    ).select(
        "channel",
        window_start_from_index(col("slot"), FIVE_MINUTES).alias("window_start"),
        "msgcount",
        "viewers",
        inverse_log1p(base_prediction + zeroifnull("offset")).alias("predicted"),
    )


def forecast_words(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual word counts for the five minutes after each test window that has messages."""
    width_micros = to_micros(FIVE_MINUTES)
    windows = _aggregate_windows(
        preprocess(messages),
        F.sum(zeroifnull("word_count")).alias("wordcount"),
        (pmod(unix_micros(F.max("ts")), lit(width_micros)) / width_micros).alias(
            "last_heard"
        ),
    )
    # Negate the window index so that a one-step lookback reads the next window.
    labelled_df = with_rolling_measures(
        windows.withColumn("countdown", -col("slot")),
        ["channel"],
        "countdown",
        reach=1,
        block=DAY // FIVE_MINUTES,
        measures=lambda window: {
            "next_wordcount": zeroifnull(
                F.sum("wordcount").over(window.rangeBetween(-1, -1))
            )
        },
    )
    examples = checkpoint(_with_rolling_activity(labelled_df))
    cutoff_index = window_index(lit(cutoff), FIVE_MINUTES)

    # The label comes from the next window, which must also precede the cutoff to avoid leakage.
    train_df = examples.filter(col("slot") + 1 < cutoff_index)
    features = [log1p("wordcount"), col("last_heard"), *_activity_features()]
    log_prediction = fit_linear(train_df, features, log1p("next_wordcount"))
    return examples.filter(col("slot") >= cutoff_index).select(
        "channel",
        window_start_from_index(col("slot"), FIVE_MINUTES).alias("window_start"),
        "wordcount",
        "next_wordcount",
        inverse_log1p(log_prediction).alias("predicted"),
    )


def _aggregate_windows(messages: DataFrame, *measures: Column) -> DataFrame:
    grouped = filter_not_null(messages, "ts", "channel").groupBy(
        "channel", window_index("ts", FIVE_MINUTES).alias("slot")
    )
    return grouped.agg(count("*").alias("msgcount"), *measures)


def _with_rolling_activity(windows: DataFrame) -> DataFrame:
    def build_measures(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for lookback in _LOOKBACKS:
            frame = window.rangeBetween(-lookback, -1)
            columns[f"messages_{lookback}"] = zeroifnull(F.sum("msgcount").over(frame))
            columns[f"active_{lookback}"] = count("*").over(frame)
        return columns

    return with_rolling_measures(
        windows,
        ["channel"],
        "slot",
        max(_LOOKBACKS),
        DAY // FIVE_MINUTES,
        build_measures,
    )


def _activity_features() -> list[Column]:
    rolling_features = [
        log1p(f"{metric}_{lookback}")
        for metric in ("messages", "active")
        for lookback in _LOOKBACKS
    ]
    return [log1p("msgcount"), *rolling_features]
