"""Predict the category a channel is broadcasting from its chat messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    lower,
    struct,
)

from hubbub.functions.clock import HOUR, window_index, window_start_from_index
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import filter_not_null, preprocess, words
from hubbub.operators.polls import with_channel
from hubbub.scratch import written

_EXAMPLE_KEYS = ["channel", "hour"]


def get_labelled_hours(
    messages: DataFrame, polls: DataFrame, min_messages: int = 5
) -> DataFrame:
    """Return the channel-hours with at least ``min_messages`` messages and exactly one polled category."""
    hourly_messages = filter_not_null(messages, "ts", "channel", "content").groupBy(
        "channel", window_index("ts", HOUR).alias("hour")
    )
    labels = (
        with_channel(polls.filter(col("game_id") != ""))
        .groupBy("channel", window_index("polled_at", HOUR).alias("hour"))
        .agg(F.min("game_id").alias("game_id"), F.max("game_id").alias("other"))
        .filter(col("game_id") == col("other"))
        .drop("other")
    )
    return (
        hourly_messages.agg(count("*").alias("msgcount"))
        .filter(col("msgcount") >= min_messages)
        .join(labels, _EXAMPLE_KEYS)
    )


def classify_hours(
    messages: DataFrame, polls: DataFrame, cutoff: datetime, smoothing: float = 0.1
) -> DataFrame:
    """Predict the category of each labelled hour from ``cutoff`` onwards, using only its words.

    The model is naive Bayes over each hour's distinct lowercase words, so repeated text counts once. It stays
    distributed as a table with one row per observed (word, category) pair: the vocabulary is neither truncated nor
    collected to the driver. Each hour gets the most likely category among those trained on any of its words, falling
    back to the majority class.
    """
    examples = written(get_labelled_hours(messages, polls))
    is_training = col("hour") < window_index(lit(cutoff), HOUR)
    tokens = words(preprocess(messages), None).select(
        "channel", window_index("ts", HOUR).alias("hour"), lower("word").alias("word")
    )
    example_words = written(
        skew_join(tokens.distinct(), examples.drop("msgcount"), _EXAMPLE_KEYS)
    )

    labelled_words = example_words.filter(is_training).groupBy(
        "word", col("game_id").alias("label")
    )
    word_label_counts = written(labelled_words.agg(count("*").alias("n")))
    label_hours = (
        examples.filter(is_training)
        .groupBy(col("game_id").alias("label"))
        .agg(count("*").alias("hours"))
    )
    vocabulary_size = word_label_counts.select(count_distinct("word")).scalar()
    label_stats = (
        word_label_counts.groupBy("label")
        .agg(F.sum("n").alias("n"))
        .join(label_hours, "label")
        .select(
            "label",
            "hours",
            log(col("n") / smoothing + vocabulary_size).alias("cost_per_word"),
        )
    )

    # log P(word | label) = log(1 + n / smoothing) - cost_per_word, where the first term is 0 for unseen pairs.
    # Add one null-label row per vocabulary word to count each hour's in-vocabulary words.
    weights = word_label_counts.select(
        "word", "label", _to_decimal(log1p(col("n") / smoothing)).alias("weight")
    )
    weights = weights.unionByName(
        word_label_counts.select("word").distinct(), allowMissingColumns=True
    )
    evidence = (
        skew_join(example_words.filter(~is_training), weights, ["word"])
        .groupBy(*_EXAMPLE_KEYS, "label")
        .agg(
            F.sum("weight").cast("double").alias("evidence"), count("*").alias("known")
        )
        .withColumn("known", F.max("known").over(Window.partitionBy(*_EXAMPLE_KEYS)))
    )
    score = log("hours") + col("evidence") - col("known") * col("cost_per_word")
    predictions = (
        skew_join(evidence, label_stats, ["label"])
        .groupBy(*_EXAMPLE_KEYS)
        .agg(F.min(struct(-score, "label"))["label"].alias("predicted"))
    )
    majority_label = label_hours.select(
        F.min(struct(-col("hours"), "label"))["label"]
    ).scalar()
    return (
        examples.filter(~is_training)
        .join(predictions, _EXAMPLE_KEYS, "left")
        .select(
            "channel",
            window_start_from_index(col("hour"), HOUR).alias("hour_start"),
            "msgcount",
            "game_id",
            coalesce("predicted", majority_label).alias("predicted"),
        )
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return value.cast("decimal(8,5)")
