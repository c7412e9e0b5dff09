"""Operators on polls of the platform's live broadcast list, which have one row per broadcast and poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lower, when

from hubbub.operators.ranking import top_k


def with_channel(polls: DataFrame) -> DataFrame:
    """Add the chat ``channel``, which is the broadcaster's display name in lower case."""
    return polls.withColumn("channel", lower("user_name"))


def per_viewer(measure_col: str, viewers_col: str) -> Column:
    """Divide ``measure_col`` by ``viewers_col``, returning null unless the viewer count is positive."""
    return when(col(viewers_col) > 0, col(measure_col) / col(viewers_col))


def top_channels_by_viewers(polls: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` channels by viewer count for each poll, category and language."""
    group_cols = ["polled_at", "game_id", "lang"]
    valid_polls = with_channel(
        polls.filter((col("game_id") != "") & (col("lang") != ""))
    )
    channels = valid_polls.groupBy(*group_cols, "channel").agg(
        F.max("viewer_count").alias("viewer_count")
    )
    ranked = top_k(
        channels, group_cols, [desc_nulls_last("viewer_count"), "channel"], k
    )
    return ranked.select(*group_cols, "place", "channel", "viewer_count")
