"""Recommend channels to authors based on the activity of authors with the same home channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from hubbub.operators.counts import user_counts
from hubbub.operators.joins import skew_join
from hubbub.operators.messages import filter_not_null
from hubbub.operators.ranking import with_group_row_number, top_k
from hubbub.scratch import written


def suggest_channels(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` channels that each author has not posted in, ranked by ``place``.

    An author's home channel is the one they post in most. Candidates are ranked by how many authors with the
    same home channel post in them, falling back to global popularity. For an author who has posted in
    n channels, the top n + ``count`` of each ranking contain enough unseen candidates. The cost is therefore
    linear in the history size, with no author-channel cross join and no self-join of an author's channels.
    """
    history = written(user_counts(filter_not_null(messages, "channel", "author")))
    authors = history.groupBy("author").agg(
        F.min(struct(-col("msgcount"), "channel"))["channel"].alias("home"),
        F.count("*").alias("visited"),
    )
    # Each author contributes to and gets candidates from two rankings: home channel and global fallback.
    home_ranking_key = struct(lit(False).alias("fallback"), "home")
    global_ranking_key = struct(lit(True).alias("fallback"), lit("").alias("home"))
    author_keys = authors.select(
        "author", "visited", inline(array(home_ranking_key, global_ranking_key))
    )

    author_counts = (
        skew_join(history, author_keys, ["author"])
        .groupBy("fallback", "home", "channel")
        .count()
    )
    rankings = with_group_row_number(
        author_counts, ["fallback", "home"], [desc("count"), "channel"]
    )
    candidate_ranks = author_keys.withColumn(
        "place", explode(sequence(lit(1), col("visited") + count))
    )
    candidates = (
        skew_join(candidate_ranks, rankings, ["fallback", "home", "place"])
        .groupBy("author", "channel")
        .agg(F.min(struct("fallback", "place")).alias("standing"))
        .join(history, ["author", "channel"], "left_anti")
    )
    return top_k(candidates, ["author"], ["standing"], count).select(
        "author", "place", "channel"
    )
