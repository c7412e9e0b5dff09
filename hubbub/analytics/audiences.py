"""Audience overlap between channels. A channel's audience is the set of its authors."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from hubbub.operators.graphs import bipartite_core, connected_components
from hubbub.operators.messages import filter_not_null
from hubbub.operators.overlap import overlapping_channels, spanning_links
from hubbub.scratch import written


def get_channel_authors(messages: DataFrame) -> DataFrame:
    """Return the distinct (channel, author) pairs."""
    return (
        filter_not_null(messages, "channel", "author")
        .select("channel", "author")
        .distinct()
    )


def compute_audience_overlap(messages: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return channel pairs sharing at least ``min_shared`` authors, with the Jaccard similarity of their audiences."""
    pairs = overlapping_channels(written(get_channel_authors(messages)), min_shared)
    return pairs.select("channel_a", "channel_b", "shared", "similarity")


def find_similar_audiences(
    messages: DataFrame, min_similarity: Fraction = Fraction(1, 5), min_size: int = 20
) -> DataFrame:
    """Find channel pairs with at least ``min_size`` authors each and Jaccard similarity of at least ``min_similarity``.

    The threshold determines how many high-frequency authors each channel can skip during candidate generation,
    so only channels sharing a less frequent author are compared, with no false negatives. MinHash LSH would
    instead bucket a fixed fraction of all small channels together, since the same few bots appear in all of them.
    """
    min_shared = math.ceil(2 * min_size * min_similarity / (1 + min_similarity))
    channel_authors = written(get_channel_authors(messages))
    return overlapping_channels(
        channel_authors, max(min_shared, 1), min_similarity, min_size=min_size
    ).drop("shared")


def find_channel_communities(
    messages: DataFrame, min_shared: int = 5, min_similarity: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each channel to a community: its connected component in the audience overlap graph."""
    channel_authors = written(get_channel_authors(messages))
    components = connected_components(
        spanning_links(channel_authors, min_shared, min_similarity)
    )
    return (
        channel_authors.select("channel")
        .distinct()
        .join(components.withColumnRenamed("node", "channel"), "channel", "left")
        .select(
            "channel",
            coalesce("group", "channel").alias("community"),
            coalesce("size", lit(1)).alias("n_channels"),
        )
    )


def compute_bipartite_core(
    messages: DataFrame, min_channels: int = 3, min_authors: int = 10
) -> DataFrame:
    """Find the largest subgraph with at least ``min_channels`` channels per author and ``min_authors`` per channel."""
    core_edges = bipartite_core(
        get_channel_authors(messages), {"author": min_channels, "channel": min_authors}
    )
    endpoints = core_edges.unpivot([], ["channel", "author"], "kind", "name")
    return endpoints.groupBy("kind", "name").agg(count("*").alias("links"))
