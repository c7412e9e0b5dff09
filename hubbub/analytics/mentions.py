"""Mention graph analytics. Author names are lowercased, since '@Name' and '@name' refer to the same user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    when,
    zeroifnull,
)

from hubbub.functions import text
from hubbub.operators.graphs import detect_communities, page_rank
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.operators.messages import filter_not_null
from hubbub.scratch import written


def build_mention_graph(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` per author, and edges whose ``weight`` counts mentions by ``src`` of another author ``dst``."""
    mentions = filter_not_null(messages, "author").select(
        "author", explode_outer(text.mentions("content")).alias("name")
    )
    # Messages without a mention produce a row with a null dst, so the same pass also finds every node.
    pairs = written(
        mentions.groupBy(lower("author").alias("src"), lower("name").alias("dst")).agg(
            count("*").alias("weight")
        )
    )
    nodes = pairs.select(col("src").alias("node")).distinct()
    return nodes, skew_join(
        pairs.filter(col("src") != col("dst")), nodes.toDF("dst"), ["dst"], "left_semi"
    )


def compute_pagerank(
    messages: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute each author's mentions received and PageRank. Scores sum to 1 and are accurate to within ``tolerance``."""
    nodes, edges = build_mention_graph(messages)
    edges = written(edges)
    incoming_weights = edges.select(col("dst").alias("node"), "weight")
    ranked = written(
        union_by_name([nodes, incoming_weights, page_rank(edges, damping, tolerance)])
        .groupBy(col("node").alias("author"))
        .agg(
            zeroifnull(F.sum("weight")).alias("mentions"),
            coalesce(F.max("rank"), lit(1.0)).alias("rank"),
        )
    )
    return ranked.select(
        "author",
        "mentions",
        (col("rank") / ranked.select(F.sum("rank")).scalar()).alias("score"),
    )


def find_mention_communities(messages: DataFrame, cohesion: float = 2 / 3) -> DataFrame:
    """Group authors into communities (``circle``) whose share of internal mentions exceeds ``cohesion``.

    Each community is labeled by its first member; an author with no mentions in either direction forms a singleton.
    ``mentions`` counts an author's incoming and outgoing mentions, and ``mentions_inside`` those within the community.
    """
    nodes, edges = build_mention_graph(messages)
    edges = written(edges)
    members = detect_communities(edges, cohesion)
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            members.select(
                col("node").alias(endpoint), col("group").alias(f"{endpoint}_circle")
            ),
            [endpoint],
        )
    internal_weight = when(col("src_circle") == col("dst_circle"), col("weight"))
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"),
        "weight",
        internal_weight.alias("inside"),
    )
    return (
        union_by_name([nodes, members, endpoints])
        .groupBy(col("node").alias("author"))
        .agg(
            coalesce(F.max("group"), col("node")).alias("circle"),
            coalesce(F.max("size"), lit(1)).alias("circle_size"),
            zeroifnull(F.sum("weight")).alias("mentions"),
            zeroifnull(F.sum("inside")).alias("mentions_inside"),
        )
    )
