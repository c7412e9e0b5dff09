"""Tests for the overlap join, graph algorithms and the plans that use them, against brute-force references.

All usernames and messages in this file are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import concat, explode, lit

from hubbub.analytics.audiences import find_channel_communities
from hubbub.operators import overlap
from hubbub.operators.graphs import (
    bipartite_core,
    detect_communities,
    connected_components,
    page_rank,
)
from hubbub.plans import people
from tests.helpers import (
    make_df,
    sort_rows,
    collect_records,
    collect_rows,
    read_stored_records,
)

EDGE_SCHEMA = "src string, dst string, weight bigint"
MEMBERSHIP_SCHEMA = "channel string, author string"


@pytest.mark.parametrize(
    ("min_shared", "min_similarity", "ordinary_reach"),
    [
        (5, Fraction(0), 1),
        (5, Fraction(0), 12),
        (3, Fraction(1, 3), 1),
        (1, Fraction(1, 5), 6),
        (8, Fraction(1, 4), 99),
    ],
)
def test_overlaps_are_exact_for_any_degree_threshold(
    spark, monkeypatch, min_shared, min_similarity, ordinary_reach
):
    monkeypatch.setattr(overlap, "_TILE_WIDTH", 7)
    monkeypatch.setattr(overlap, "_MAX_SET_ASIDE", 5)
    rng = random.Random(min_shared + ordinary_reach)
    audiences = {
        f"c{channel:02d}": {
            f"a{author}"
            for author in range(70)
            if rng.random() < (1 + channel % 5) / (author + 1)
        }
        for channel in range(40)
    }
    memberships_df = make_df(
        spark,
        [(channel, author) for channel in audiences for author in audiences[channel]],
        MEMBERSHIP_SCHEMA,
    )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(audiences.items(), 2)
        if len(x & y) >= min_shared and len(x & y) >= min_similarity * len(x | y)
    ]
    assert expected
    assert (
        collect_rows(
            overlap.overlapping_channels(
                memberships_df, min_shared, min_similarity, ordinary_reach
            )
        )
        == expected
    )


def test_high_degree_bots_skip_pair_generation_but_count_towards_overlap(
    spark, monkeypatch
):
    captured_dfs = []
    count_common_authors = overlap._count_common_authors

    def spy_count_common_authors(df):
        captured_dfs.append(df)
        return count_common_authors(df)

    monkeypatch.setattr(overlap, "_count_common_authors", spy_count_common_authors)
    bots_df = spark.range(20_000).select(
        concat(lit("c"), "id").alias("channel"),
        explode(lit(["b1", "b2", "b3", "b4"])).alias("author"),
    )
    memberships_df = bots_df.union(
        make_df(spark, [("c1", "ann"), ("c2", "ann")], MEMBERSHIP_SCHEMA)
    )
    assert collect_rows(overlap.overlapping_channels(memberships_df, 5)) == [
        ("c1", "c2", 5, 5, 5, 1.0)
    ]
    assert captured_dfs[0].count() == 2


@pytest.mark.parametrize(
    "n_bots, min_similarity",
    [(5, Fraction(1, 20)), (7, Fraction(1, 3)), (10, Fraction(1, 2))],
)
def test_channel_communities_are_exact_with_high_degree_bots(
    spark, n_bots, min_similarity
):
    rng, audiences = random.Random(n_bots), {}
    for i in range(200):
        exclusive = {f"own{i}_{n}" for n in range(rng.choice([1, 3, 6, 12, 90]))}
        shared = {f"fan{i // 6}_{n}" for n in range(8) if rng.random() < 0.5}
        audiences[f"c{i:03d}"] = (
            exclusive
            | shared
            | {f"bot{n}" for n in range(n_bots) if rng.random() < 0.7}
        )
    labels = {channel: channel for channel in audiences}
    for (a, x), (b, y) in combinations(audiences.items(), 2):
        if len(x & y) >= max(5, min_similarity * len(x | y)):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                channel: low if label == high else label
                for channel, label in labels.items()
            }
    sizes = Counter(labels.values())
    assert 1 < len(sizes) < 190
    memberships_df = make_df(
        spark,
        [(channel, author) for channel in audiences for author in audiences[channel]],
        MEMBERSHIP_SCHEMA,
    )
    assert collect_rows(
        find_channel_communities(memberships_df, 5, min_similarity)
    ) == [(*pair, sizes[pair[1]]) for pair in labels.items()]


def test_spanning_links_stay_linear_when_bots_connect_all_channels(spark):
    memberships_df = spark.range(20_000).select(
        concat(lit("c"), "id").alias("channel"),
        explode(lit([f"b{n}" for n in range(6)])).alias("author"),
    )
    edges = collect_rows(overlap.spanning_links(memberships_df, 5, Fraction(1, 20)))
    assert len(edges) <= 20_001 and set(edges) == {
        (f"c{n}", "c0") for n in range(20_000)
    }


def test_connected_components_handles_long_chains(spark):
    chain = [f"n{i:03d}" for i in random.Random(1).sample(range(400), 400)]
    edges = [
        *pairwise(chain),
        *[("hub", f"leaf{i}") for i in range(50)],
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    actual = collect_records(
        connected_components(make_df(spark, edges, "src string, dst string"))
    )
    sizes = {"n000": 400, "hub": 51, "x": 2, "z": 1}
    assert Counter((row.group, row.size) for row in actual) == {
        (group, size): size for group, size in sizes.items()
    }


def exact_ranks(nodes: list, weights: dict) -> dict:
    """Solve the PageRank equations directly, distributing the scores of dangling nodes uniformly."""
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[index[dst], index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.mark.parametrize("edges_of_a_hub", [2, 1000])
def test_page_rank_converges_on_long_chain_from_hub(spark, monkeypatch, edges_of_a_hub):
    monkeypatch.setattr("hubbub.operators.graphs._EDGES_OF_A_HUB", edges_of_a_hub)
    chain = ["hub", *[f"step{i}" for i in range(30)], "step25"]
    hub_in_edges = {(f"fan{i}", "hub"): 1 for i in range(300)}
    weights = {**hub_in_edges, **dict.fromkeys(pairwise(chain), 3), ("hub", "end"): 1}
    ranks = dict(
        collect_rows(
            page_rank(
                make_df(
                    spark,
                    [(*edge, weight) for edge, weight in weights.items()],
                    EDGE_SCHEMA,
                )
            )
        )
    )
    scores = {node: rank / sum(ranks.values()) for node, rank in ranks.items()}
    assert scores == pytest.approx(exact_ranks(list(ranks), weights), rel=0.01)


def read_mention_graph(data_dir: str) -> tuple[list[str], Counter]:
    authored_messages = [
        row
        for row in read_stored_records(data_dir, "chat_messages")
        if row.author is not None
    ]
    authors = {row.author.lower() for row in authored_messages}
    mentions = Counter(
        (row.author.lower(), name.lower())
        for row in authored_messages
        for name in re.findall(r"(?:^|[\t-\r ])@(\w+)", row.content or "", re.ASCII)
    )
    return sorted(authors), Counter(
        {
            (src, dst): n
            for (src, dst), n in mentions.items()
            if src != dst and dst in authors
        }
    )


def test_chatter_influence_matches_exact_page_rank(spark, data_dir):
    authors, mentions = read_mention_graph(data_dir)
    actual = collect_records(people.chatter_influence_rank(spark, data_dir))
    assert {row.author: row.score for row in actual} == pytest.approx(
        exact_ranks(authors, mentions), rel=0.01
    )
    assert sum(row.score for row in actual) == pytest.approx(1)
    assert Counter({row.author: row.mentions for row in actual}) == Counter(
        dst for _, dst in mentions.elements()
    )


def bipartite_core_reference(edges: set, min_channels: int, min_authors: int) -> set:
    while True:
        channel_degree, author_degree = Counter(
            channel for channel, _ in edges
        ), Counter(author for _, author in edges)
        remaining = {
            (c, a)
            for c, a in edges
            if channel_degree[c] >= min_authors and author_degree[a] >= min_channels
        }
        if remaining == edges:
            return edges
        edges = remaining


def test_bipartite_core_prunes_until_convergence(spark):
    core = {
        (f"c{channel}", f"a{author}") for channel in range(2) for author in range(2)
    }
    tail = {(f"c{i + step}", f"t{i}") for i in range(1, 9) for step in (0, 1)}
    assert collect_rows(
        bipartite_core(
            make_df(spark, core | tail, MEMBERSHIP_SCHEMA), {"author": 2, "channel": 2}
        )
    ) == sorted(core)


def test_community_core_matches_reference(spark, data_dir):
    edges = {
        (row.channel, row.author)
        for row in read_stored_records(data_dir, "chat_messages")
    }
    core = bipartite_core_reference({edge for edge in edges if None not in edge}, 3, 10)
    degrees = Counter(
        node for edge in core for node in zip(("channel", "author"), edge)
    )
    assert degrees
    assert collect_rows(people.community_core(spark, data_dir)) == sort_rows(
        (*node, n) for node, n in degrees.items()
    )


def test_detect_communities_separates_cliques_joined_by_bridges(spark):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcde"]
    edges = [(*pair, 2) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[1], right[2], 1) for left, right in pairwise(cliques)]
    assert collect_rows(
        detect_communities(make_df(spark, edges, EDGE_SCHEMA), 2 / 3)
    ) == [(node, clique[0], 6) for clique in cliques for node in clique]


def test_chatter_circles_have_mostly_internal_mentions(spark, data_dir):
    all_authors, mentions = read_mention_graph(data_dir)
    actual = {
        row.author: row
        for row in collect_records(people.chatter_circles(spark, data_dir))
    }
    assert sorted(actual) == all_authors

    degree = Counter()
    internal_degree = Counter()
    members = defaultdict(list)
    for pair in mentions.elements():
        degree.update(pair)
        internal_degree.update(
            pair if actual[pair[0]].circle == actual[pair[1]].circle else ()
        )
    for author, row in actual.items():
        assert (row.mentions, row.mentions_inside) == (
            degree[author],
            internal_degree[author],
        )
        members[row.circle].append(author)
    for circle, authors in members.items():
        assert (circle, actual[circle].circle_size) == (min(authors), len(authors))
        total = sum(degree[author] for author in authors)
        assert 3 * sum(internal_degree[author] for author in authors) > 2 * total or (
            total,
            len(authors),
        ) == (0, 1)
