"""Chosen Path similarity search: generate small candidate groups that contain the similar pairs of sets.

Each tree starts with all sets in one node. A node samples MinHash tokens and, for each token, routes every member to
the child for its value, so two sets collide with probability equal to their similarity. Small nodes are compared
exhaustively. The mean number of tokens per node gives a pair at the threshold a fixed probability of sharing a node
at any depth, and independent trees raise that probability to the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hubbub.llm.batches import flatten_strings, map_groups, find_run_boundaries
from hubbub.llm.components import union_components
from hubbub.llm.shingles import SKETCH_TOKENS
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.scratch import Stage, broadcast_if_small

# The expected number of child nodes shared by a pair at the threshold. Above 1, the pair can survive to any depth.
_BRANCHING_FACTOR = 1.125
_SKETCH_ERROR_MARGIN = 4.5
_SAMPLED_PAIRS = 32
# A node is dense if at least this fraction of its pairs would still need comparing after branching.
_DENSITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class SearchConfig:
    """Similarity criteria and task size limits for the search.

    Sets of ``width``-word shingles are similar if their Jaccard index is at least ``percent``. A pair exactly at that
    threshold is found with probability ``recall`` even in the deepest tree; misses are far rarer in shallow trees or
    above the threshold. ``small_node`` (members per leaf) and ``cell_shingles`` (shingles per cell) bound task memory.
    """

    percent: int = 75
    width: int = 5
    recall: float = 0.999
    small_node: int = 1024
    cell_shingles: int = 500_000

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.recall < 1 and self.small_node > 1
        ):
            raise ValueError(
                "percent must be 1 to 100, recall between 0 and 1, and small_node at least 2"
            )

    @property
    def branching(self) -> float:
        """The mean number of tokens sampled by a non-root node."""
        return _BRANCHING_FACTOR * 100 / self.percent

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        Derived from the extinction probability of a branching process. Each root samples one token.
        """
        similarity, (extra_token_prob, base_tokens) = self.percent / 100, math.modf(
            self.branching
        )
        extinction_prob = 0.0
        for _ in range(1000):
            miss_prob = 1 - similarity + similarity * extinction_prob
            extinction_prob = miss_prob**base_tokens * (
                1 - extra_token_prob + extra_token_prob * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )


def find_candidate_groups(
    sets: DataFrame, config: SearchConfig, stage: Stage
) -> DataFrame:
    """Return ``group``, ``set_id`` and ``size`` rows such that similar sets share a group, without materialising pairs.

    ``sets`` has the columns ``set_id``, ``size``, ``roots`` (one per tree) and ``sketch``. Each group is identified by
    its minimum ``set_id``, so most results from different trees are identical and can be deduplicated.
    """
    root_assignments = stage(
        _drop_singleton_nodes(
            sets.select("set_id", explode("roots").alias("node")), stage
        )
    )
    members = stage(
        sets.drop("roots").join(broadcast_if_small(root_assignments), "set_id")
    )
    small_nodes, dense_groups = [], []
    while True:
        small_nodes.append(members.filter(col("members") <= config.small_node))
        large_nodes = members.filter(col("members") > config.small_node)
        if large_nodes.isEmpty():
            break
        classified = skew_join(
            large_nodes,
            broadcast_if_small(stage(_find_dense_nodes(large_nodes, config))),
            ["node"],
            "left",
        )
        dense_groups.append(
            classified.filter(col("group").isNotNull()).select(
                "group", "set_id", "size"
            )
        )
        members = stage(
            _drop_singleton_nodes(
                _assign_child_nodes(classified.filter(col("group").isNull()), config),
                stage,
            )
        )

    leaves = union_by_name(small_nodes).select("node", "set_id", "size", "sketch")
    leaf_groups = map_groups(
        leaves,
        "node",
        lambda batch: _group_similar_sketches(batch, config),
        "group long, set_id long, size long",
    )
    return union_by_name([leaf_groups, *dense_groups]).distinct()


def _drop_singleton_nodes(df: DataFrame, stage: Stage) -> DataFrame:
    """Drop each ``node`` that has only one row, and add the node's row count as ``members``."""
    node_sizes = (
        df.groupBy("node").agg(count("*").alias("members")).filter(col("members") > 1)
    )
    return skew_join(df, broadcast_if_small(stage(node_sizes)), ["node"])


def _sketch_token(sketch: Column, position: Column) -> Column:
    return substring(sketch, (2 * position + 1).cast("int"), 2)


def _assign_child_nodes(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per member and assigned child node. Sampling is deterministic, seeded by the node ID."""
    random_fraction = pmod(xxhash64("node"), lit(1000)) / 1000
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), floor(config.branching + random_fraction)))
    )
    token_position = pmod(xxhash64("node", "branch"), lit(SKETCH_TOKENS))
    child = xxhash64("node", "branch", _sketch_token(col("sketch"), token_position))
    return branches.select(child.alias("node"), "set_id", "size", "sketch")


def _find_dense_nodes(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Sample pairs to find nodes whose members are too similar to benefit from branching. Each becomes a ``group``."""
    sample_key = pmod(xxhash64("node", "set_id"), col("members"))
    sample = when(
        sample_key <= _SAMPLED_PAIRS, struct(sample_key.alias("draw"), "sketch")
    )
    node_samples = members.groupBy("node").agg(
        F.min("set_id").alias("group"),
        sort_array(collect_list(sample))["sketch"].alias("probes"),
    )

    def count_matches_with_next(sketch: Column, index: Column) -> Column:
        next_sketch = get("probes", index + 1)
        positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
        return size(
            F.filter(
                positions,
                lambda pos: _sketch_token(sketch, pos)
                == _sketch_token(next_sketch, pos),
            )
        )

    total_matches = aggregate(
        transform("probes", count_matches_with_next), lit(0), lambda acc, x: acc + x
    )
    similarity = try_divide(total_matches, (size("probes") - 1) * SKETCH_TOKENS)
    return node_samples.filter(
        similarity * config.branching >= _DENSITY_THRESHOLD
    ).drop("probes")


def _group_similar_sketches(
    batch: pa.RecordBatch, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each node, and group the sets that could be similar."""
    ids = batch["set_id"].to_numpy()
    sizes = batch["size"].to_numpy()
    sketches = (
        flatten_strings(batch["sketch"])[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)
    )
    expected_matches = SKETCH_TOKENS * config.percent / 100
    min_matches = expected_matches - _SKETCH_ERROR_MARGIN * math.sqrt(
        expected_matches * (1 - config.percent / 100)
    )
    bounds = find_run_boundaries(batch["node"].to_numpy())
    node_ends = np.repeat(bounds[1:], np.diff(bounds))

    rows = labels = np.arange(len(ids))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < node_ends[rows]]
        left = rows[labels[rows] != labels[rows + offset]]
        smaller, larger = np.sort([sizes[left], sizes[left + offset]], axis=0)
        left = left[100 * smaller >= config.percent * larger]
        left = left[
            np.count_nonzero(sketches[left] == sketches[left + offset], axis=1)
            >= min_matches
        ]
        labels = union_components(labels, left, left + offset)

    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    groups = pa.record_batch({"group": min_ids[labels], "set_id": ids, "size": sizes})
    yield groups.filter(np.bincount(labels)[labels] > 1)
