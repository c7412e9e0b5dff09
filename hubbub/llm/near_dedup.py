"""Near-duplicate detection using connected components over document pairs with similar shingle sets.

Identical sets are deduplicated before the search. `chosen_path` generates candidate groups, and pairs within each group
are verified on the full sets. Each task emits only a spanning forest of its edges, so the row count stays linear in
the number of documents even when a third of them are near-duplicates of one another.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hubbub.llm.batches import Batches, flatten_strings, split_batches
from hubbub.llm.chosen_path import SearchConfig, find_candidate_groups
from hubbub.llm.components import find_connected_components, union_components
from hubbub.llm.corpus import select_keyed_texts, select_kept_docs, expand_decisions
from hubbub.llm.shingles import (
    SKETCH_TOKENS,
    compute_intersection_sizes,
    compute_minhash,
    generate_hash_multipliers,
    build_shingle_sets,
)
from hubbub.operators.joins import skew_join
from hubbub.scratch import Stage, broadcast_if_small, staged, staging


def find_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its component) and ``kept``.

    Null texts and texts without words never match. Exactly one row per component is kept, even among identical
    rows: the one with the smallest ID, nulls last.
    """
    return expand_decisions(_compute_dedup_decisions(docs, config))


def drop_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all their original columns."""
    return select_kept_docs(docs, _compute_dedup_decisions(docs, config))


def _compute_dedup_decisions(docs: DataFrame, config: SearchConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    with staging(docs.sparkSession, "near-duplicates") as stage:
        sketches = stage(
            _compute_sketches(texts, config).withColumn(
                "row_id", monotonically_increasing_id()
            )
        )
        digest_groups = sketches.groupBy("digest").agg(
            F.min("row_id").alias("first"), count("*").alias("rows")
        )
        duplicate_digests = broadcast_if_small(
            stage(digest_groups.filter(col("rows") > 1))
        )
        with_set_ids = skew_join(
            sketches, duplicate_digests, ["digest"], "left"
        ).withColumn("set_id", coalesce("first", "row_id"))
        distinct_sets = with_set_ids.filter(
            (col("set_id") == col("row_id")) & (col("size") > 0)
        )

        groups = stage(
            find_candidate_groups(
                distinct_sets.select("set_id", "size", "roots", "sketch"), config, stage
            )
        )
        candidate_keys = stage(
            distinct_sets.select("set_id", "key").join(
                broadcast_if_small(groups), "set_id", "left_semi"
            )
        )
        shingles = stage(
            _compute_shingles(
                skew_join(texts, broadcast_if_small(candidate_keys), ["key"]), config
            )
        )
        components = _find_verified_components(groups, shingles, config, stage)

        with_components = skew_join(with_set_ids, components, ["set_id"], "left")
        with_components = with_components.withColumn(
            "component", coalesce("component", "first")
        )
        representatives = stage(
            with_components.dropna(subset="component")
            .groupBy("component")
            .agg(min_key.alias("keeper"))
        )
        with_representatives = skew_join(
            with_components, broadcast_if_small(representatives), ["component"], "left"
        )
        representative_key = coalesce("keeper", "key")
        decisions = with_representatives.groupBy(
            "key",
            col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            (representative_key == col("key")).alias("kept"),
        )
        return staged(decisions.agg(count("*").alias("repeats")))


def _compute_sketches(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Compute each row's shingle set ``size`` and, for non-empty sets, its ``digest``, ``roots`` and ``sketch``."""
    root_multipliers = generate_hash_multipliers(config.trees, np.uint64)
    sketch_multipliers = generate_hash_multipliers(SKETCH_TOKENS, np.uint32)
    summary_type = pa.struct(
        {
            "size": pa.int64(),
            "digest": pa.binary(),
            "roots": pa.list_(pa.int64()),
            "sketch": pa.binary(),
        }
    )

    def compute_summary(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None
        digest = hashlib.blake2b(shingles, digest_size=16).digest()
        sketch = (
            compute_minhash(shingles, sketch_multipliers).astype(np.uint16).tobytes()
        )
        return (
            len(shingles),
            digest,
            compute_minhash(shingles, root_multipliers).view(np.int64),
            sketch,
        )

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            summaries = pa.array(
                map(compute_summary, build_shingle_sets(batch["text"], config.width)),
                summary_type,
            )
            yield pa.RecordBatch.from_struct_array(summaries).add_column(
                0, "key", batch["key"]
            )

    schema = f"{texts.select('key').schema.toDDL()}, size long, digest binary, roots array<long>, sketch binary"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingles(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Compute the full set of ``shingles`` for each ``set_id``, deduplicating by ``set_id`` within each task."""

    def shingle_batches(batches: Batches) -> Batches:
        seen_ids = set()
        for batch in split_batches(batches, "text"):
            shingle_sets = zip(
                batch["set_id"].to_pylist(),
                build_shingle_sets(batch["text"], config.width),
            )
            new_sets = {
                set_id: shingles.tobytes()
                for set_id, shingles in shingle_sets
                if set_id not in seen_ids
            }
            seen_ids.update(new_sets)
            if new_sets:
                yield pa.record_batch(
                    {"set_id": list(new_sets), "shingles": list(new_sets.values())}
                )

    return texts.select("set_id", "text").mapInArrow(
        shingle_batches, "set_id long, shingles binary"
    )


def _find_verified_components(
    groups: DataFrame, shingles: DataFrame, config: SearchConfig, stage: Stage
) -> DataFrame:
    """Return the ``component`` of each ``set_id`` that has a verified match in one of its candidate groups.

    A group too large for one task is first hashed into buckets with two different seeds, which connects most of it at
    linear cost. Only members outside its largest component then need to be compared with all other members.
    """
    weight = greatest("size", lit(config.cell_shingles // config.small_node))
    bucket_counts = groups.groupBy("group").agg(
        ceil(F.sum(weight) / config.cell_shingles).alias("cells")
    )
    large_groups = broadcast_if_small(stage(bucket_counts.filter(col("cells") > 1)))
    members = skew_join(groups, large_groups, ["group"], "left").fillna(1, "cells")
    seeded_members = members.withColumn(
        "deal", explode(sequence(lit(1), least("cells", lit(2))))
    )
    edges = _verify_candidates(
        seeded_members,
        struct("deal", _hash_bucket(col("cells"), "deal")),
        shingles,
        config,
    )
    components = _resolve_components(edges, stage)
    if large_groups.isEmpty():
        return components

    large_group_members = members.filter(col("cells") > 1).join(
        components, "set_id", "left"
    )
    large_group_members = large_group_members.withColumn(
        "component", coalesce("component", "set_id")
    )
    component_weights = large_group_members.groupBy("group", "component").agg(
        F.sum(weight).alias("weight")
    )
    bucket_layout = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / config.cell_shingles).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / config.cell_shingles).alias("outer"),
    )
    in_main_component = col("component") == col("main")
    n_other_buckets = col("outer")
    n_main_buckets = col("inner")
    unresolved_members = skew_join(
        large_group_members,
        broadcast_if_small(stage(bucket_layout.filter(n_other_buckets > 0))),
        ["group"],
    )
    bucket = when(
        in_main_component, n_other_buckets + _hash_bucket(n_main_buckets)
    ).otherwise(_hash_bucket(n_other_buckets))
    n_target_buckets = when(in_main_component, n_other_buckets).otherwise(
        n_other_buckets + n_main_buckets
    )
    replicated_members = unresolved_members.withColumn(
        "met", explode(sequence(lit(0), n_target_buckets - 1))
    )
    extra_edges = _verify_candidates(
        replicated_members,
        struct(least(bucket, "met"), greatest(bucket, "met")),
        shingles,
        config,
    )
    return _resolve_components(extra_edges.union(components), stage)


def _hash_bucket(n_buckets: Column, *seed_columns: str) -> Column:
    return pmod(xxhash64("set_id", *seed_columns), n_buckets)


def _resolve_components(edges: DataFrame, stage: Stage) -> DataFrame:
    return broadcast_if_small(
        stage(find_connected_components(stage(edges)).toDF("set_id", "component"))
    )


def _verify_candidates(
    members: DataFrame, tile: Column, shingles: DataFrame, config: SearchConfig
) -> DataFrame:
    """Check exact Jaccard similarity of all pairs in each ``tile`` of a group; return a spanning forest of matches."""

    def build_spanning_forest(sets: pa.Table) -> pa.Table:
        ids = sets["set_id"].to_numpy()
        data, offsets = flatten_strings(sets["shingles"].combine_chunks())
        intersection_sizes = compute_intersection_sizes(
            [data[start:end].view(np.uint64) for start, end in pairwise(offsets)]
        )
        sizes = np.diff(offsets) // 8
        is_similar = 100 * intersection_sizes >= config.percent * (
            np.add.outer(sizes, sizes) - intersection_sizes
        )
        root_ids = ids[
            union_components(np.arange(len(ids)), *np.nonzero(np.triu(is_similar, 1)))
        ]
        return pa.table({"src": ids[ids != root_ids], "dst": root_ids[ids != root_ids]})

    tiles = members.select("set_id", xxhash64("group", tile).alias("tile")).join(
        shingles, "set_id"
    )
    return tiles.groupBy("tile").applyInArrow(
        build_spanning_forest, "src long, dst long"
    )
