"""Approximate nearest neighbours by cosine similarity, without comparing all pairs.

Vectors are sorted by their random-hyperplane LSH signatures, which brings similar ones close together
(Charikar, 2002), and compared within blocks of that sort order. Blocks are split by position rather than by
hash value, so they have the same size even if most vectors are alike. Independent sort orders are added until
the target recall is reached, as measured against a brute-force search for a sample of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from hubbub.functions.clock import floor_div
from hubbub.operators.joins import union_by_name
from hubbub.operators.ranking import with_global_row_number, top_k
from hubbub.scratch import written

_HYPERPLANES = 48
_INITIAL_SORT_ORDERS = 6
_RECALL_SAMPLE_SIZE = 256


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    block_size: int = 2_048,
    recall: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``name`` as ``neighbour``, ``similarity`` and ``place``.

    ``vectors`` must have distinct names, each with a unit-length ``vector``, and is read more than once. Regardless
    of input size, the search continues until it reaches the target ``recall`` on 256 rows sampled by hash.
    """
    n_rows = max(vectors.count(), 1)
    n_blocks = math.ceil(n_rows / block_size)
    ground_truth = (
        _sample_exact_neighbours(vectors, k)
        .groupBy("name")
        .agg(F.min("similarity").alias("bar"), count("*").alias("n"))
    )
    ground_truth = written(ground_truth)
    required_hits = recall * (ground_truth.agg(F.sum("n")).first()[0] or 0)

    previous_results = []
    sort_orders = range(min(_INITIAL_SORT_ORDERS, 2 * n_blocks - 1))
    while True:
        ranked = with_global_row_number(
            _with_signatures(vectors, sort_orders, seed), ["order", "signature", "name"]
        )
        block_assignments = ranked.select(
            "name", floor_div((col("place") - 1) * n_blocks, n_rows).alias("block")
        )
        blocks = block_assignments.join(
            vectors.select("name", col("vector").cast("array<float>")).hint("merge"),
            "name",
        )
        neighbours = written(
            _top_neighbours(
                union_by_name(
                    [*previous_results, _top_neighbours_in_blocks(blocks, k)]
                ),
                k,
            )
        )
        if (
            neighbours.join(ground_truth, "name")
            .filter(col("similarity") >= col("bar") - 1e-5)
            .count()
            >= required_hits
        ):
            return neighbours
        previous_results = [neighbours]
        sort_orders = range(sort_orders.stop, 2 * sort_orders.stop)


def _top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("name", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(distinct_pairs, ["name"], [desc("similarity"), "neighbour"], k)


def _sample_exact_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Find the exact neighbours of a fixed-size sample. Each task compares the sample with its whole partition."""
    sample = (
        vectors.orderBy(xxhash64("name"), "name").limit(_RECALL_SAMPLE_SIZE).toArrow()
    )
    query_names = sample["name"].to_numpy()
    query_vectors = np.array(sample["vector"].to_pylist())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = (
                query_vectors
                @ batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).T
            )
            neighbour_idx = np.argsort(-similarity, axis=1)[:, : k + 1]
            query_idx = np.repeat(np.arange(len(query_names)), neighbour_idx.shape[1])
            neighbour_idx = neighbour_idx.ravel()
            columns = [
                query_names[query_idx],
                batch["name"].take(neighbour_idx),
                similarity[query_idx, neighbour_idx],
            ]
            yield pa.record_batch(columns, ["name", "neighbour", "similarity"])

    pairs = vectors.mapInArrow(
        search_batches, "name string, neighbour string, similarity double"
    )
    return _top_neighbours(pairs.filter(col("name") != col("neighbour")), k)


def _with_signatures(vectors: DataFrame, sort_orders: range, seed: int) -> DataFrame:
    """Return one row per name and sort ``order``, with an LSH ``signature`` of one bit per hyperplane."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for order in sort_orders:
                hyperplanes = np.random.default_rng([seed, order]).normal(
                    size=(matrix.shape[1], _HYPERPLANES)
                )
                signature = (matrix @ hyperplanes > 0) @ (1 << np.arange(_HYPERPLANES))
                columns = [batch["name"], np.full(batch.num_rows, order), signature]
                yield pa.record_batch(columns, ["name", "order", "signature"])

    float_vectors = vectors.select("name", col("vector").cast("array<float>"))
    return float_vectors.mapInArrow(
        compute_signatures, "name string, order bigint, signature bigint"
    )


def _top_neighbours_in_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each row within its ``block``."""

    def search_block(block: pa.Table) -> pa.Table:
        table = block.sort_by("name")
        matrix = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
            .astype(np.float64)
        )
        similarity = matrix @ matrix.T
        np.fill_diagonal(similarity, -np.inf)
        n_neighbours = min(k, table.num_rows - 1)
        query_idx = np.repeat(np.arange(table.num_rows), n_neighbours)
        neighbour_idx = np.argpartition(-similarity, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        columns = [
            table["name"].take(query_idx),
            table["name"].take(neighbour_idx),
            similarity[query_idx, neighbour_idx].round(6),
        ]
        return pa.table(columns, ["name", "neighbour", "similarity"])

    return blocks.groupBy("block").applyInArrow(
        search_block, "name string, neighbour string, similarity double"
    )
