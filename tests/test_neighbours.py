"""Tests for nearest-neighbour search against a brute-force, all-pairs reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hubbub.operators.neighbours import nearest_neighbours
from tests.helpers import collect_records


def search(spark, points: np.ndarray, count: int, block_size: int) -> list:
    rows = [(str(i), point) for i, point in enumerate(points.tolist())]
    vectors_df = spark.createDataFrame(rows, "name string, vector array<float>")
    return collect_records(nearest_neighbours(vectors_df, count, block_size))


@pytest.mark.parametrize(("block_size", "recall"), [(2_000, 1.0), (100, 0.95)])
def test_nearest_neighbours_meets_recall_target(spark, block_size, recall):
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(40, 16)), 30, axis=0) + rng.normal(
        scale=0.6, size=(1_200, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    similarity = points @ points.T
    expected = {
        (i, j) for i, row in enumerate(np.argsort(-similarity)) for j in row[1:4]
    }

    actual = {
        (int(row.name), int(row.neighbour)): row.similarity
        for row in search(spark, points, 3, block_size)
    }
    assert len(actual) == len(expected)
    assert len(expected & actual.keys()) >= recall * len(expected)
    assert actual == pytest.approx(
        {pair: similarity[pair] for pair in actual}, abs=1e-5
    )


def test_identical_vectors_are_spread_across_blocks_and_all_have_neighbours(spark):
    actual = search(spark, np.tile([0.6, 0.8], (300, 1)), count=2, block_size=10)
    assert Counter(row.name for row in actual) == {str(i): 2 for i in range(300)}
    assert max(Counter(row.neighbour for row in actual).values()) < 10


@pytest.mark.parametrize("size", [0, 1, 2])
def test_small_input_returns_all_available_neighbours(spark, size):
    actual = search(spark, np.eye(2)[:size], count=5, block_size=10)
    assert [row.similarity for row in actual] == [0.0] * (size * (size - 1))
