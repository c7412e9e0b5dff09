"""Tests for ranking, join and time-series operators against non-distributed reference implementations."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from hubbub.functions.clock import MINUTE, TEN_MINUTES
from hubbub.operators.joins import interval_join, skew_join
from hubbub.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_k,
)
from hubbub.operators.timeline import (
    with_rolling_measures,
    with_cumulative_measures,
    with_previous,
)
from hubbub.session import configured
from tests.helpers import at, final_plan, make_df, sort_rows, collect_rows

MANY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def scores(dice):
    return [(dice.choice("aaab"), item, dice.randint(1, 4)) for item in range(400)]


def rank_by_group(scores):
    ranked = sorted(scores, key=lambda row: (-row[2], row[1]))
    return sort_rows(
        (*row, rank)
        for group in "ab"
        for rank, row in enumerate([row for row in ranked if row[0] == group], start=1)
    )


@pytest.mark.parametrize("largest_early_cut", ["1000", "2"])
def test_top_k_breaks_ties_by_item(spark, scores, largest_early_cut):
    df = make_df(spark, scores, "team string, item int, score int")
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_early_cut}
    ):
        actual = collect_rows(top_k(df, ["team"], [desc("score"), "item"], 5))
    assert actual == [row for row in rank_by_group(scores) if row[-1] <= 5]


def test_row_numbers_are_consecutive_across_partitions(spark, scores):
    df = make_df(spark, scores, "team string, item int, score int")
    with configured(spark, MANY_PARTITION_SETTINGS):
        numbered_df = with_global_row_number(df, [desc("score"), "item"])
        assert numbered_df.rdd.getNumPartitions() > 1
        assert collect_rows(
            with_group_row_number(df, ["team"], [desc("score"), "item"])
        ) == rank_by_group(scores)
    ranked = sorted(scores, key=lambda row: (-row[2], row[1]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, rank) for rank, row in enumerate(ranked, start=1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_lookup_is_aggregated_by_join_key(spark, how):
    key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(90_000, numPartitions=12).withColumn("key", key)
    skew_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(spark, skew_settings):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"], how)
        aggregated_df = joined_df.groupBy("key").agg(count("id"), F.max("id"))
        assert "skew=true" in final_plan(joined_df if how == "left" else aggregated_df)
        assert sum(row[1] for row in aggregated_df.collect()) == 90_000


def test_skew_join_does_not_match_null_keys(spark):
    df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("", 2)], "key string, value int")
    assert collect_rows(skew_join(df, lookup_df, ["key"], "left")) == [
        (None, None),
        ("", 2),
        ("a", None),
    ]


def test_interval_join_matches_each_containing_interval_once(spark, dice):
    events = [(dice.choice("ab"), at(dice.randrange(60))) for _ in range(80)] + [
        ("a", None)
    ]
    intervals = [
        (dice.choice("ab"), at(dice.randrange(0, 60, 5)), at(dice.randrange(0, 70, 5)))
        for _ in range(25)
    ]
    joined_df = interval_join(
        make_df(spark, events, "key string, ts timestamp"),
        make_df(spark, intervals, "key string, began timestamp, ended timestamp"),
        ["key"],
        "began",
        "ended",
        TEN_MINUTES,
    )
    assert collect_rows(joined_df) == sort_rows(
        (key, ts, start, end)
        for key, ts in events[:-1]
        for interval_key, start, end in intervals
        if key == interval_key and start <= ts < end
    )


@pytest.mark.parametrize("block", [3, 10, 1_000])
def test_rolling_measures_are_independent_of_block_size(spark, dice, block):
    points = sorted({(dice.choice("ab"), dice.randrange(-40, 40)) for _ in range(90)})
    result_df = with_rolling_measures(
        make_df(spark, points, "key string, at bigint"),
        ["key"],
        "at",
        reach=7,
        block=block,
        measures=lambda window: {"recent": count("*").over(window.rangeBetween(-7, 0))},
    )
    assert collect_rows(result_df) == [
        (key, n, sum(k == key and n - 7 <= m <= n for k, m in points))
        for key, n in points
    ]


def test_previous_row_is_found_across_empty_blocks(spark, dice):
    events = [
        (dice.choice("ab"), at(seconds=20 * dice.randrange(150)), dice.choice("xy"))
        for _ in range(120)
    ]
    result_df = with_previous(
        make_df(spark, events, "key string, ts timestamp, tag string"),
        ["key"],
        ["ts", "tag"],
        MINUTE,
    )
    distinct = sorted(set(events))
    assert collect_rows(
        result_df.select("key", "ts", "tag", "previous.*").toDF(*"abcde")
    ) == [
        (*row, *(prev[1:] if prev[0] == row[0] else (None, None)))
        for prev, row in pairwise([(None,), *distinct])
    ]


@pytest.mark.parametrize(("how", "combine"), [("sum", None), ("max", max)])
def test_cumulative_measures_carry_across_blocks(spark, dice, how, combine):
    rows = [
        (position, dice.randint(-9, 99))
        for position in sorted(dice.sample(range(-60_000, 90_000), 60))
    ]
    result_df = with_cumulative_measures(
        make_df(spark, rows, "slot bigint, n bigint"), "slot", how, {"earlier": "n"}
    )
    cumulative = [None, *accumulate((n for _, n in rows), combine)]
    assert collect_rows(result_df) == [
        (*row, value) for row, value in zip(rows, cumulative)
    ]
