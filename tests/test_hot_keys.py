"""Data skew tests: shuffles must stay balanced when one channel, author or text accounts for a third of the rows.

Joins are excluded: their skewed partitions are split on shuffle read, which the operator tests cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lag,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from hubbub.plans import audits, counting, language, people
from hubbub.session import configured
from hubbub.sources.tables import read_table, table_path
from hubbub.streaming.sessions import sessionize
from tests.helpers import START, make_df

PARTITIONS = 32
MAX_PARTITION_SHARE = 0.12
# Smaller shuffles are ignored because they mostly contain final results.
LARGE_SHUFFLE_BYTES = 300_000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write one day of synthetic chat with skewed keys and return the data directory."""

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    def make_skewed_key(prefix: str, cardinality: int) -> Column:
        return concat(
            lit(prefix),
            when(hash_bucket(f"hot {prefix}", 3) == 0, -1).otherwise(
                hash_bucket(prefix, cardinality)
            ),
        )

    output_dir = str(tmp_path_factory.mktemp("skewed"))
    spark.range(150_000, numPartitions=4).select(
        timestamp_seconds(hash_bucket("second", 86_400) + int(START.timestamp())).alias(
            "ts"
        ),
        make_skewed_key("room", 300).alias("channel"),
        make_skewed_key("fan", 40_000).alias("author"),
        concat_ws(" ", lit("wow"), make_skewed_key("word", 20_000)).alias("content"),
    ).write.parquet(table_path(output_dir, "chat_messages"))
    make_df(spark, [("the",)], "word string").write.parquet(
        table_path(output_dir, "stop_words")
    )
    return output_dir


def partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed plan."""
    if node.nodeName() == "ShuffleQueryStage":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from partition_sizes(node.children().apply(index))


def largest_partition_share(df: DataFrame) -> float:
    """Return the largest fraction of bytes held by one partition in any large shuffle of ``df``."""
    with configured(df.sparkSession, {"spark.sql.shuffle.partitions": str(PARTITIONS)}):
        shuffles = list(
            partition_sizes(df._jdf.queryExecution().executedPlan().finalPhysicalPlan())
        )
    return max(
        max(sizes) / sum(sizes)
        for sizes in shuffles
        if sum(sizes) > LARGE_SHUFFLE_BYTES
    )


@pytest.mark.parametrize(
    "plan",
    [
        counting.words_per_minute,
        counting.word_counts_5m,
        counting.user_counts_5m,
        counting.total_top_users,
        counting.total_top_words,
        counting.chat_spikes,
        audits.message_quality_report,
        language.word_counts_case_folded,
        language.top_phrases,
        language.trending_words,
        people.chatter_profiles,
        people.chatter_retention,
        people.chatter_turnover,
        people.chat_concentration,
        people.audience_migration,
        people.likely_bots,
    ],
)
def test_shuffles_stay_balanced(spark, skewed_dir, plan):
    assert largest_partition_share(plan(spark, skewed_dir)) < MAX_PARTITION_SHARE


def test_sessionize_pre_aggregates_hot_author_before_shuffle(spark, skewed_dir):
    assert (
        largest_partition_share(
            sessionize(read_table(spark, skewed_dir, "chat_messages"))
        )
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("key", ["channel", "author", "content"])
def test_skew_check_detects_window_partitioned_by_hot_key(spark, skewed_dir, key):
    previous_ts = lag("ts").over(Window.partitionBy(key).orderBy("ts"))
    assert (
        largest_partition_share(
            read_table(spark, skewed_dir, "chat_messages").withColumn(
                "previous", previous_ts
            )
        )
        > MAX_PARTITION_SHARE
    )
