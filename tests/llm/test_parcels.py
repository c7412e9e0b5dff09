"""Test shuffling and bucketed storage of packed record batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from hubbub.llm.parcels import PACKED_BATCH_SCHEMA, BucketLayout, pack_by_shard
from hubbub.session import configured
from tests.helpers import final_plan, collect_rows

SHARDS = 9


def make_shard_batches(spark, n_rows: int):
    numbers = np.arange(n_rows)
    return spark.createDataFrame(
        pa.table(pack_by_shard(pa.record_batch({"n": numbers}), numbers % SHARDS)),
        PACKED_BATCH_SCHEMA,
    )


def test_each_shard_maps_to_its_own_partition(spark):
    shuffled_df = BucketLayout.for_shards(spark, SHARDS).shuffle(
        make_shard_batches(spark, SHARDS)
    )
    assert collect_rows(shuffled_df.select("shard", spark_partition_id())) == [
        (shard, shard) for shard in range(SHARDS)
    ]


@pytest.mark.parametrize("uses_buckets, shuffles", [("true", 1), ("false", 2)])
def test_map_shards_cogroups_stored_and_shuffled_batches_in_input_order(
    spark, tmp_path, uses_buckets, shuffles
):
    def summarize_shard(sides):
        values_by_side = [
            (side, sorted(n for batch in batches for n in batch["n"].to_pylist()))
            for side, batches in sides
        ]
        yield pa.record_batch({"met": [str(values_by_side)]})

    layout = BucketLayout.for_shards(spark, SHARDS)
    tables_before = spark.catalog.listTables()
    first_df, second_df = (
        layout.store(
            layout.shuffle(make_shard_batches(spark, n_rows)), f"{tmp_path}/it's"
        )
        for n_rows in (2, 1)
    )
    assert spark.catalog.listTables() == tables_before
    with configured(spark, {"spark.sql.sources.bucketing.enabled": uses_buckets}):
        result_df = layout.map_shards(
            [first_df.union(second_df), layout.shuffle(make_shard_batches(spark, 3))],
            summarize_shard,
            "met string",
        )
        assert final_plan(result_df).count("Exchange ") == shuffles
        assert collect_rows(result_df) == [
            ("[(0, [0, 0]), (1, [0])]",),
            ("[(0, [1]), (1, [1])]",),
            ("[(1, [2])]",),
        ]
