"""Shuffle many small rows as packed batches: a batch's rows for each shard become one compressed Arrow IPC value.

Shuffle cost is dominated by per-row overhead rather than bytes, which is prohibitive with one row per word of a corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from hubbub.llm.batches import Batches, find_run_boundaries
from hubbub.operators.joins import union_by_name
from hubbub.scratch import stage_bucketed

PACKED_BATCH_SCHEMA = "shard int, parcel binary"

_COALESCED_BATCH_BYTES = 16 * 2**20
# With this many candidate keys per bucket, the probability that none hashes to a given bucket is e^-64.
_KEY_SEARCH_FACTOR = 64

# (input index, record batches) for each input that has data in a shard.
ShardInputs = Iterator[tuple[int, Batches]]
ShardFunction = Callable[[ShardInputs], Iterable[pa.RecordBatch]]


def pack_by_shard(batch: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    """Pack a batch into one `PACKED_BATCH_SCHEMA` row per distinct shard, preserving row order within each shard."""
    order = argsort_shards(shards)
    batch = batch.take(order)
    shards = shards[order].astype(np.int32)
    bounds, payloads = find_run_boundaries(shards), []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in pairwise(bounds):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write(batch.slice(start, end - start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"shard": shards[bounds[:-1]], "parcel": pa.array(payloads, pa.binary())}
    )


def argsort_shards(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the shard ids. Ids are downcast, as narrow integers sort in linear time."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches into fewer batches of bounded size, to amortise the cost of sharding them."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COALESCED_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_packed_batches(
    packed: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Unpack the batches, combine them with `coalesce_batches` and apply ``function`` to each, without a shuffle."""

    def map_partition(batches: Batches) -> Batches:
        yield from map(
            function,
            coalesce_batches(
                _deserialize_batch(payload)
                for batch in batches
                for payload in batch["parcel"]
            ),
        )
        pa.default_memory_pool().release_unused()

    return packed.select("parcel").mapInArrow(map_partition, schema)


def map_shards(
    inputs: Sequence[DataFrame], function: ShardFunction, schema: str
) -> DataFrame:
    """Call ``function`` once per shard, passing the batches of each of the ``inputs`` in order, unpacked lazily."""
    shuffled = (
        _union_tagged_inputs(inputs, "shard", "parcel")
        .repartition("shard")
        .sortWithinPartitions("shard", "side")
    )
    return shuffled.mapInArrow(partial(_apply_per_shard, function), schema)


@dataclass(frozen=True)
class BucketLayout:
    """A layout with one bucket per shard, so that a shard's stored batches are co-located without another shuffle.

    Spark assigns buckets by hash, so collisions would put several shards in one task. To avoid this, each shard has a
    ``key``, stored in the ``bucket`` column, that hashes to a distinct bucket.
    """

    shards: int
    key: Column

    @classmethod
    def for_shards(cls, spark: SparkSession, shards: int) -> BucketLayout:
        """Build the layout for shard ids 0 to ``shards - 1``."""
        candidates = spark.range(shards * _KEY_SEARCH_FACTOR, numPartitions=1)
        keys = candidates.groupBy(pmod(F.hash("id"), lit(shards))).min("id").collect()
        return cls(
            shards, lit([key for _, key in sorted(keys)])[col("shard")].cast("long")
        )

    def shuffle(self, packed: DataFrame) -> DataFrame:
        """Repartition packed batches into one partition per shard."""
        return packed.withColumn("bucket", self.key).repartition(self.shards, "bucket")

    def store(self, packed: DataFrame, directory: str) -> DataFrame:
        """Write packed batches under ``directory``. Each task writes a file per shard, so partition by shard first."""
        return stage_bucketed(
            packed.withColumn("bucket", self.key), "bucket", self.shards, directory
        )

    def map_shards(
        self, inputs: Sequence[DataFrame], function: ShardFunction, schema: str
    ) -> DataFrame:
        """Like the module-level `map_shards`, but avoids reshuffling the outputs of `shuffle` and `store`."""

        def map_bucket(batches: Batches) -> Batches:
            return _apply_per_shard(function, batches)

        # Spark skips this shuffle when it detects that all inputs already have this partitioning.
        colocated = _union_tagged_inputs(
            inputs, "bucket", "shard", "parcel"
        ).repartition(self.shards, "bucket")
        return (
            colocated.sortWithinPartitions("bucket", "side")
            .groupBy("bucket")
            .applyInArrow(map_bucket, schema)
        )


def _union_tagged_inputs(inputs: Sequence[DataFrame], *columns: str) -> DataFrame:
    return union_by_name(
        [df.select(lit(side).alias("side"), *columns) for side, df in enumerate(inputs)]
    )


def _apply_per_shard(function: ShardFunction, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["shard"].to_pylist(), batch["side"].to_pylist(), batch["parcel"]
        )
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        by_side = groupby(shard_rows, itemgetter(1))
        yield from function(
            (side, (_deserialize_batch(payload) for *_, payload in group))
            for side, group in by_side
        )
    pa.default_memory_pool().release_unused()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
