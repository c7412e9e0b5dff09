"""Counter tables with one row per key, updated from batches of new counts with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hubbub.operators.messages import filter_not_null
from hubbub.scratch import checkpoint
from hubbub.sources.versioned import VersionedTable, partition_by_day


@dataclass(frozen=True)
class CounterTable:
    """Counters with the table versions in which they were ``created`` and last ``changed``. Keys are non-null."""

    table: VersionedTable
    key: Sequence[str]
    measure: str

    def add(self, counts: DataFrame, delivery_id: str) -> None:
        """Upsert ``counts`` (one row per key), adding to existing totals. Skip an already committed ``delivery_id``.

        Only the affected partitions are read and rewritten. The result and the delivery ID are committed
        together atomically.
        """
        snapshot = self.table.snapshot()
        if snapshot.last_delivery(delivery_id) is not None:
            return
        version = lit(snapshot.version + 1).cast("bigint")
        updates = filter_not_null(counts, *self.key).select(
            *self.key,
            col(self.measure).cast("bigint"),
            version.alias("created"),
            version.alias("changed"),
        )
        affected_partitions = None
        if snapshot.version:
            if self.table.partitioning:
                updates = checkpoint(updates)
                affected_partitions = self.table.partitioning.values_in(updates)
            updates = (
                snapshot.read(affected_partitions)
                .unionByName(updates)
                .groupBy(*self.key)
                .agg(
                    F.sum(self.measure).alias(self.measure),
                    F.min("created").alias("created"),
                    F.max("changed").alias("changed"),
                )
            )
        snapshot.replace(
            updates,
            partitions=affected_partitions,
            delivery=(delivery_id, snapshot.version + 1),
        )

    def read(self) -> DataFrame:
        """Return all counters with their ``status`` in the latest commit: inserted, updated or kept."""
        snapshot = self.table.snapshot()
        status = (
            when(col("created") == snapshot.version, "inserted")
            .when(col("changed") == snapshot.version, "updated")
            .otherwise("kept")
        )
        return snapshot.read().select(*self.key, self.measure, status.alias("status"))


def open_minute_counters(spark: SparkSession, path: str) -> CounterTable:
    """Open the word counts per channel and minute, partitioned by day so late data rewrites only the affected days."""
    schema = (
        "channel string, ts timestamp, wordcount bigint, created bigint, changed bigint"
    )
    return CounterTable(
        VersionedTable(spark, path, schema, partition_by_day("ts")),
        ("channel", "ts"),
        "wordcount",
    )


def open_word_counters(spark: SparkSession, path: str) -> CounterTable:
    """Open the word frequencies per channel, unpartitioned because any sizeable batch would affect every partition."""
    schema = "channel string, word string, freq bigint, created bigint, changed bigint"
    return CounterTable(
        VersionedTable(spark, path, schema), ("channel", "word"), "freq"
    )
