"""Approximate aggregations using bounded-size sketches, where exact results would require shuffling every value."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from hubbub.functions.clock import (
    FIVE_MINUTES,
    SECOND,
    to_micros,
    utc_day,
    window_start,
)
from hubbub.operators.messages import filter_not_null
from hubbub.sources.versioned import Partitioning, VersionedTable


@dataclass(frozen=True)
class ChatterSketches:
    """HyperLogLog sketches of authors per channel and UTC day, which can be merged into coarser aggregates.

    A sketch has at most 2 ** ``precision`` registers; the default gives a standard error under 1%.
    """

    spark: SparkSession
    path: str
    precision: int = 14

    def update(self, messages: DataFrame) -> None:
        """Overwrite the sketches for the days in ``messages``, which must contain complete days."""
        valid_messages = filter_not_null(
            messages, "ts", "channel", "author"
        ).withColumn("day", utc_day("ts"))
        sketches = valid_messages.groupBy("channel", "day").agg(
            count("*").alias("msgcount"),
            hll_sketch_agg(xxhash64("author"), self.precision).alias("sketch"),
        )
        snapshot = self.table().snapshot()
        snapshot.replace(
            sketches,
            partitions=(
                self.table().partitioning.values_in(valid_messages)
                if snapshot.version
                else None
            ),
        )

    def estimates(self) -> DataFrame:
        """Return message counts and estimated distinct chatters per channel and day, per channel, per day, and overall."""
        level = element_at(
            lit(["channel_day", "channel", "day", "all"]), grouping_id().cast("int") + 1
        )
        return (
            self.table()
            .read()
            .withColumn("day", col("day").cast("string"))
            .cube("channel", "day")
            .agg(
                level.alias("level"),
                F.sum("msgcount").alias("msgcount"),
                hll_sketch_estimate(hll_union_agg("sketch", True)).alias("chatters"),
            )
            .fillna("*", ["channel", "day"])
            .select("level", "channel", "day", "msgcount", "chatters")
        )

    def table(self) -> VersionedTable:
        """Return the sketch table, partitioned by day."""
        schema = "channel string, day date, msgcount bigint, sketch binary"
        return VersionedTable(
            self.spark, self.path, schema, Partitioning("utc_day", col("day"))
        )


def compute_lag_quantiles(
    decoded: DataFrame, width: timedelta = FIVE_MINUTES, accuracy: int = 10_000
) -> DataFrame:
    """Compute ingestion lag quantiles in seconds per arrival window. Relative rank error is at most 1 / ``accuracy``."""
    lag_seconds = (unix_micros("arrived_at") - unix_micros("ts")) / to_micros(SECOND)
    quantiles = percentile_approx(lag_seconds, [0.5, 0.9, 0.99], accuracy)
    return (
        filter_not_null(decoded, "ts")
        .groupBy(window_start("arrived_at", width).alias("window_start"))
        .agg(
            count("*").alias("n_records"),
            F.max(lag_seconds).alias("max_lag"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )
