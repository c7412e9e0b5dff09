"""Ranking operators that avoid shuffling a whole group, or the whole table, to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from hubbub.operators.joins import skew_join
from hubbub.scratch import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_SALTS = 64


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered from 1 as ``place``. ``order_cols`` must break every tie.

    Spark applies the limit in each task before the shuffle, so a skewed group costs ``k`` rows per task. That
    optimization is disabled for a very large ``k``, in which case each group is salted and limited per salt first.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *group_cols, pmod(xxhash64(*df.columns), lit(_SALTS)))
    return limit_per_group(df, *group_cols)


def most_frequent(
    counts: DataFrame, item_col: str, measure_col: str, k: int
) -> DataFrame:
    """Return each channel's top ``k`` items by ``measure_col``, breaking ties by ascending ``item_col``."""
    return top_k(counts, ["channel"], [desc(measure_col), item_col], k).select(
        "channel", "place", item_col, measure_col
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Sort all rows and number them from 1 as ``place``. ``order_cols`` must break every tie.

    Each range partition of the sort numbers its own rows, offset by the row counts of the preceding partitions.
    Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_cols).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    position = col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(
        "place", lit(list(offsets))[partition_id] + position
    ).drop("_id")


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Number the rows of each group from 1 as ``place``, distributing the sort of a large group across tasks."""
    ranked = with_global_row_number(df, [*group_cols, *order_cols])
    group_starts = ranked.groupBy(*group_cols).agg(F.min("place").alias("_start"))
    return (
        skew_join(ranked, group_starts, group_cols)
        .withColumn("place", col("place") - col("_start") + 1)
        .drop("_start")
    )
