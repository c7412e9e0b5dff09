"""Time-series operators that partition each key's history into blocks to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate
from operator import add
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, sequence, struct

from hubbub.functions.clock import floor_div, window_index
from hubbub.scratch import checkpoint

_SLOTS_PER_BLOCK = 16_384


def with_rolling_measures(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    reach: int,
    block: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window ``measures`` that look back at most ``reach`` along the integer column ``position_col``.

    The window is partitioned by ``keys`` and by blocks of ``block`` positions. Rows in a later block's lookback
    range are replicated into it, so the result equals that of one window per key.
    """
    source_block = floor_div(col(position_col), block)
    replicated = df.withColumn(
        "_block",
        explode(sequence(source_block, floor_div(col(position_col) + reach, block))),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    return (
        replicated.withColumns(dict(measures(window)))
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block: timedelta
) -> DataFrame:
    """Return distinct ``keys`` and ``order_cols``, with each key's lagged ``order_cols`` as struct ``previous``.

    ``order_cols`` must start with a timestamp and contain no nulls. The lag is computed within time blocks, and
    each block's last row is carried forward to the key's next block, regardless of the gap between them.
    """
    events = df.select(*keys, *order_cols).distinct()
    events = events.select(
        *keys,
        window_index(order_cols[0], block).alias("_block"),
        struct(*order_cols).alias("_event"),
    )
    boundary_events = (
        events.groupBy(*keys, "_block")
        .agg(F.max("_event").alias("_event"))
        .withColumn(
            "_block", lead("_block").over(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    previous = lag("_event").over(Window.partitionBy(*keys, "_block").orderBy("_event"))
    return (
        events.unionByName(boundary_events.filter(col("_block").isNotNull()))
        .withColumn("previous", previous)
        .filter(window_index(col("_event")[order_cols[0]], block) == col("_block"))
        .select(*keys, "_event.*", "previous")
    )


def with_cumulative_measures(
    df: DataFrame,
    position_col: str,
    how: Literal["sum", "max"],
    measures: Mapping[str, str],
) -> DataFrame:
    """Add a running sum or maximum over all preceding rows. ``measures`` maps output names to input columns.

    ``df`` must have one row per time slot, indexed by ``position_col``, and non-null integer measures. The first
    row gets null. Only one total per block of many thousand slots is collected to the driver.
    """
    aggregate, combine = {"sum": (F.sum, add), "max": (F.max, max)}[how]
    blocks = checkpoint(
        df.withColumn("_block", floor_div(col(position_col), _SLOTS_PER_BLOCK))
    )
    block_totals = sorted(
        blocks.groupBy("_block")
        .agg(*[aggregate(column) for column in measures.values()])
        .collect()
    )

    # Seed each block after the first with a null-position row holding the aggregate of all preceding blocks.
    running_totals = accumulate(
        (total[1:] for total in block_totals),
        lambda acc, current: tuple(map(combine, acc, current)),
    )
    seed_rows = [
        (total["_block"], *preceding)
        for total, preceding in zip(block_totals[1:], running_totals)
    ]
    if seed_rows:
        # An Arrow table is embedded in the query plan, whereas reading a list would start Python workers.
        seed_table = pa.table(
            [list(column) for column in zip(*seed_rows)], ["_block", *measures.values()]
        )
        blocks = blocks.unionByName(
            df.sparkSession.createDataFrame(seed_table), allowMissingColumns=True
        )

    window = (
        Window.partitionBy("_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_cols = {
        name: aggregate(column).over(window) for name, column in measures.items()
    }
    return (
        blocks.withColumns(cumulative_cols)
        .filter(col(position_col).isNotNull())
        .drop("_block")
    )
