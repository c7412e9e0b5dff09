"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from hubbub.functions.clock import window_index


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key. Null keys never match.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows. Otherwise it splits skewed
    partitions of ``rows`` and replicates the matching lookup rows. Splitting requires that both sides come
    directly from a shuffle and that no downstream operator relies on the join's partitioning, which rules out the
    common case of a lookup aggregated by the join key. Null-safe equality gives the join its own partitioning
    keys, so skew handling always applies, at the cost of one extra shuffle of the small side.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = reduce(
        and_, key_conditions if where is None else [*key_conditions, where]
    )
    non_null_lookup = lookup.filter(reduce(and_, [col(key).isNotNull() for key in on]))
    return rows.join(non_null_lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    bin_size: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join events to intervals with the same key where ``start <= ts < end``.

    Each interval is exploded into the time bins of width ``bin_size`` that it overlaps, and the bin is added to
    the join key. Each event is then compared only with nearby intervals instead of its key's full history.
    """
    bins = explode(sequence(window_index(start, bin_size), window_index(end, bin_size)))
    binned_intervals = intervals.filter(col(start) < col(end)).withColumn("_slot", bins)
    in_interval = (col("ts") >= col(start)) & (col("ts") < col(end))
    return skew_join(
        events.withColumn("_slot", window_index("ts", bin_size)),
        binned_intervals,
        [*on, "_slot"],
        how,
        in_interval,
    ).drop("_slot")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
