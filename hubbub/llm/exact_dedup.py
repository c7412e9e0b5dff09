"""Exact deduplication using deterministic block IDs.

Texts are split into fixed-size blocks, and a sort assigns two blocks the same integer ID if and only if they are equal.
Adjacent IDs are paired and assigned new IDs in the same way, level by level, until each text has a single ID. Two texts
are equal if and only if they end with the same ID at the same level. Equality never depends on a hash, and shuffled
rows are bounded by the block size regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from hubbub.llm.corpus import select_keyed_texts, select_kept_docs, expand_decisions
from hubbub.operators.joins import skew_join, union_by_name
from hubbub.scratch import Stage, staged, staging

WHITESPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 4096

# Hot values are detected in a sample and assigned IDs before the sort. This mitigates skew without affecting results.
_SAMPLE_FRACTION = 0.01
_HOT_VALUE_MIN_COUNT = 3
_MAX_HOT_VALUES = 4096


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from a text column."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    describe: Callable[[Column], Column] = length,
) -> DataFrame:
    """Group rows whose texts are equal after `remove_whitespace`, treating null as empty.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``description`` (``describe`` applied to the
    normalised text) for every row. Exactly one row per group is kept, even among identical rows: the one with the most
    code points in its original text, with ties broken by smallest ID, nulls last.
    """
    return expand_decisions(_compute_dedup_decisions(docs, block_bytes, describe))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their original columns."""
    return select_kept_docs(docs, _compute_dedup_decisions(docs, block_bytes, length))


def _compute_dedup_decisions(
    docs: DataFrame, block_bytes: int, describe: Callable[[Column], Column]
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with staging(docs.sparkSession, "block-names") as stage:
        blocks = _split_into_blocks(texts, block_bytes, describe)
        levels = [
            stage(
                _assign_value_ids(
                    blocks,
                    _split_into_blocks(
                        texts.sample(_SAMPLE_FRACTION, seed=0), block_bytes, describe
                    ),
                    stage,
                )
            )
        ]
        max_block_index = levels[0].agg(F.max("last")).first()[0] or 0
        for _ in range(max_block_index.bit_length()):
            pairs = _pair_adjacent_ids(levels[-1])
            levels.append(
                stage(
                    _assign_value_ids(
                        pairs, pairs.sample(_SAMPLE_FRACTION, seed=0), stage
                    )
                )
            )

        final_ids_by_level = [
            ids.filter(col("last") == 0).withColumn("level", lit(level))
            for level, ids in enumerate(levels)
        ]
        text_ids = union_by_name(final_ids_by_level).select("key", "level", "name")
        metadata = (
            levels[0].filter(col("place") == 0).select("key", "n_chars", "description")
        )
        members = (
            union_by_name([text_ids, metadata])
            .groupBy("key")
            .agg(
                count("n_chars").alias("repeats"),
                *[
                    F.max(column).alias(column)
                    for column in ("level", "name", "n_chars", "description")
                ],
            )
        )
        return staged(_select_representatives(members))


def _split_into_blocks(
    texts: DataFrame, block_bytes: int, describe: Callable[[Column], Column]
) -> DataFrame:
    """Return each block's index (``place``), ``value`` and its text's ``last`` index. Only block 0 holds metadata."""
    # Use a generator so that Spark evaluates the expression once per text instead of once per block.
    normalised = texts.select(
        "key", "text", explode(array(remove_whitespace(col("text")))).alias("plain")
    )
    text_fields = struct(
        length("text").alias("n_chars"),
        describe(col("plain")).alias("description"),
        col("plain").cast("binary").alias("bytes"),
        (greatest(octet_length("plain") - 1, lit(0)) / block_bytes)
        .cast("int")
        .alias("last"),
    )
    exploded = normalised.select("key", inline(array(text_fields))).withColumn(
        "place", explode(sequence(lit(0), "last"))
    )
    return exploded.select(
        "key",
        "place",
        "last",
        substring("bytes", col("place") * block_bytes + 1, block_bytes).alias("value"),
        *[
            when(col("place") == 0, col(column)).alias(column)
            for column in ("n_chars", "description")
        ],
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs into one ``value`` for texts that still have multiple IDs. A leftover ID pairs with null."""
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("place", "last")
    ]
    sides = [
        when(col("place") % 2 == parity, col("name")).alias(side)
        for parity, side in enumerate(["left", "right"])
    ]
    remaining = ids.filter(col("last") > 0).select("key", *parent_indices, *sides)
    pair = struct(F.max("left").alias("left"), F.max("right").alias("right"))
    return remaining.groupBy("key", "place", "last").agg(pair.alias("value"))


def _assign_value_ids(df: DataFrame, sample: DataFrame, stage: Stage) -> DataFrame:
    """Replace each ``value`` with an ID (``name``): the position of its first occurrence after a distributed sort.

    A size-limited broadcast table assigns negative IDs to the hot values in ``sample``. Their rows drop the value
    and are spread across partitions, so even a block shared by a third of all texts causes no skew.
    """
    frequent_values = (
        sample.groupBy("value").count().filter(col("count") >= _HOT_VALUE_MIN_COUNT)
    )
    hot_values = frequent_values.orderBy(desc("count"), "value").limit(_MAX_HOT_VALUES)
    hot_value_ids = stage(
        hot_values.select(
            "value", (-1 - monotonically_increasing_id()).alias("hot_name")
        )
    )

    is_hot = col("hot_name").isNotNull()
    with_partition_key = df.join(broadcast(hot_value_ids), "value", "left").withColumns(
        {
            "route": when(is_hot, xxhash64("key", "place")).otherwise(
                xxhash64("value")
            ),
            "value": when(~is_hot, col("value")),
        }
    )
    ordered = with_partition_key.repartition("route").sortWithinPartitions(
        "route", "value"
    )
    first_position = F.min("position").over(Window.partitionBy("route", "value"))
    numbered = ordered.withColumn("position", monotonically_increasing_id())
    return numbered.select(
        *df.drop("value").columns, coalesce("hot_name", first_position).alias("name")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    sort_key = struct(-col("n_chars"), col("key.doc_id").isNull(), "key")
    groups = members.groupBy("level", "name").agg(
        F.min(sort_key)["key"].alias("keeper"), F.sum("repeats").alias("group_size")
    )
    return skew_join(members, groups, ["level", "name"]).select(
        "key",
        "repeats",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
        "description",
    )
